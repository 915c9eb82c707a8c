-- Expected gap of a pair less the days from its last purchase to the user's final order.
with o as (select distinct * from shop_orders),
l as (select distinct order_id, product_id from prior_lines),
cal as (
  select user_id, order_id, order_number, coalesce(days_since_prior_order, 0) as own,
         sum(coalesce(days_since_prior_order, 0)) over (partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as day
  from o where eval_set = 'prior' and order_id in (select order_id from l)
),
span as (select user_id, max(day) as max_period from cal group by 1),
p as (
  select c.user_id, l.product_id, count(*) as n, max(own) as own,
         arg_max(day, (order_number, c.order_id)) as last_day, arg_min(day, (order_number, c.order_id)) as first_day
  from l join cal c on l.order_id = c.order_id group by 1, 2
),
f as (select user_id, order_id, days_since_prior_order as d from o where eval_set in ('train', 'test')),
e as (
  select p.user_id, p.product_id, f.order_id,
         case when n > 1 then round_even((last_day - first_day) / (n - 1), 0) else (max_period - own + d) * 2 end as expected_gap,
         max_period - last_day + d as days_since_purchase
  from p join span on p.user_id = span.user_id join f on p.user_id = f.user_id
)
select *, expected_gap - days_since_purchase as days_to_next from e

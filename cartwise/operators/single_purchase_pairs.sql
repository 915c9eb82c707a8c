-- Pairs with exactly one prior line, with that order's details and the user's variant B span.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
x as (
  select o.user_id, l.product_id, count(*) as n, max(o.order_id) as order_id,
         max(o.order_number) as order_number,
         max(coalesce(o.days_since_prior_order, 0.0)) as days_since_prior_order
  from l join o on l.order_id = o.order_id group by 1, 2
),
cal as (
  select user_id, sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior' and order_id in (select order_id from l)
),
m as (select user_id, max(cumsum_days) as max_period from cal group by 1)
select x.user_id, x.product_id, x.order_id, x.order_number, x.days_since_prior_order, m.max_period
from x left join m on x.user_id = m.user_id
where x.n = 1

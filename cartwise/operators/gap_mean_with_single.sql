-- Rounded mean repurchase gap per pair (variant B calendar, zeros kept); single purchases
-- get ((max_period - own days) + days of the final order) * 2.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
cal as (
  select user_id, order_id, order_number, coalesce(days_since_prior_order, 0) as d,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior' and order_id in (select order_id from l)
),
cal2 as (select *, max(cumsum_days) over (partition by user_id) as max_period from cal),
g as (
  select c.user_id, l.product_id, c.d, c.max_period,
         c.cumsum_days - lag(c.cumsum_days) over (
           partition by c.user_id, l.product_id order by c.order_number, c.order_id) as gap
  from l join cal2 c on l.order_id = c.order_id
),
p as (
  select user_id, product_id, count(*) as n, avg(gap) as mean_gap, max(d) as d_x, max(max_period) as max_period
  from g group by 1, 2
),
f as (
  select user_id, arg_max(days_since_prior_order, (order_number, order_id)) as d_y
  from o where eval_set <> 'prior' group by 1
)
select p.user_id, p.product_id,
       case when p.n >= 2 then round_even(p.mean_gap, 0)
            else ((p.max_period - p.d_x) + f.d_y) * 2 end as avg_prod_gap
from p left join f on p.user_id = f.user_id
where p.n >= 2 or f.user_id is not null

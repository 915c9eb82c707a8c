-- Rounded median of positive day gaps per (user, product), train users, variant A calendar.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
users as (select distinct user_id from o where eval_set = 'train'),
cal as (
  select user_id, order_id, order_number,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o
  where eval_set = 'prior' and user_id in (select user_id from users)
),
g as (
  select c.user_id, l.product_id,
         c.cumsum_days - lag(c.cumsum_days) over (
           partition by c.user_id, l.product_id order by c.order_number, c.order_id) as gap
  from l join cal c on l.order_id = c.order_id
)
select user_id, product_id, cast(round_even(median(gap), 0) as integer) as median_prod_day_gap
from g
where gap is not null and gap <> 0
group by user_id, product_id

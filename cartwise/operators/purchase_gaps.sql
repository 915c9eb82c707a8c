-- Days since the same user last bought the same product, per prior purchase (variant A calendar).
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
cal as (
  select user_id, order_id, order_number,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior'
)
select c.user_id, l.product_id, c.order_id, c.order_number, c.cumsum_days,
       c.cumsum_days - lag(c.cumsum_days) over (
         partition by c.user_id, l.product_id order by c.order_number, c.order_id) as gap
from l join cal c on l.order_id = c.order_id

-- Cart-position trend of pairs bought more than once by train users; margin 2.1.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'train'),
x as (
  select o.user_id, l.product_id, o.order_number, o.order_id, l.add_to_cart_order
  from l join o on l.order_id = o.order_id
  where o.eval_set = 'prior' and o.user_id in (select user_id from u)
),
s as (
  select user_id, product_id,
         avg(add_to_cart_order) as mean_cart_order,
         stddev_samp(add_to_cart_order) as sd_cart_order,
         arg_max(add_to_cart_order, (order_number, order_id)) as last_cart_order
  from x group by 1, 2
),
z as (
  select *, coalesce((last_cart_order - mean_cart_order) / nullif(sd_cart_order, 0), 0.0) as z_score
  from s where sd_cart_order is not null
)
select user_id, product_id, mean_cart_order, sd_cart_order, last_cart_order, z_score,
       case when z_score > 2.1 then 1 else 0 end as cart_order_down
from z

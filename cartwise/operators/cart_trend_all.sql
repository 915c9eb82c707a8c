-- Cart-position trend of every (user, product); a single purchase has deviation 0; margin 2.1.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
s as (
  select o.user_id, l.product_id,
         avg(l.add_to_cart_order) as mean_cart_order,
         coalesce(stddev_samp(l.add_to_cart_order), 0.0) as sd_cart_order,
         arg_max(l.add_to_cart_order, (o.order_number, o.order_id)) as last_cart
  from l join o on l.order_id = o.order_id group by 1, 2
),
z as (select *, coalesce((last_cart - mean_cart_order) / nullif(sd_cart_order, 0), 0.0) as z_score from s)
select user_id, product_id, mean_cart_order, sd_cart_order, z_score,
       case when z_score > 2.1 then 1 else 0 end as cart_order_down
from z

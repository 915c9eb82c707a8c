-- Purchases, first and last order number and mean cart position per (user, product).
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines)
select o.user_id, l.product_id, count(*) as up_orders,
       min(o.order_number) as up_first_order, max(o.order_number) as up_last_order,
       avg(l.add_to_cart_order) as up_average_cart_position
from l join o on l.order_id = o.order_id
group by 1, 2

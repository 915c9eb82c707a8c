-- Train lines with the user of their order.
with o as (select distinct * from shop_orders),
t as (select distinct * from train_lines)
select t.order_id, t.product_id, t.add_to_cart_order, t.reordered, o.user_id
from t left join o on t.order_id = o.order_id

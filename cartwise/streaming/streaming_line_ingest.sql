-- Clean prior lines after draining the line stream: valid distinct lines of known prior orders.
with o as (select distinct order_id, eval_set from shop_orders),
l as (select distinct order_id, product_id, add_to_cart_order, reordered from prior_lines),
v as (select order_id, product_id, count(*) as versions from l group by all)
select l.order_id, l.product_id, l.add_to_cart_order, l.reordered
from l join v on l.order_id = v.order_id and l.product_id = v.product_id
where v.versions = 1
  and l.add_to_cart_order is not null and l.reordered is not null
  and l.add_to_cart_order >= 1 and l.reordered in (0, 1)
  and exists (select 1 from o where o.order_id = l.order_id and o.eval_set = 'prior')

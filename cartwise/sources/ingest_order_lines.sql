-- Valid prior and train lines: distinct rows that pass the row rules, have one distinct row per
-- (order_id, product_id) within their set, and belong to an order of that set.
with o as (select distinct order_id, eval_set from shop_orders),
l as (
  select distinct order_id, product_id, add_to_cart_order, reordered, 'prior' as eval_set from prior_lines
  union
  select distinct order_id, product_id, add_to_cart_order, reordered, 'train' as eval_set from train_lines
),
v as (select order_id, product_id, eval_set, count(*) as versions from l group by all)
select l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.eval_set
from l join v on l.order_id = v.order_id and l.product_id = v.product_id and l.eval_set = v.eval_set
where v.versions = 1
  and l.add_to_cart_order is not null and l.reordered is not null
  and l.add_to_cart_order >= 1 and l.reordered in (0, 1)
  and exists (select 1 from o where o.order_id = l.order_id and o.eval_set = l.eval_set)

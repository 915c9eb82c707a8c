-- Lines per product (prior lines with a known order) and the share that are reorders.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines)
select l.product_id, count(*) as prod_orders, sum(l.reordered) / count(*) as prod_reorder_ratio
from l join o on l.order_id = o.order_id
group by l.product_id

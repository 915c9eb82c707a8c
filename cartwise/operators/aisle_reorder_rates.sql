-- Per aisle: prior lines, distinct buyers, mean reorder flag.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines)
select a.aisle_id, a.aisle, count(*) as lines, count(distinct o.user_id) as buyers, avg(l.reordered) as reorder_ratio
from l join o on l.order_id = o.order_id
join products p on l.product_id = p.product_id
join aisles a on p.aisle_id = a.aisle_id
group by 1, 2

-- Product pairs (a < b) bought together in at least 50 prior orders.
with l as (select distinct order_id, product_id from prior_lines)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders
from l a join l b on a.order_id = b.order_id and a.product_id < b.product_id
group by 1, 2 having count(*) >= 50

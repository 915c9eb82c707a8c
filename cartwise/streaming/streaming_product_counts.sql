-- Per product: distinct (order, product) lines and those with reordered = 1.
with l as (select distinct * from prior_lines)
select product_id, count(*) as lines, count(*) filter (where reordered = 1) as reorders
from l
group by 1

-- Per department, the 10 products with most prior lines; ties by smaller product id.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
c as (
  select p.department_id, l.product_id, count(*) as lines, avg(l.reordered) as reorder_ratio
  from l join products p on l.product_id = p.product_id
  where l.order_id in (select order_id from o) and p.department_id is not null
  group by 1, 2
),
r as (select *, row_number() over (partition by department_id order by lines desc, product_id) as rank from c)
select department_id, cast(rank as integer) as rank, product_id, lines, reorder_ratio from r where rank <= 10

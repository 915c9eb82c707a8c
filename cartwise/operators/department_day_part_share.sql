-- Per department and day part: prior lines and their share of the department's lines.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
c as (
  select d.department_id, d.department,
         case when o.order_hour_of_day is null then null
              when o.order_hour_of_day >= 6 and o.order_hour_of_day < 12 then 'M'
              when o.order_hour_of_day >= 12 and o.order_hour_of_day < 18 then 'A'
              when o.order_hour_of_day >= 18 and o.order_hour_of_day < 23 then 'E'
              else 'O' end as day_part,
         count(*) as lines
  from l join o on l.order_id = o.order_id
  join products p on l.product_id = p.product_id
  join departments d on p.department_id = d.department_id
  group by 1, 2, 3
)
select department_id, department, day_part, lines,
       lines / sum(lines) over (partition by department_id) as share
from c

-- Every order with each of its prior or train lines and the line's product, aisle, department.
with o as (select distinct * from shop_orders),
l as (select * from (select distinct * from prior_lines) union all select * from (select distinct * from train_lines))
select o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, l.product_id, l.add_to_cart_order, l.reordered,
       p.product_name, p.aisle_id, p.department_id, a.aisle, d.department
from o left join l on o.order_id = l.order_id
left join products p on l.product_id = p.product_id
left join aisles a on p.aisle_id = a.aisle_id
left join departments d on p.department_id = d.department_id

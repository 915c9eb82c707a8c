-- Prior denormalised rows of train users with day part and weekend; missing days as 0.
with o as (select distinct * from shop_orders),
l as (select * from (select distinct * from prior_lines) union all select * from (select distinct * from train_lines)),
u as (select distinct user_id from o where eval_set = 'train')
select o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       coalesce(o.days_since_prior_order, 0.0) as days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered, p.aisle_id, p.department_id,
       case when o.order_hour_of_day is null then null
            when o.order_hour_of_day >= 6 and o.order_hour_of_day < 12 then 'M'
            when o.order_hour_of_day >= 12 and o.order_hour_of_day < 18 then 'A'
            when o.order_hour_of_day >= 18 and o.order_hour_of_day < 23 then 'E'
            else 'O' end as day_part,
       case when o.order_dow is null then null
            when o.order_dow > 0 and o.order_dow < 6 then 0 else 1 end as weekend
from o left join l on o.order_id = l.order_id
left join products p on l.product_id = p.product_id
where o.eval_set = 'prior' and o.user_id in (select user_id from u)

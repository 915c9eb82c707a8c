-- Basket text of each test order: the user's prior products with purchase probability > 0.3.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'test'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
oc as (select user_id, count(*) as order_count from po group by 1),
pp as (select po.user_id, l.product_id, count(*) / max(oc.order_count) as prod_prob
       from l join po on l.order_id = po.order_id join oc on po.user_id = oc.user_id group by 1, 2),
pos as (select user_id, array_to_string(list_sort(list_distinct(list(product_id))), ' ') as txt
        from pp where prod_prob > 0.3 group by 1)
select o.order_id, coalesce(pos.txt, 'None') as products
from o left join pos on o.user_id = pos.user_id
where o.eval_set = 'test'

-- Lines whose reordered flag differs from "the user bought it in an earlier prior order".
with o as (select distinct * from shop_orders),
pl as (select distinct * from prior_lines),
tl as (select distinct * from train_lines),
l as (select * from pl union all select * from tl),
x as (
  select l.order_id, l.product_id, l.reordered,
         case when exists (
           select 1 from pl p2 join o o2 on p2.order_id = o2.order_id
           where o2.user_id = o.user_id and p2.product_id = l.product_id and o2.order_number < o.order_number)
         then 1 else 0 end as expected
  from l join o on l.order_id = o.order_id
)
select * from x where reordered <> expected

-- 1 when a train user's prior (user, product) pair is in the user's train lines, else 0.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
t as (select distinct * from train_lines),
u as (select distinct user_id from o where eval_set = 'train'),
p as (
  select distinct o.user_id, l.product_id
  from l join o on l.order_id = o.order_id
  where o.eval_set = 'prior' and o.user_id in (select user_id from u)
),
b as (select distinct o.user_id, t.product_id from t join o on t.order_id = o.order_id)
select p.user_id, p.product_id, case when b.user_id is null then 0 else 1 end as bought
from p left join b on p.user_id = b.user_id and p.product_id = b.product_id

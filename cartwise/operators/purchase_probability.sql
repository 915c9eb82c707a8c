-- Share of each train user's prior orders that hold the product, and that share on 0..10.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'train'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
oc as (select user_id, count(distinct order_id) as order_count from po group by 1),
pc as (
  select po.user_id, l.product_id, count(*) as prod_count
  from l join po on l.order_id = po.order_id group by 1, 2
)
select pc.user_id, pc.product_id, pc.prod_count, oc.order_count,
       pc.prod_count / oc.order_count as prod_prob,
       cast(round_even(pc.prod_count / oc.order_count * 10, 0) as integer) as prod_prob_rank
from pc join oc on pc.user_id = oc.user_id

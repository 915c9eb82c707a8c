-- Precision, recall and F1 per train order of the basket "prior products with probability > 0.3".
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
t as (select distinct * from train_lines),
u as (select distinct user_id from o where eval_set = 'train'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
oc as (select user_id, count(*) as order_count from po group by 1),
pp as (select po.user_id, l.product_id, count(*) / max(oc.order_count) as prod_prob
       from l join po on l.order_id = po.order_id join oc on po.user_id = oc.user_id group by 1, 2),
tor as (select order_id, user_id from o where eval_set = 'train'),
pred as (select tor.order_id, pp.product_id from tor join pp on tor.user_id = pp.user_id where pp.prod_prob > 0.3),
act as (select distinct t.order_id, t.product_id from t where t.order_id in (select order_id from tor)),
c as (
  select tor.order_id,
         (select count(*) from pred where pred.order_id = tor.order_id) as predicted,
         (select count(*) from act where act.order_id = tor.order_id) as actual,
         (select count(*) from pred join act on pred.order_id = act.order_id and pred.product_id = act.product_id
          where pred.order_id = tor.order_id) as hits
  from tor
)
select order_id, predicted, actual, hits,
       case when predicted = 0 and actual = 0 then 1.0 when predicted = 0 or actual = 0 then 0.0
            else hits / predicted end as precision,
       case when predicted = 0 and actual = 0 then 1.0 when predicted = 0 or actual = 0 then 0.0
            else hits / actual end as recall,
       case when predicted = 0 and actual = 0 then 1.0 when predicted = 0 or actual = 0 then 0.0
            else 2 * hits / (predicted + actual) end as f1
from c

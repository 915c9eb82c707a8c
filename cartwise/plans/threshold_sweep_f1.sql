-- Mean per-order F1 of probability baskets over train orders for thresholds 0.05 .. 0.95.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
t as (select distinct * from train_lines),
u as (select distinct user_id from o where eval_set = 'train'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
oc as (select user_id, count(*) as order_count from po group by 1),
pp as (select po.user_id, l.product_id, count(*) / max(oc.order_count) as prod_prob
       from l join po on l.order_id = po.order_id join oc on po.user_id = oc.user_id group by 1, 2),
tor as (select order_id, user_id from o where eval_set = 'train'),
th as (select cast(round(0.05 * i, 2) as double) as threshold from range(1, 20) r(i)),
pred as (select th.threshold, tor.order_id, pp.product_id
         from th, tor join pp on tor.user_id = pp.user_id where pp.prod_prob > th.threshold),
act as (select distinct t.order_id, t.product_id from t where t.order_id in (select order_id from tor)),
na as (select order_id, count(*) as actual from act group by 1),
np as (select threshold, order_id, count(*) as predicted from pred group by 1, 2),
nh as (select threshold, pred.order_id, count(*) as hits from pred
       join act on pred.order_id = act.order_id and pred.product_id = act.product_id group by 1, 2),
c as (
  select th.threshold, tor.order_id, coalesce(np.predicted, 0) as predicted,
         coalesce(na.actual, 0) as actual, coalesce(nh.hits, 0) as hits
  from th cross join tor
  left join np on np.threshold = th.threshold and np.order_id = tor.order_id
  left join na on na.order_id = tor.order_id
  left join nh on nh.threshold = th.threshold and nh.order_id = tor.order_id
)
select threshold,
       avg(case when predicted = 0 and actual = 0 then 1.0 when predicted = 0 or actual = 0 then 0.0
                else 2 * hits / (predicted + actual) end) as mean_f1,
       sum(predicted) as predicted_lines
from c group by threshold

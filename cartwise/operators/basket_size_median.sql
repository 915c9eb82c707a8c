-- Rounded median prior basket size per train user; an order without lines counts as size 1.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'train'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
s as (select order_id, count(*) as n from l group by 1)
select po.user_id, cast(round_even(median(coalesce(s.n, 1)), 0) as integer) as median_num_prod
from po left join s on po.order_id = s.order_id
group by po.user_id

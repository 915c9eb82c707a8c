-- Number of prior and train orders per basket size.
with o as (select distinct * from shop_orders),
l as (select order_id, 'prior' as eval_set from (select distinct * from prior_lines)
      union all select order_id, 'train' from (select distinct * from train_lines)),
s as (select order_id, eval_set, count(*) as n from l group by 1, 2)
select o.eval_set, cast(coalesce(s.n, 0) as bigint) as basket_size, count(*) as orders
from o left join s on o.order_id = s.order_id and o.eval_set = s.eval_set
where o.eval_set in ('prior', 'train')
group by 1, 2

-- Prior orders, empty prior orders, variant A span, single pairs and final eval_set per user.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
po as (
  select *, sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior'
),
a as (
  select user_id, count(*) as prior_orders,
         sum(case when order_id in (select order_id from l) then 0 else 1 end) as empty_prior_orders,
         max(cumsum_days) as max_period
  from po group by 1
),
s as (
  select user_id, count(*) as single_pairs from (
    select o.user_id, l.product_id from l join o on l.order_id = o.order_id
    group by 1, 2 having count(*) = 1) group by 1
),
f as (select user_id, arg_max(eval_set, (order_number, order_id)) as final_eval_set
      from o where eval_set <> 'prior' group by 1)
select a.user_id, a.prior_orders, cast(a.empty_prior_orders as bigint) as empty_prior_orders, a.max_period,
       coalesce(s.single_pairs, 0) as single_pairs, f.final_eval_set
from a left join s on a.user_id = s.user_id left join f on a.user_id = f.user_id

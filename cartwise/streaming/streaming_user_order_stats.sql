-- Per user: distinct orders, last order number, mean of known day gaps, set of the non-prior order.
with o as (select distinct * from shop_orders)
select user_id, count(*) as orders, max(order_number) as last_order_number,
       avg(days_since_prior_order) as mean_days,
       max(case when eval_set <> 'prior' then eval_set end) as final_eval_set
from o
group by 1

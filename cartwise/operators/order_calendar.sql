-- Running days per prior order of each user (variant A: every prior order) and the user's span.
with o as (select distinct * from shop_orders),
c as (
  select user_id, order_id, order_number,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior'
)
select user_id, order_id, order_number, cumsum_days,
       max(cumsum_days) over (partition by user_id) as max_period
from c

-- Per-user order, span, product and reorder statistics with the user's final order.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
a as (
  select user_id, max(order_number) as user_orders,
         coalesce(sum(days_since_prior_order), 0.0) as user_period,
         avg(days_since_prior_order) as user_mean_days_since_prior
  from o where eval_set = 'prior' group by 1
),
b as (
  select o.user_id, count(*) as user_total_products,
         sum(case when l.reordered = 1 then 1 else 0 end)
           / nullif(sum(case when o.order_number > 1 then 1 else 0 end), 0) as user_reorder_ratio,
         count(distinct l.product_id) as user_distinct_products
  from l join o on l.order_id = o.order_id group by 1
),
n as (
  select user_id, order_id, eval_set, days_since_prior_order as time_since_last_order
  from o where eval_set <> 'prior'
)
select a.user_id, a.user_orders, a.user_period, a.user_mean_days_since_prior,
       b.user_total_products, b.user_reorder_ratio, b.user_distinct_products,
       b.user_total_products / a.user_orders as user_average_basket,
       n.order_id, n.eval_set, n.time_since_last_order
from a join b on a.user_id = b.user_id join n on a.user_id = n.user_id

-- Variant B basket texts scored by up_order_rate > 0.21; orders without positives get 'None'.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
t as (select distinct * from train_lines),
ol as (select l.*, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
       from l join o on l.order_id = o.order_id),
up as (
  select user_id, product_id, count(*) as up_orders, min(order_number) as up_first_order,
         max(order_number) as up_last_order, avg(add_to_cart_order) as up_average_cart_position,
         coalesce(stddev_samp(add_to_cart_order), 0.0) as sd_cart,
         arg_max(add_to_cart_order, (order_number, order_id)) as last_cart
  from ol group by 1, 2
),
ps as (select product_id, count(*) as prod_orders, sum(reordered) / count(*) as prod_reorder_ratio
       from ol group by 1),
ua as (
  select user_id, max(order_number) as user_orders,
         coalesce(sum(days_since_prior_order), 0.0) as user_period,
         avg(days_since_prior_order) as user_mean_days_since_prior
  from o where eval_set = 'prior' group by 1
),
ub as (
  select user_id, count(*) as user_total_products,
         sum(case when reordered = 1 then 1 else 0 end)
           / nullif(sum(case when order_number > 1 then 1 else 0 end), 0) as user_reorder_ratio,
         count(distinct product_id) as user_distinct_products
  from ol group by 1
),
un as (select user_id, order_id, eval_set, days_since_prior_order as time_since_last_order
       from o where eval_set <> 'prior'),
us as (
  select ua.*, ub.user_total_products, ub.user_reorder_ratio, ub.user_distinct_products,
         ub.user_total_products / ua.user_orders as user_average_basket,
         un.order_id, un.eval_set, un.time_since_last_order
  from ua join ub on ua.user_id = ub.user_id join un on ua.user_id = un.user_id
),
cal as (
  select user_id, order_id, order_number, coalesce(days_since_prior_order, 0) as d,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from o where eval_set = 'prior' and order_id in (select order_id from l)
),
cal2 as (select *, max(cumsum_days) over (partition by user_id) as max_period from cal),
g as (
  select c.user_id, l.product_id, c.d, c.max_period,
         c.cumsum_days - lag(c.cumsum_days) over (
           partition by c.user_id, l.product_id order by c.order_number, c.order_id) as gap
  from l join cal2 c on l.order_id = c.order_id
),
gp as (select user_id, product_id, count(*) as n, avg(gap) as mean_gap, max(d) as d_x, max(max_period) as max_period
       from g group by 1, 2),
fy as (select user_id, arg_max(days_since_prior_order, (order_number, order_id)) as d_y
       from o where eval_set <> 'prior' group by 1),
gm as (
  select gp.user_id, gp.product_id,
         case when gp.n >= 2 then round_even(gp.mean_gap, 0)
              else ((gp.max_period - gp.d_x) + fy.d_y) * 2 end as avg_prod_gap
  from gp left join fy on gp.user_id = fy.user_id
  where gp.n >= 2 or fy.user_id is not null
),
lab as (select ot.user_id, t.product_id, t.reordered
        from t join o ot on t.order_id = ot.order_id where ot.eval_set = 'train'),
m as (
  select up.user_id, up.product_id, us.order_id, us.eval_set,
         up.up_orders, up.up_first_order, up.up_last_order, up.up_average_cart_position,
         ps.prod_orders, ps.prod_reorder_ratio,
         us.user_orders, us.user_period, us.user_mean_days_since_prior, us.user_total_products,
         us.user_reorder_ratio, us.user_distinct_products, us.user_average_basket, us.time_since_last_order,
         gm.avg_prod_gap,
         case when coalesce((up.last_cart - up.up_average_cart_position) / nullif(up.sd_cart, 0), 0.0) > 2.1
              then 1 else 0 end as cart_order_down,
         up.up_orders / us.user_orders as up_order_rate,
         us.user_orders - up.up_last_order as up_orders_since_last_order,
         up.up_orders / (us.user_orders - up.up_first_order + 1) as up_order_rate_since_first_order,
         lab.reordered
  from up
  join gm on up.user_id = gm.user_id and up.product_id = gm.product_id
  join ps on up.product_id = ps.product_id
  join us on up.user_id = us.user_id
  left join lab on up.user_id = lab.user_id and up.product_id = lab.product_id
)
select order_id,
       coalesce(nullif(array_to_string(list_sort(list_distinct(
         list(product_id) filter (where up_order_rate > 0.21))), ' '), ''), 'None') as products
from m where eval_set = 'test'
group by order_id

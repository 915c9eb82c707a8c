-- Longest run of a user's successive prior orders that all hold the product.
with recursive o as (select distinct * from shop_orders where eval_set = 'prior'),
l as (select distinct order_id, product_id from prior_lines),
s as (select user_id, order_id, row_number() over (partition by user_id order by order_number, order_id) as step from o),
x as (select s.user_id, l.product_id, s.step from l join s on l.order_id = s.order_id),
r as (
  select user_id, product_id, step, 1 as length from x
  where not exists (select 1 from x y where y.user_id = x.user_id and y.product_id = x.product_id and y.step = x.step - 1)
  union all
  select x.user_id, x.product_id, x.step, r.length + 1
  from r join x on x.user_id = r.user_id and x.product_id = r.product_id and x.step = r.step + 1
)
select user_id, product_id, max(length) as longest_streak from r group by 1, 2

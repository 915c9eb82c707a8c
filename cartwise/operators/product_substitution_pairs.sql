-- Pairs of one aisle between which users switch at least 20 times, at most a tenth of their orders holding both.
with o as (select distinct * from shop_orders where eval_set = 'prior'),
x as (
  select distinct o.user_id, o.order_number, o.order_id, l.product_id, p.aisle_id
  from prior_lines l join o on l.order_id = o.order_id join products p on l.product_id = p.product_id
  where p.aisle_id is not null
),
u as (select distinct user_id, product_id, aisle_id from x),
pairs as (
  select a.user_id, a.aisle_id, a.product_id as product_a, b.product_id as product_b
  from u a join u b on a.user_id = b.user_id and a.aisle_id = b.aisle_id and a.product_id < b.product_id
),
held as (
  select p.user_id, p.aisle_id, product_a, product_b, order_number, order_id,
         bool_or(x.product_id = product_a) as has_a, bool_or(x.product_id = product_b) as has_b
  from pairs p join x on x.user_id = p.user_id and x.aisle_id = p.aisle_id and x.product_id in (product_a, product_b)
  group by all
),
steps as (
  select user_id, aisle_id, product_a, product_b, has_a <> lag(has_a) over (
    partition by user_id, aisle_id, product_a, product_b order by order_number, order_id) as switched
  from held where has_a <> has_b
),
s as (select product_a, product_b, aisle_id, count(*) filter (switched) as switches from steps group by all),
h as (
  select product_a, product_b, aisle_id, count(distinct user_id) as users, count(*) as either,
         count(*) filter (has_a and has_b) as together
  from held group by all
)
select product_a, product_b, aisle_id, users, either, together, switches
from h join s using (product_a, product_b, aisle_id)
where switches >= 20 and 10 * together <= either

-- Variant A feature rows of test users (no label).
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
t as (select distinct * from train_lines),
u as (select distinct user_id from o where eval_set = 'test'),
po as (select * from o where eval_set = 'prior' and user_id in (select user_id from u)),
cal as (
  select order_id, user_id, order_number, order_dow, order_hour_of_day,
         sum(coalesce(days_since_prior_order, 0)) over (
           partition by user_id order by order_number, order_id
           rows between unbounded preceding and current row) as cumsum_days
  from po
),
x as (
  select c.*, l.product_id, l.add_to_cart_order,
         c.cumsum_days - lag(c.cumsum_days) over (
           partition by c.user_id, l.product_id order by c.order_number, c.order_id) as gap
  from l join cal c on l.order_id = c.order_id
),
gm as (
  select user_id, product_id, cast(round_even(median(gap), 0) as integer) as median_prod_day_gap
  from x where gap is not null and gap <> 0 group by 1, 2
),
oc as (select user_id, count(*) as order_count from po group by 1),
pp as (
  select x.user_id, x.product_id,
         cast(round_even(count(*) / max(oc.order_count) * 10, 0) as integer) as prod_prob_rank
  from x join oc on x.user_id = oc.user_id group by 1, 2
),
dpc as (
  select user_id, product_id, dp, count(*) as n from (
    select user_id, product_id, case when order_hour_of_day is null then null
            when order_hour_of_day >= 6 and order_hour_of_day < 12 then 'M'
            when order_hour_of_day >= 12 and order_hour_of_day < 18 then 'A'
            when order_hour_of_day >= 18 and order_hour_of_day < 23 then 'E'
            else 'O' end as dp
    from x where order_hour_of_day is not null) group by 1, 2, 3
),
dpm as (
  select user_id, product_id, dp as day_part from (
    select *, row_number() over (partition by user_id, product_id order by n desc, dp) as rn from dpc)
  where rn = 1
),
wkc as (
  select user_id, product_id, wk, count(*) as n from (
    select user_id, product_id, case when order_dow is null then null when order_dow > 0 and order_dow < 6 then 0 else 1 end as wk
    from x where order_dow is not null) group by 1, 2, 3
),
wkm as (
  select user_id, product_id, wk as weekend from (
    select *, rank() over (partition by user_id, product_id order by n desc) as rk from wkc)
  where rk = 1
),
bm as (
  select po.user_id, cast(round_even(median(coalesce(sz.n, 1)), 0) as integer) as median_num_prod
  from po left join (select order_id, count(*) as n from l group by 1) sz on po.order_id = sz.order_id
  group by 1
),
cs as (
  select user_id, product_id, avg(add_to_cart_order) as mean_cart,
         stddev_samp(add_to_cart_order) as sd_cart,
         arg_max(add_to_cart_order, (order_number, order_id)) as last_cart
  from x group by 1, 2
),
ct as (
  select user_id, product_id,
         case when coalesce((last_cart - mean_cart) / nullif(sd_cart, 0), 0.0) > 2.1 then 1 else 0 end
           as cart_order_down
  from cs where sd_cart is not null
),
nx as (
  select user_id,
         case when order_hour_of_day is null then null
            when order_hour_of_day >= 6 and order_hour_of_day < 12 then 'M'
            when order_hour_of_day >= 12 and order_hour_of_day < 18 then 'A'
            when order_hour_of_day >= 18 and order_hour_of_day < 23 then 'E'
            else 'O' end as day_part_recent,
         case when order_dow is null then null when order_dow > 0 and order_dow < 6 then 0 else 1 end as weekend_recent,
         coalesce(days_since_prior_order, 0.0) as days_since_prior_order
  from (select *, row_number() over (partition by user_id order by order_number desc, order_id desc) as rn
        from o where eval_set = 'test')
  where rn = 1
)
select gm.user_id, gm.product_id, gm.median_prod_day_gap, pp.prod_prob_rank, dpm.day_part, wkm.weekend,
       bm.median_num_prod, p.aisle_id, p.department_id, ct.cart_order_down,
       nx.day_part_recent, nx.weekend_recent, nx.days_since_prior_order
from gm
join pp on gm.user_id = pp.user_id and gm.product_id = pp.product_id
join dpm on gm.user_id = dpm.user_id and gm.product_id = dpm.product_id
join wkm on gm.user_id = wkm.user_id and gm.product_id = wkm.product_id
join bm on gm.user_id = bm.user_id
join products p on gm.product_id = p.product_id
join ct on gm.user_id = ct.user_id and gm.product_id = ct.product_id
join nx on gm.user_id = nx.user_id

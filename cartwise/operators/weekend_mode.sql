-- Weekend value most frequent in each train user's (user, product) purchases; ties keep both.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'train'),
x as (
  select o.user_id, l.product_id,
         case when o.order_dow > 0 and o.order_dow < 6 then 0 else 1 end as weekend
  from l join o on l.order_id = o.order_id
  where o.eval_set = 'prior' and o.user_id in (select user_id from u)
    and o.order_dow is not null
),
c as (select user_id, product_id, weekend, count(*) as weekend_count from x group by 1, 2, 3),
r as (select *, rank() over (partition by user_id, product_id order by weekend_count desc) as rk from c)
select user_id, product_id, weekend, weekend_count from r where rk = 1

-- Most frequent day part of each train user's (user, product) purchases; ties alphabetical.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
u as (select distinct user_id from o where eval_set = 'train'),
x as (
  select o.user_id, l.product_id,
         case when o.order_hour_of_day >= 6 and o.order_hour_of_day < 12 then 'M'
              when o.order_hour_of_day >= 12 and o.order_hour_of_day < 18 then 'A'
              when o.order_hour_of_day >= 18 and o.order_hour_of_day < 23 then 'E'
              else 'O' end as day_part
  from l join o on l.order_id = o.order_id
  where o.eval_set = 'prior' and o.user_id in (select user_id from u)
    and o.order_hour_of_day is not null
),
c as (select user_id, product_id, day_part, count(*) as day_part_count from x group by 1, 2, 3),
r as (
  select *, row_number() over (partition by user_id, product_id
                               order by day_part_count desc, day_part) as rn
  from c
)
select user_id, product_id, day_part, day_part_count from r where rn = 1

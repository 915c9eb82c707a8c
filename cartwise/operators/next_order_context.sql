-- Time features of each train user's final order.
with o as (select distinct * from shop_orders),
f as (
  select *, row_number() over (partition by user_id order by order_number desc, order_id desc) as rn
  from o where eval_set = 'train'
)
select user_id, order_id,
       case when order_hour_of_day is null then null
            when order_hour_of_day >= 6 and order_hour_of_day < 12 then 'M'
            when order_hour_of_day >= 12 and order_hour_of_day < 18 then 'A'
            when order_hour_of_day >= 18 and order_hour_of_day < 23 then 'E'
            else 'O' end as day_part_recent,
       case when order_dow is null then null
            when order_dow > 0 and order_dow < 6 then 0 else 1 end as weekend_recent,
       coalesce(days_since_prior_order, 0.0) as days_since_prior_order
from f where rn = 1

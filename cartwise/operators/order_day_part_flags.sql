-- Day part and weekend flag of every order.
with o as (select distinct * from shop_orders)
select order_id, user_id, eval_set,
       case when order_hour_of_day is null then null
            when order_hour_of_day >= 6 and order_hour_of_day < 12 then 'M'
            when order_hour_of_day >= 12 and order_hour_of_day < 18 then 'A'
            when order_hour_of_day >= 18 and order_hour_of_day < 23 then 'E'
            else 'O' end as day_part,
       case when order_dow is null then null
            when order_dow > 0 and order_dow < 6 then 0 else 1 end as weekend
from o

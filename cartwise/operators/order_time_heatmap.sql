-- Orders and distinct users per weekday and hour.
with o as (select distinct * from shop_orders)
select order_dow, order_hour_of_day, count(*) as orders, count(distinct user_id) as users
from o group by 1, 2

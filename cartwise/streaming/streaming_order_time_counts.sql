-- Distinct orders per weekday and hour.
select order_dow, order_hour_of_day, count(distinct order_id) as orders
from shop_orders
group by 1, 2

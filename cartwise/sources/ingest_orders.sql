-- Valid orders: distinct rows that pass the row rules and whose order_id has one distinct row.
with r as (select distinct * from shop_orders),
v as (select order_id, count(*) as versions from r where order_id is not null group by order_id)
select r.order_id, r.user_id, r.eval_set, r.order_number, r.order_dow, r.order_hour_of_day,
       r.days_since_prior_order
from r join v on r.order_id = v.order_id
where v.versions = 1
  and r.user_id is not null and r.eval_set is not null and r.order_number is not null
  and r.eval_set in ('prior', 'train', 'test')
  and r.order_number >= 1
  and (r.order_dow is null or r.order_dow between 0 and 6)
  and (r.order_hour_of_day is null or r.order_hour_of_day between 0 and 23)
  and (r.days_since_prior_order is null or r.days_since_prior_order between 0 and 30)

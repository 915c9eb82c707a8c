-- Per user, the 5 products in most prior orders; ties by later last order, then smaller id.
with o as (select distinct * from shop_orders),
l as (select distinct * from prior_lines),
c as (
  select o.user_id, l.product_id, count(*) as purchases, max(o.order_number) as last_order_number
  from l join o on l.order_id = o.order_id group by 1, 2
),
r as (select *, row_number() over (partition by user_id
                 order by purchases desc, last_order_number desc, product_id) as rank from c)
select user_id, cast(rank as integer) as rank, product_id, purchases, last_order_number from r where rank <= 5

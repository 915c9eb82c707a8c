-- Orders per days_since_prior_order value (null included) and its share.
with o as (select distinct * from shop_orders),
c as (select days_since_prior_order, count(*) as orders from o group by 1)
select days_since_prior_order, orders, orders / sum(orders) over () as share from c

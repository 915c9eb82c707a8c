-- Counts of the known defects in the raw tables.
with o as (select * from shop_orders),
od as (select distinct * from shop_orders)
select 'shop_orders' as table_name, 'repeated_rows' as "check", (select count(*) from o) - (select count(*) from od) as "count"
union all select 'shop_orders', 'null_days_not_first', (select count(*) from o where days_since_prior_order is null and order_number > 1)
union all select 'shop_orders', 'null_dow', (select count(*) from o where order_dow is null)
union all select 'shop_orders', 'null_hour', (select count(*) from o where order_hour_of_day is null)
union all select 'shop_orders', 'users_without_final', (select count(*) from (select user_id from o group by 1 having sum(case when eval_set <> 'prior' then 1 else 0 end) = 0))
union all select 'prior_lines', 'repeated_rows', (select count(*) from prior_lines) - (select count(*) from (select distinct * from prior_lines))
union all select 'prior_lines', 'orphan_lines', (select count(*) from prior_lines where order_id not in (select order_id from o))
union all select 'prior_lines', 'unknown_product', (select count(*) from prior_lines where product_id not in (select product_id from products))
union all select 'train_lines', 'repeated_rows', (select count(*) from train_lines) - (select count(*) from (select distinct * from train_lines))
union all select 'train_lines', 'orphan_lines', (select count(*) from train_lines where order_id not in (select order_id from o))
union all select 'train_lines', 'unknown_product', (select count(*) from train_lines where product_id not in (select product_id from products))
union all select 'products', 'null_name', (select count(*) from products where product_name is null)
union all select 'products', 'null_aisle', (select count(*) from products where aisle_id is null)
union all select 'products', 'null_department', (select count(*) from products where department_id is null)
union all select 'products', 'unknown_aisle', (select count(*) from products where aisle_id is not null and aisle_id not in (select aisle_id from aisles))
union all select 'products', 'unknown_department', (select count(*) from products where department_id is not null and department_id not in (select department_id from departments))
union all select 'products', 'shared_name', (select coalesce(sum(c), 0) from (select product_name, count(*) as c from products where product_name is not null group by 1 having count(*) > 1))

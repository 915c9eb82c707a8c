-- Products with known aisle and department, names in place of ids.
select p.product_id, p.product_name, a.aisle, d.department
from products p join aisles a on p.aisle_id = a.aisle_id
join departments d on p.department_id = d.department_id

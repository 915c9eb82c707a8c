-- Rules x -> y with support, confidence and lift; min support 50 orders, min confidence 0.1.
with l as (select distinct order_id, product_id from prior_lines),
n as (select count(distinct order_id) as total from l),
px as (select product_id, count(*) as c from l group by 1),
pr as (
  select a.product_id as x, b.product_id as y, count(*) as orders
  from l a join l b on a.order_id = b.order_id and a.product_id <> b.product_id
  group by 1, 2 having count(*) >= 50
)
select pr.x as antecedent, pr.y as consequent, pr.orders,
       pr.orders / n.total as support,
       pr.orders / cx.c as confidence,
       pr.orders / cx.c * n.total / cy.c as lift
from pr join px cx on pr.x = cx.product_id join px cy on pr.y = cy.product_id, n
where pr.orders / cx.c >= 0.1

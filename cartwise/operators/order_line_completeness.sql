-- Per order found in orders or lines: presence, distinct lines and status.
with o as (select distinct order_id, eval_set from shop_orders),
l as (select order_id, count(distinct product_id) as lines from
        (select order_id, product_id from prior_lines union all select order_id, product_id from train_lines)
      group by 1),
j as (
  select coalesce(o.order_id, l.order_id) as order_id, o.order_id is not null as in_orders,
         o.eval_set, coalesce(l.lines, 0) as lines
  from o full outer join l on o.order_id = l.order_id
)
select order_id, in_orders, eval_set, lines,
       case when not in_orders then 'orphan'
            when eval_set = 'test' and lines = 0 then 'expected_empty'
            when eval_set = 'test' then 'unexpected_lines'
            when lines = 0 then 'empty' else 'ok' end as status
from j

-- Per eval_set and department: lines, first-time purchases and their share.
with l as (select *, 'prior' as eval_set from (select distinct * from prior_lines)
           union all select *, 'train' from (select distinct * from train_lines))
select l.eval_set, p.department_id, count(*) as lines,
       sum(case when l.reordered = 0 then 1 else 0 end) as first_time,
       sum(case when l.reordered = 0 then 1 else 0 end) / count(*) as first_time_share
from l join products p on l.product_id = p.product_id
group by 1, 2

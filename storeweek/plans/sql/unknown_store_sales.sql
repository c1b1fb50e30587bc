with
-- @include _latest
select s.store_id, cast(count(*) as bigint) as sales_rows, cast(sum(s.weekly_sales) as decimal(22,2)) as total_sales
from latest_sales s
where not exists (select 1 from latest_stores t where t.store_id = s.store_id)
group by s.store_id

with
-- @include _latest
select s.store_id, s.sales_date, cast(count(*) as bigint) as sales_rows
from latest_sales s
where not exists (select 1 from latest_features f where f.store_id = s.store_id and f.sales_date = s.sales_date)
group by s.store_id, s.sales_date

with
-- @include _latest
select cast(strftime(sales_date, '%Y%m%d') as integer) as date_id,
       cast(sum(case when is_holiday then 1 else 0 end) as bigint) as true_rows,
       cast(sum(case when not is_holiday then 1 else 0 end) as bigint) as false_rows
from latest_sales group by sales_date
having sum(case when is_holiday then 1 else 0 end) > 0 and sum(case when not is_holiday then 1 else 0 end) > 0

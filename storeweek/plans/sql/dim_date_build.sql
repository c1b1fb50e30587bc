with
-- @include _latest
select cast(strftime(sales_date, '%Y%m%d') as integer) as date_id, sales_date as store_date,
       case when sum(case when is_holiday then 1 else 0 end) + sum(case when not is_holiday then 1 else 0 end) = 0 then null
            else sum(case when is_holiday then 1 else 0 end) >= sum(case when not is_holiday then 1 else 0 end) end as is_holiday,
       timestamp '2024-04-29 05:30:00' as insert_date, timestamp '2024-04-29 05:30:00' as update_date
from latest_sales group by sales_date

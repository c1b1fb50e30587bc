with
-- @include _latest
select s.store_id, s.dept_id, cast(strftime(s.sales_date, '%Y%m%d') as integer) as date_id,
       s.weekly_sales as store_weekly_sales, f.store_temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3,
       f.markdown4, f.markdown5, f.cpi, f.unemployment,
       date '2024-04-29' as vrsn_start_date, date '9999-12-31' as vrsn_end_date,
       timestamp '2024-04-29 05:30:00' as insert_date, timestamp '2024-04-29 05:30:00' as update_date
from latest_sales s left join latest_features f on s.store_id = f.store_id and s.sales_date = f.sales_date

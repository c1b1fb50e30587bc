select store as store_id, dept as dept_id, date as sales_date, cast(count(*) as bigint) as occurrences
from raw_sales group by store, dept, date having count(*) > 1

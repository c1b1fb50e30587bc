select store, dept, date, cast(count(distinct _source_file) as bigint) as files,
       cast(count(distinct weekly_sales) + max(case when weekly_sales is null then 1 else 0 end) as bigint) as amounts,
       min(_loaded_at) as first_loaded_at, max(_loaded_at) as last_loaded_at
from raw_sales where store is not null and dept is not null and date is not null
group by store, dept, date having count(distinct _source_file) > 1

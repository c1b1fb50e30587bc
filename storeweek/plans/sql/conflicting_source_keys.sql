with top as (
  select *, rank() over (partition by store, dept, date order by _loaded_at desc, _source_file desc) as rk
  from raw_sales where store is not null and dept is not null and date is not null
)
select store as store_id, dept as dept_id, date as sales_date, min(_source_file) as source_file,
       cast(count(*) as bigint) as lines,
       cast(count(distinct coalesce(cast(weekly_sales as varchar), '~') || '|' || coalesce(cast(isholiday as varchar), '~')) as bigint) as distinct_versions
from top where rk = 1
group by store, dept, date
having count(distinct coalesce(cast(weekly_sales as varchar), '~') || '|' || coalesce(cast(isholiday as varchar), '~')) > 1

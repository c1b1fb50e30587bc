with
-- @include _loaded
, feed_name as (select 'sales' as feed),
-- @include _fields
, typed as (
  select *,
    case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as store,
    case when regexp_full_match(f[2], '[+-]?[0-9]+') then try_cast(f[2] as bigint) end as dept,
    case when regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(f[3] as date) end as date,
    try_cast(f[4] as decimal(12,2)) as weekly_sales,
    case when upper(f[5]) = 'TRUE' then true when upper(f[5]) = 'FALSE' then false end as isholiday
  from split
)
select store, dept, date, weekly_sales, isholiday, timestamp '2024-04-29 04:00:00' as _loaded_at, path as _source_file
from typed
where nf = 5 and (f[1] is null or store is not null) and (f[2] is null or dept is not null)
  and (f[3] is null or date is not null) and (f[4] is null or weekly_sales is not null)
  and (f[5] is null or isholiday is not null)

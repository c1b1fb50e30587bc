with
-- @include _loaded
, feed_name as (select 'features' as feed),
-- @include _fields
, typed as (
  select *,
    case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as store,
    case when regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(f[2] as date) end as date,
    try_cast(f[3] as decimal(5,2)) as temperature, try_cast(f[4] as decimal(5,3)) as fuel_price,
    try_cast(f[5] as decimal(10,2)) as markdown1, try_cast(f[6] as decimal(10,2)) as markdown2,
    try_cast(f[7] as decimal(10,2)) as markdown3, try_cast(f[8] as decimal(10,2)) as markdown4,
    try_cast(f[9] as decimal(10,2)) as markdown5, try_cast(f[10] as decimal(10,4)) as cpi,
    try_cast(f[11] as decimal(5,3)) as unemployment,
    case when upper(f[12]) = 'TRUE' then true when upper(f[12]) = 'FALSE' then false end as isholiday
  from split
)
select store, date, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment,
       isholiday, timestamp '2024-04-29 04:00:00' as _loaded_at, path as _source_file
from typed
where nf = 12 and (f[1] is null or store is not null) and (f[2] is null or date is not null)
  and (f[3] is null or temperature is not null) and (f[4] is null or fuel_price is not null)
  and (f[5] is null or markdown1 is not null) and (f[6] is null or markdown2 is not null)
  and (f[7] is null or markdown3 is not null) and (f[8] is null or markdown4 is not null)
  and (f[9] is null or markdown5 is not null) and (f[10] is null or cpi is not null)
  and (f[11] is null or unemployment is not null) and (f[12] is null or isholiday is not null)

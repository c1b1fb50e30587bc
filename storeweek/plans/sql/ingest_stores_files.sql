with
-- @include _loaded
, feed_name as (select 'stores' as feed),
-- @include _fields
, typed as (
  select *,
    case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as store,
    f[2] as type,
    case when regexp_full_match(f[3], '[+-]?[0-9]+') then try_cast(f[3] as bigint) end as size
  from split
)
select store, type, size, timestamp '2024-04-29 04:00:00' as _loaded_at, path as _source_file
from typed
where nf = 3 and (f[1] is null or store is not null) and (f[3] is null or size is not null)

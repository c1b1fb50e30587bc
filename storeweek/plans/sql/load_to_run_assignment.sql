with files as (
  select _source_file as path, min(_loaded_at) as loaded_at, count(*) as rows_loaded from (
    select _source_file, _loaded_at from raw_sales union all
    select _source_file, _loaded_at from raw_features union all
    select _source_file, _loaded_at from raw_stores) u
  group by _source_file
), assigned as (
  select f.*, (select r.run_id from build_runs r where r.status = 'succeeded' and r.run_ts >= f.loaded_at
               order by r.run_ts, r.run_id limit 1) as run_id
  from files f
)
select split_part(a.path, '/', 1) as feed, a.path, a.loaded_at, cast(a.rows_loaded as bigint) as rows_loaded,
       cast(a.run_id as bigint) as run_id,
       try_cast(split_part(a.path, '/', 2) || '-' || split_part(a.path, '/', 3) || '-' || split_part(a.path, '/', 4) as date) as folder_date,
       (a.run_id is null or cast(r.run_ts as date) > try_cast(split_part(a.path, '/', 2) || '-' || split_part(a.path, '/', 3) || '-' || split_part(a.path, '/', 4) as date)) as late
from assigned a left join build_runs r on r.run_id = a.run_id

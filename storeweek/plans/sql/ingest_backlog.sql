with
-- @include _loaded
, listed as (
  select split_part(f.path, '/', 1) as feed,
         exists (select 1 from loaded l where l.feed = split_part(f.path, '/', 1) and l.path = f.path) as is_loaded
  from landing_files f where f.length > 0
), feeds as (select unnest(['stores', 'sales', 'features']) as feed)
select d.feed,
       cast(coalesce(sum(case when not l.is_loaded then 1 else 0 end), 0) as bigint) as pending_files,
       cast(coalesce(sum(case when l.is_loaded then 1 else 0 end), 0) as bigint) as loaded_files
from feeds d left join listed l on l.feed = d.feed
group by d.feed

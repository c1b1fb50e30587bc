with loads as (
  select store, _loaded_at, _source_file, min(type) as type, min(size) as size
  from raw_stores where store is not null
  group by store, _loaded_at, _source_file
  having count(distinct coalesce(type, '~') || '|' || coalesce(cast(size as varchar), '~')) = 1
), seq as (
  select store, _loaded_at,
         lag(type) over w as old_type, type as new_type, lag(size) over w as old_size, size as new_size,
         lag(_loaded_at) over w as prev
  from loads window w as (partition by store order by _loaded_at, _source_file)
)
select store, _loaded_at as loaded_at, old_type, new_type, old_size, new_size from seq
where prev is not null and (old_type is distinct from new_type or old_size is distinct from new_size)

-- Latest-load state of each raw table with no cutoff: per key, the rows of the
-- greatest _loaded_at, then _source_file; a key whose rows there disagree
-- (NULL equal to NULL) has no current row.
ls_top as (
  select *, rank() over (partition by store, dept, date order by _loaded_at desc, _source_file desc) as rk
  from raw_sales where store is not null and dept is not null and date is not null
),
latest_sales as (
  select store as store_id, dept as dept_id, date as sales_date,
         min(weekly_sales) as weekly_sales, bool_and(isholiday) as is_holiday
  from ls_top where rk = 1
  group by store, dept, date
  having count(distinct coalesce(cast(weekly_sales as varchar), '~') || '|' || coalesce(cast(isholiday as varchar), '~')) = 1
),
lf_top as (
  select *, rank() over (partition by store, date order by _loaded_at desc, _source_file desc) as rk
  from raw_features where store is not null and date is not null
),
latest_features as (
  select store as store_id, date as sales_date,
         min(temperature) as store_temperature, min(fuel_price) as fuel_price,
         min(markdown1) as markdown1, min(markdown2) as markdown2, min(markdown3) as markdown3,
         min(markdown4) as markdown4, min(markdown5) as markdown5, min(cpi) as cpi,
         min(unemployment) as unemployment, bool_and(isholiday) as is_holiday
  from lf_top where rk = 1
  group by store, date
  having count(distinct concat_ws('|', coalesce(cast(temperature as varchar), '~'), coalesce(cast(fuel_price as varchar), '~'),
         coalesce(cast(markdown1 as varchar), '~'), coalesce(cast(markdown2 as varchar), '~'), coalesce(cast(markdown3 as varchar), '~'),
         coalesce(cast(markdown4 as varchar), '~'), coalesce(cast(markdown5 as varchar), '~'), coalesce(cast(cpi as varchar), '~'),
         coalesce(cast(unemployment as varchar), '~'), coalesce(cast(isholiday as varchar), '~'))) = 1
),
lst_top as (
  select *, rank() over (partition by store order by _loaded_at desc, _source_file desc) as rk
  from raw_stores where store is not null
),
latest_stores as (
  select store as store_id, min(type) as store_type, min(size) as store_size
  from lst_top where rk = 1
  group by store
  having count(distinct coalesce(type, '~') || '|' || coalesce(cast(size as varchar), '~')) = 1
)

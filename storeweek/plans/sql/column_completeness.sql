select column_name, cast(total_rows as bigint) as total_rows, cast(non_null_rows as bigint) as non_null_rows from (
  select 'temperature' as column_name, count(*) as total_rows, count(temperature) as non_null_rows from raw_features
  union all select 'fuel_price', count(*), count(fuel_price) from raw_features
  union all select 'markdown1', count(*), count(markdown1) from raw_features
  union all select 'markdown2', count(*), count(markdown2) from raw_features
  union all select 'markdown3', count(*), count(markdown3) from raw_features
  union all select 'markdown4', count(*), count(markdown4) from raw_features
  union all select 'markdown5', count(*), count(markdown5) from raw_features
  union all select 'cpi', count(*), count(cpi) from raw_features
  union all select 'unemployment', count(*), count(unemployment) from raw_features
  union all select 'isholiday', count(*), count(isholiday) from raw_features
) t

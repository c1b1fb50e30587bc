-- Files already in a raw table, by feed.
loaded as (
  select distinct 'stores' as feed, _source_file as path from raw_stores
  union select distinct 'sales', _source_file from raw_sales
  union select distinct 'features', _source_file from raw_features
)

-- Data lines of the pending files, split into unquoted text fields ('NA' and
-- the empty field become NULL).  The landing files quote single values, so a
-- field never holds a comma.
pending as (
  select f.path from landing_files f
  where f.length > 0 and split_part(f.path, '/', 1) = (select feed from feed_name)
    and not exists (select 1 from loaded l where l.feed = split_part(f.path, '/', 1) and l.path = f.path)
),
data_lines as (
  select distinct path, line_no, line from landing_lines
  where line_no > 1 and path in (select path from pending)
),
split as (
  select path, line_no, line, len(string_split(line, ',')) as nf,
         list_transform(string_split(line, ','),
           lambda x: case when regexp_replace(regexp_replace(x, '^"(.*)"$', '\1'), '""', '"', 'g') in ('', 'NA') then null
                     else regexp_replace(regexp_replace(x, '^"(.*)"$', '\1'), '""', '"', 'g') end) as f
  from data_lines
)

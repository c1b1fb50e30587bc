with
-- @include _loaded
select split_part(f.path, '/', 1) as feed, f.path, f.length, f.modified_at,
       exists (select 1 from loaded l where l.feed = split_part(f.path, '/', 1) and l.path = f.path) as loaded
from landing_files f where f.length > 0

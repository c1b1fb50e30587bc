with
-- @include _latest
, pairs as (select distinct store_id, dept_id from latest_sales)
select p.store_id, p.dept_id, s.store_type, s.store_size,
       timestamp '2024-04-29 05:30:00' as insert_date, timestamp '2024-04-29 05:30:00' as update_date
from pairs p join latest_stores s on p.store_id = s.store_id

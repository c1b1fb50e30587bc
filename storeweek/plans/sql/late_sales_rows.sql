with marks as (
  select a._loaded_at, (select max(b.date) from raw_sales b where b._loaded_at < a._loaded_at) as watermark
  from (select distinct _loaded_at from raw_sales) a
)
select r._source_file as source_file, cast(count(*) as bigint) as late_rows, min(r.date) as min_date, max(m.watermark) as watermark
from raw_sales r join marks m on r._loaded_at = m._loaded_at
where r.date is not null and r.date < m.watermark
group by r._source_file

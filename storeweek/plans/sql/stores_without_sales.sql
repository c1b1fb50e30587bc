with
-- @include _latest
select t.store_id, t.store_type, t.store_size from latest_stores t
where not exists (select 1 from latest_sales s where s.store_id = t.store_id)

with
-- @include _latest
select f.store_id, f.sales_date from latest_features f
where not exists (select 1 from latest_sales s where f.store_id = s.store_id and f.sales_date = s.sales_date)

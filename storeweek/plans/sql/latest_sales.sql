with
-- @include _latest
select * from latest_sales

with
-- @include _latest
select * from latest_stores

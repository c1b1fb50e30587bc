with
-- @include _latest
select store_id, sales_date, store_temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
       cpi, unemployment, is_holiday
from latest_features

select store, type, case when store % 10 = 1 then size + 10000 else size end as size, _loaded_at, _source_file
from raw_stores

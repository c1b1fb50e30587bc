"""Table schemas, key and measure lists, and the open-version sentinel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Upper bound of an open version in the versioned fact (a date) and in the
# fact built from the snapshot (a timestamp).
OPEN_DATE = dt.date(9999, 12, 31)
OPEN_TS = dt.datetime(9999, 12, 31, 0, 0, 0)

# Grain of the enriched sales and of every version of the sales fact.
KEY = ["store_id", "dept_id", "date_id"]

# The ten tracked measures; a change in any of them opens a new version.
MEASURES = [
    "store_weekly_sales",
    "store_temperature",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
]

# The nine store-week conditions that the features feed contributes.
FEATURE_MEASURES = MEASURES[1:]

RAW_STORES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

RAW_SALES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("dept", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("weekly_sales", T.DecimalType(12, 2)),
        T.StructField("isholiday", T.BooleanType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

RAW_FEATURES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("temperature", T.DecimalType(5, 2)),
        T.StructField("fuel_price", T.DecimalType(5, 3)),
        T.StructField("markdown1", T.DecimalType(10, 2)),
        T.StructField("markdown2", T.DecimalType(10, 2)),
        T.StructField("markdown3", T.DecimalType(10, 2)),
        T.StructField("markdown4", T.DecimalType(10, 2)),
        T.StructField("markdown5", T.DecimalType(10, 2)),
        T.StructField("cpi", T.DecimalType(10, 4)),
        T.StructField("unemployment", T.DecimalType(5, 3)),
        T.StructField("isholiday", T.BooleanType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
        T.StructField("_source_file", T.StringType()),
    ]
)

RAW_SCHEMAS = {"stores": RAW_STORES, "sales": RAW_SALES, "features": RAW_FEATURES}

# Raw table of each landing feed; the feed is the first folder of a file path.
FEEDS = ["stores", "sales", "features"]
RAW_TABLE_OF_FEED = {"stores": "raw_stores", "sales": "raw_sales", "features": "raw_features"}

LANDING_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

BUILD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)

_MEASURE_TYPES = {
    "store_weekly_sales": T.DecimalType(12, 2),
    "store_temperature": T.DecimalType(5, 2),
    "fuel_price": T.DecimalType(5, 3),
    "markdown1": T.DecimalType(10, 2),
    "markdown2": T.DecimalType(10, 2),
    "markdown3": T.DecimalType(10, 2),
    "markdown4": T.DecimalType(10, 2),
    "markdown5": T.DecimalType(10, 2),
    "cpi": T.DecimalType(10, 4),
    "unemployment": T.DecimalType(5, 3),
}


def _fields(names_types):
    return [T.StructField(n, t) for n, t in names_types]


KEY_FIELDS = _fields([("store_id", T.LongType()), ("dept_id", T.LongType()), ("date_id", T.IntegerType())])
MEASURE_FIELDS = _fields([(m, _MEASURE_TYPES[m]) for m in MEASURES])

SALES_ENRICHED = T.StructType(KEY_FIELDS + MEASURE_FIELDS)

FACT_SALES = T.StructType(
    KEY_FIELDS
    + MEASURE_FIELDS
    + _fields(
        [
            ("vrsn_start_date", T.DateType()),
            ("vrsn_end_date", T.DateType()),
            ("insert_date", T.TimestampNTZType()),
            ("update_date", T.TimestampNTZType()),
        ]
    )
)

SALES_SNAPSHOT = T.StructType(
    KEY_FIELDS
    + MEASURE_FIELDS
    + _fields(
        [
            ("valid_from", T.TimestampNTZType()),
            ("valid_to", T.TimestampNTZType()),
            ("updated_at", T.TimestampNTZType()),
        ]
    )
)

FACT_SALES_V2 = T.StructType(
    KEY_FIELDS
    + MEASURE_FIELDS
    + _fields(
        [
            ("vrsn_start_date", T.TimestampNTZType()),
            ("vrsn_end_date", T.TimestampNTZType()),
            ("insert_date", T.TimestampNTZType()),
            ("update_date", T.TimestampNTZType()),
        ]
    )
)

DIM_DATE = T.StructType(
    _fields(
        [
            ("date_id", T.IntegerType()),
            ("store_date", T.DateType()),
            ("is_holiday", T.BooleanType()),
            ("insert_date", T.TimestampNTZType()),
            ("update_date", T.TimestampNTZType()),
        ]
    )
)

DIM_STORE = T.StructType(
    _fields(
        [
            ("store_id", T.LongType()),
            ("dept_id", T.LongType()),
            ("store_type", T.StringType()),
            ("store_size", T.LongType()),
            ("insert_date", T.TimestampNTZType()),
            ("update_date", T.TimestampNTZType()),
        ]
    )
)

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
SNAPSHOT_COLUMNS = [f.name for f in SALES_SNAPSHOT.fields]

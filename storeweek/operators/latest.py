"""Latest-load state of an append log.

Raw tables are append logs: a key is re-sent in later files, with the same or a
corrected value, and lines may repeat inside a file.  The current value of a
key is taken from its most recent load, ordered by ``_loaded_at`` and then by
``_source_file``.  If the lines of that load disagree the key is conflicting
and has no current value.

The computation is two aggregations, and no group is ever collected:

1. per key and file: line count plus count, min and max of every value column;
   the file agrees when each column is all NULL or all one value;
2. per key (and optional run bucket): the maximum of a struct led by
   ``(_loaded_at, _source_file)``, which picks the most recent file.

Sales keys rarely repeat, so combining them before a shuffle saves nothing.  Raw
rows are dealt out by store and week once (``by_store_week``); both aggregations
and later steps per key or store-week then find their rows together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.functions import date_key, lit_ts


def latest_load_state(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_col: str | None = None,
) -> DataFrame:
    """Per key (and bucket): the most recent file, whether its lines agree, and its values.

    Output columns: the key columns, the bucket column if given,
    ``_loaded_at``, ``_source_file``, ``agree``, ``lines`` and the value
    columns (their common value when ``agree``).
    """
    group = list(key_cols) + ([bucket_col] if bucket_col else [])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in value_cols:
        aggs += [F.count(c).alias(f"_c_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    per_file = df.groupBy(*group, "_loaded_at", "_source_file").agg(*aggs)
    agree = reduce(
        and_,
        [
            (F.col(f"_c_{c}") == 0) | ((F.col(f"_c_{c}") == F.col("_n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}")))
            for c in value_cols
        ],
    )
    packed = per_file.select(
        *group,
        F.struct(
            F.col("_loaded_at"),
            F.col("_source_file"),
            agree.alias("agree"),
            F.col("_n").alias("lines"),
            *[F.col(f"_lo_{c}").alias(c) for c in value_cols],
        ).alias("_s"),
    )
    return packed.groupBy(*group).agg(F.max("_s").alias("_s")).select(*group, "_s.*")


def by_store_week(df: DataFrame) -> DataFrame:
    """Raw rows with their ``date_id``, those of a store and week in one partition.

    The partition is told by the key that facts keep, so that a join of two
    tables made from such rows moves neither of them.  Joins ask one side for keys
    without NULL; all rows have them here, so that both sides can share the shuffle.
    """
    keyed = df.withColumn("date_id", date_key("date")).where(F.col("date_id").isNotNull())
    return keyed.repartition("store", "date_id")


def visible_at(df: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Rows loaded at or before ``cutoff`` (all rows when it is None)."""
    return df if cutoff is None else df.where(F.col("_loaded_at") <= lit_ts(cutoff))


def whole_keys(df: DataFrame, key_cols: Sequence[str], cutoff: dt.datetime | None) -> DataFrame:
    """Rows loaded at or before ``cutoff`` whose key has no NULL.

    Steps that begin with the same of these rows share their shuffle within a query.
    """
    return visible_at(df, cutoff).where(reduce(and_, [F.col(c).isNotNull() for c in key_cols]))


def latest_sales(raw_sales: DataFrame, cutoff: dt.datetime | None = None, keyed: bool = False) -> DataFrame:
    """Current sales source: one agreeing row per (store, dept, date) from its latest load, with ``date_id`` if ``keyed``."""
    rows = whole_keys(raw_sales, ["store", "dept", "date"], cutoff)
    st = latest_load_state(by_store_week(rows), ["store", "dept", "date", "date_id"], ["weekly_sales", "isholiday"])
    return st.where("agree").select(
        F.col("store").alias("store_id"),
        F.col("dept").alias("dept_id"),
        F.col("date").alias("sales_date"),
        "weekly_sales",
        F.col("isholiday").alias("is_holiday"),
        *(["date_id"] if keyed else []),
    )


FEATURE_VALUE_COLS = [
    "temperature",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
    "isholiday",
]


def latest_features(raw_features: DataFrame, cutoff: dt.datetime | None = None, keyed: bool = False) -> DataFrame:
    """Current store-week conditions: one agreeing row per (store, date), with ``date_id`` if ``keyed``."""
    rows = whole_keys(raw_features, ["store", "date"], cutoff)
    st = latest_load_state(by_store_week(rows), ["store", "date", "date_id"], FEATURE_VALUE_COLS)
    return st.where("agree").select(
        F.col("store").alias("store_id"),
        F.col("date").alias("sales_date"),
        F.col("temperature").alias("store_temperature"),
        "fuel_price",
        "markdown1",
        "markdown2",
        "markdown3",
        "markdown4",
        "markdown5",
        "cpi",
        "unemployment",
        F.col("isholiday").alias("is_holiday"),
        *(["date_id"] if keyed else []),
    )


def latest_stores(raw_stores: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Current store master: one agreeing row per store; type text kept exactly."""
    rows = visible_at(raw_stores, cutoff).where(F.col("store").isNotNull())
    st = latest_load_state(rows, ["store"], ["type", "size"])
    return st.where("agree").select(
        F.col("store").alias("store_id"), F.col("type").alias("store_type"), F.col("size").alias("store_size")
    )


def conflicting_source_keys(raw_sales: DataFrame) -> DataFrame:
    """Sales keys whose latest load holds disagreeing lines, with the number of distinct versions."""
    key = ["store", "dept", "date"]
    rows = raw_sales.where(F.col("store").isNotNull() & F.col("dept").isNotNull() & F.col("date").isNotNull())
    st = latest_load_state(rows, key, ["weekly_sales", "isholiday"]).where(~F.col("agree"))
    bad = st.select(*key, "_loaded_at", "_source_file", "lines")
    # Only conflicting keys are joined back, to count their distinct versions.
    versions = (
        rows.join(bad.select(*key, "_loaded_at", "_source_file"), key + ["_loaded_at", "_source_file"], "left_semi")
        .groupBy(*key)
        .agg(F.count_distinct(F.struct("weekly_sales", "isholiday")).alias("distinct_versions"))
    )
    return bad.join(versions, key).select(
        F.col("store").alias("store_id"),
        F.col("dept").alias("dept_id"),
        F.col("date").alias("sales_date"),
        F.col("_source_file").alias("source_file"),
        F.col("lines").cast("bigint"),
        F.col("distinct_versions").cast("bigint"),
    )


SALES_KEY = ["store_id", "dept_id", "sales_date"]


def changed_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two states of the current sales differ: one row per key that was added, removed or changed."""
    old = before.select(*SALES_KEY, F.struct("weekly_sales", "is_holiday").alias("old"))
    new = after.select(*SALES_KEY, F.struct("weekly_sales", "is_holiday").alias("new"))
    effect = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, SALES_KEY, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *SALES_KEY,
            effect.alias("effect"),
            F.col("old.weekly_sales").alias("old_weekly_sales"),
            F.col("new.weekly_sales").alias("new_weekly_sales"),
            F.col("old.is_holiday").alias("old_is_holiday"),
            F.col("new.is_holiday").alias("new_is_holiday"),
        )
    )

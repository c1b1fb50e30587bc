"""Marts of one build: date and store dimensions, enriched sales, second fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek import schemas as S
from storeweek.functions import coalesce_open_end, date_key, run_stamp


def majority_holiday(true_rows: F.Column, false_rows: F.Column) -> F.Column:
    """The flag held by most rows, a tie giving true; NULL when no row has a flag."""
    return F.when((true_rows + false_rows) == 0, F.lit(None).cast("boolean")).otherwise(true_rows >= false_rows)


def dim_date_build(latest_sales: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Business weeks seen in the sales source, with integer key and holiday flag.

    The flag comes from sales only; conflicting lines are settled by majority,
    so a week never appears twice.
    """
    by_date = latest_sales.groupBy("sales_date").agg(
        F.count_if(F.col("is_holiday")).alias("_t"), F.count_if(~F.col("is_holiday")).alias("_f")
    )
    stamp = run_stamp(run_ts)
    return by_date.select(
        date_key("sales_date").alias("date_id"),
        F.col("sales_date").alias("store_date"),
        majority_holiday(F.col("_t"), F.col("_f")).alias("is_holiday"),
        stamp.alias("insert_date"),
        stamp.alias("update_date"),
    )


def dim_store_build(latest_sales: DataFrame, latest_stores: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Store and department pairs seen in sales, with the store's type and size.

    Pairs are reduced to distinct values before the join, so the join sees one
    row per pair instead of one per sales line.
    """
    pairs = latest_sales.select("store_id", "dept_id").distinct()
    stamp = run_stamp(run_ts)
    return join_store_departments(latest_stores, pairs).select(
        "store_id",
        "dept_id",
        "store_type",
        "store_size",
        stamp.alias("insert_date"),
        stamp.alias("update_date"),
    )


def join_store_departments(stores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner equi-join on store_id: unknown stores and stores without sales drop out."""
    return pairs.join(stores, "store_id", "inner")


def join_sales_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Left join on store and exact week; unmatched sales keep NULL conditions.

    Where both sides know the week's ``date_id`` too, it is part of the join.
    """
    week = [c for c in ("sales_date", "date_id") if c in sales.columns and c in features.columns]
    return sales.join(features.drop("is_holiday"), ["store_id", *week], "left")


def join_date_key(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Look up the surrogate date key by calendar date; NULL dates drop out."""
    d = dim_date.select(F.col("date_id"), F.col("store_date").alias("sales_date"))
    return sales.join(d, "sales_date", "inner")


def sales_enriched(
    latest_sales: DataFrame,
    latest_features: DataFrame,
    dim_date: DataFrame | None = None,
) -> DataFrame:
    """Weekly sales joined with store-week conditions and the date key.

    With a stored date dimension the key is looked up there; otherwise it is
    computed from the date, which gives the same key without a join.
    """
    j = join_sales_features(latest_sales, latest_features)
    if dim_date is not None:
        j = join_date_key(j, dim_date)
    elif "date_id" not in j.columns:
        j = j.withColumn("date_id", date_key("sales_date"))
    return j.select(
        "store_id",
        "dept_id",
        "date_id",
        F.col("weekly_sales").alias("store_weekly_sales"),
        *S.FEATURE_MEASURES,
    )


def snapshot_to_fact(snapshot: DataFrame) -> DataFrame:
    """Give the snapshot the versioned fact's shape, bounds kept as timestamps."""
    return snapshot.select(
        *S.KEY,
        *S.MEASURES,
        F.col("valid_from").alias("vrsn_start_date"),
        coalesce_open_end("valid_to").alias("vrsn_end_date"),
        F.col("valid_from").alias("insert_date"),
        F.col("updated_at").alias("update_date"),
    )

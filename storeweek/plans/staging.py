"""Staging views: raw columns renamed, lineage dropped, no filter and no dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select(
        F.col("store").alias("store_id"), F.col("type").alias("store_type"), F.col("size").alias("store_size")
    )


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.select(
        F.col("store").alias("store_id"),
        F.col("dept").alias("dept_id"),
        F.col("date").alias("sales_date"),
        "weekly_sales",
        F.col("isholiday").alias("is_holiday"),
    )


def stg_features(raw_features: DataFrame) -> DataFrame:
    return raw_features.select(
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
    )


def positional_select(df: DataFrame, positions: list[int]) -> DataFrame:
    """Select columns by 1-based position, as ``$1, $2, ...`` in a file query."""
    cols = df.columns
    return df.select(*[F.col(cols[i - 1]).alias(f"c{i}") for i in positions])

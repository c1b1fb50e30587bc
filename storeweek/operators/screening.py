"""Telling amounts far out of a department's range before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = ["store_id", "dept_id", "is_holiday"]
#: Amounts that a history must have to judge others.
MIN_HISTORY = 8
#: How many times the usual distance from the median an amount may differ.
ALLOWED = 5


def out_of_range(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """The ``lines`` whose amount lies far from what the department sold so far in weeks of the same kind.

    Both have ``store_id``, ``dept_id``, ``is_holiday`` and ``weekly_sales``.
    Adds ``usual_sales``, the history's median, and ``history_weeks``.  Medians
    of two-digit amounts are halves of their sums, so decimals hold them exactly.
    """
    judged = lines.dropna(subset=[*HISTORY, "weekly_sales"])
    history = sales.where("weekly_sales is not null").select(*HISTORY, F.col("weekly_sales").alias("sold"))
    history = history.join(judged.select(*HISTORY).distinct(), HISTORY, "left_semi")
    usual = history.groupBy(*HISTORY).agg(
        F.median("sold").cast("decimal(13,3)").alias("usual_sales"), F.count(F.lit(1)).alias("history_weeks")
    )
    usual = usual.where(F.col("history_weeks") >= MIN_HISTORY)
    distance = F.abs(F.col("sold") - F.col("usual_sales"))
    spread = history.join(usual, HISTORY).groupBy(*HISTORY, "usual_sales", "history_weeks").agg(
        F.median(distance).cast("decimal(15,4)").alias("spread")
    )
    far = F.abs(F.col("weekly_sales") - F.col("usual_sales")) > ALLOWED * F.col("spread")
    return judged.join(spread, HISTORY).where(far).select(*lines.columns, "usual_sales", "history_weeks")

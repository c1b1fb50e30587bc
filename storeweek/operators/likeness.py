"""Finding the series that move most alike, by correlation over the dates that both have."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dates that two series must share to be compared.
MIN_COMMON = 52
#: Series in a block; two blocks are compared at once, by matrix products.
BLOCK = 1024
#: Variances below this share of a series' own are computed again from its values, as sums leave rounding errors there.
SUSPECT = 1e-6


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``a`` with each of ``b``, and the number of places that both have.

    Missing values are NaN.  So is a correlation over fewer than ``MIN_COMMON``
    places, or with a row that is constant over them.
    """
    (x, has_x), (y, has_y) = _standard(a), _standard(b)
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x, var_y = (x * x) @ has_y.T / n - (sum_x / n) ** 2, has_x @ (y * y).T / n - (sum_y / n) ** 2
        likeness = (x @ y.T / n - sum_x * sum_y / n**2) / np.sqrt(var_x * var_y)
    enough = n >= MIN_COMMON
    for i, j in np.argwhere(enough & ~((var_x > SUSPECT) & (var_y > SUSPECT))):
        likeness[i, j] = _correlation(a[i], b[j])
    return np.where(enough, np.clip(likeness, -1, 1), np.nan), n.astype(np.int64)


def _standard(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row with mean 0 and variance 1, missing values as 0, and which are there."""
    has = ~np.isnan(rows)
    count = np.maximum(has.sum(axis=1, keepdims=True), 1)
    off = np.where(has, rows - np.where(has, rows, 0).sum(axis=1, keepdims=True) / count, 0)
    spread = np.sqrt((off**2).sum(axis=1, keepdims=True) / count)
    return off / np.where(spread > 0, spread, 1), has.astype(float)


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    if not np.ptp(x) or not np.ptp(y):
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float((x / np.linalg.norm(x)) @ (y / np.linalg.norm(y)))


def most_alike(series: DataFrame, key: str, date: str, value: str, k: int, block: int = BLOCK) -> DataFrame:
    """For each ``key``, the ``k`` others whose ``value`` moves most like its own.

    ``series`` has one row per key and date; rows without a value don't count.
    Returns ``key``, ``rank`` from 1, ``other``, ``likeness`` and ``common``, the
    number of dates that both have.  Of equally alike ones, lesser keys come first.

    All keys are compared, so the work grows with the square of their number,
    but not with the rows behind them: a block of a thousand series is a few
    megabytes, and each pair of blocks is a task's work of its own.
    """
    wide = series.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.collect_list(F.struct(F.unix_date(date).alias("day"), F.col(value).cast("double").alias("value"))).alias("points")
    )
    wide = wide.select(F.col(key).alias("key"), F.col("points.day").alias("days"), F.col("points.value").alias("amounts"))
    wide = wide.where(F.size("days") >= MIN_COMMON)
    blocks = max(1, -(-series.select(key).distinct().count() // block))
    own = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    paired = wide.withColumn("own", own).withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    paired = paired.withColumns({"first": F.least("own", "partner"), "second": F.greatest("own", "partner")}).drop("partner")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.unique(np.concatenate(rows["days"].to_list()))
        values = np.full((len(rows), len(days)), np.nan)
        for i, (at, amounts) in enumerate(zip(rows["days"], rows["amounts"], strict=True)):
            values[i, np.searchsorted(days, at)] = amounts
        order = np.argsort(rows["key"].to_numpy())
        keys, values, own = rows["key"].to_numpy()[order], values[order], rows["own"].to_numpy()[order]
        first, second = rows["first"].iloc[0], rows["second"].iloc[0]
        a, b = np.flatnonzero(own == first), np.flatnonzero(own == second)
        likeness, common = correlations(values[a], values[b])
        if first == second:
            np.fill_diagonal(likeness, np.nan)
        found = [_best(keys[a], keys[b], likeness, common, k)]
        if first != second:
            found.append(_best(keys[b], keys[a], likeness.T, common.T, k))
        return pd.concat(found)

    key_type = wide.schema["key"].dataType.simpleString()
    found = paired.groupBy("first", "second").applyInPandas(compare, f"key {key_type}, other {key_type}, likeness double, common bigint")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("likeness"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("key").alias(key), "rank", "other", "likeness", "common")


def _best(keys: np.ndarray, others: np.ndarray, likeness: np.ndarray, common: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most alike of ``others`` for each of ``keys``; NaN is none."""
    at = np.argsort(-likeness, axis=1, kind="stable")[:, :k]  # NaN comes last
    row = np.repeat(np.arange(len(keys)), at.shape[1])
    at = at.ravel()
    found = pd.DataFrame({"key": keys[row], "other": others[at], "likeness": likeness[row, at], "common": common[row, at]})
    return found[found["likeness"].notna()]

"""Forecasts of weekly sales from a department's level and the season.

A department's forecast is its level times the season's index.  The season is
taken from all stores together, as single departments vary too much from week
to week: its index is the sum of a week's sales over the sum of the levels of
the departments that reported in it.  A level is a department's sales of a year
over the indices of the weeks in which it reported.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["store_id", "dept_id"]
#: Weeks are compared with those 52 weeks earlier, which have the same weekday.
YEAR = 364
#: Weeks that are forecast, and on which the model is first tried.
AHEAD = 8
#: A model is used if its error is at most this share of that of last year's amounts.
ALLOWED = 0.9


class Model(NamedTuple):
    """``levels`` has a row per department, store (``dept_id`` NULL) and for all (both NULL); ``seasons`` one per week."""

    levels: DataFrame
    seasons: DataFrame

    def save(self, path: str) -> Model:
        self.levels.write.parquet(f"{path}/levels")
        self.seasons.write.parquet(f"{path}/seasons")
        return load(self.levels.sparkSession, path)


def load(spark: SparkSession, path: str) -> Model:
    return Model(
        spark.read.schema("store_id bigint, dept_id bigint, level double").parquet(f"{path}/levels"),
        spark.read.schema("sales_date date, season double").parquet(f"{path}/seasons"),
    )


def fit(sales: DataFrame, until: dt.date) -> Model:
    """Fit the model to the year before ``until``; later sales have no influence.

    ``sales`` has ``store_id``, ``dept_id``, ``sales_date`` and ``weekly_sales``.
    """
    first = until - dt.timedelta(days=YEAR)
    year = sales.where((F.col("sales_date") >= F.lit(first)) & (F.col("sales_date") < F.lit(until)) & F.col("weekly_sales").isNotNull())
    year = year.select(*KEY, "sales_date", F.col("weekly_sales").cast("double").alias("amount"))
    means = year.groupBy(*KEY).agg(F.avg("amount").alias("mean"))
    seasons = year.join(means, KEY).groupBy("sales_date").agg(F.try_divide(F.sum("amount"), F.sum("mean")).alias("season"))
    seasons = seasons.where("season > 0")
    levels = year.join(seasons, "sales_date").rollup(*KEY).agg((F.sum("amount") / F.sum("season")).alias("level"))
    return Model(levels, seasons)


def forecast(model: Model, rows: DataFrame) -> DataFrame:
    """``rows`` (``store_id``, ``dept_id``, ``sales_date``...) with ``forecast_sales``.

    A department without sales in the model's year gets its store's mean level,
    and one of a new store that of all; a week without a season counts as 1.
    """
    by_dept = model.levels.where("dept_id is not null").withColumnRenamed("level", "of_dept")
    by_store = model.levels.where("dept_id is null and store_id is not null").select("store_id", F.col("level").alias("of_store"))
    of_all = model.levels.where("store_id is null").select(F.col("level").alias("of_all"))
    seasons = model.seasons.select(F.date_add("sales_date", YEAR).alias("sales_date"), "season")
    joined = rows.join(by_dept, KEY, "left").join(by_store, "store_id", "left").join(F.broadcast(seasons), "sales_date", "left")
    joined = joined.join(F.broadcast(of_all), how="left")  # one row at most
    level = F.coalesce("of_dept", "of_store", "of_all", F.lit(0.0))
    return joined.select(*rows.columns, (level * F.coalesce("season", F.lit(1.0))).alias("forecast_sales"))


def relative_error(forecasts: DataFrame, sales: DataFrame) -> float | None:
    """Summed error of the forecasts over that of the amounts a year earlier, where both are known."""
    earlier = sales.select(*KEY, F.date_add("sales_date", YEAR).alias("sales_date"), F.col("weekly_sales").alias("earlier"))
    known = forecasts.join(earlier, [*KEY, "sales_date"])
    off = F.sum(F.when(F.col("earlier").isNotNull(), F.abs(F.col("forecast_sales") - F.col("weekly_sales"))))
    return known.agg(F.try_divide(off, F.sum(F.abs(F.col("earlier") - F.col("weekly_sales"))).cast("double"))).first()[0]


def forecast_proven(sales: DataFrame, path: str) -> DataFrame:
    """Forecast the last weeks from those before, and if that went well, the next weeks.

    Below ``path`` lie the model that was tried (``tried``) and, if its error is
    allowed, one fitted to the newest sales (``model``) and its forecasts of the
    coming weeks for every department (``next_weeks``).  Returns the last weeks'
    rows with their forecasts.
    """
    weeks = [r.sales_date for r in sales.select("sales_date").distinct().orderBy(F.desc("sales_date")).limit(AHEAD).collect()]
    if not weeks:
        return sales.withColumn("forecast_sales", F.lit(0.0))
    recent = sales.where(F.col("sales_date") >= F.lit(weeks[-1]))
    tried = forecast(fit(sales, weeks[-1]).save(f"{path}/tried"), recent)
    error = relative_error(tried, sales)
    if error is not None and error <= ALLOWED:
        model = fit(sales, weeks[0] + dt.timedelta(days=1)).save(f"{path}/model")
        coming = F.explode(F.array(*(F.lit(weeks[0] + dt.timedelta(weeks=i)) for i in range(1, AHEAD + 1))))
        departments = model.levels.where("dept_id is not null").select(*KEY, coming.alias("sales_date"))
        forecast(model, departments).write.parquet(f"{path}/next_weeks")
    return tried

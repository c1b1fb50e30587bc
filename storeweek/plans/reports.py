"""Business and audit reports over the warehouse tables and the raw logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeweek import schemas as S
from storeweek.functions import composite_key, date_key
from storeweek.operators.latest import latest_load_state
from storeweek.plans.timeline import Runs


def sales_by_store_holiday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Total weekly sales per store and holiday flag.

    The fact is first summed per store and week, so the star join and the
    final shuffle see one row per store-week instead of one per department.
    Decimal sums are exact; a group whose sales are all NULL sums to NULL.
    Rows whose week has no date-dimension row drop out.
    """
    per_week = fact.groupBy("store_id", "date_id").agg(F.sum("store_weekly_sales").alias("_s"))
    joined = per_week.join(dim_date.select("date_id", "is_holiday"), "date_id", "inner")
    return (
        joined.groupBy("store_id", "is_holiday")
        .agg(F.sum("_s").cast("decimal(22,2)").alias("sum_sales"))
        .orderBy(F.asc_nulls_last("store_id"), F.asc_nulls_last("is_holiday"))
    )


def sales_by_store_type(current: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Current weekly sales per store type and holiday flag, and the floor area behind them.

    Rows whose store and department, or week, has no dimension row drop out.  A
    store's size counts once in a group, however many weeks and departments it has.
    """
    matched = current.join(dim_store.select("store_id", "dept_id", "store_type", "store_size"), ["store_id", "dept_id"])
    matched = matched.join(dim_date.select("date_id", "is_holiday"), "date_id")
    per_store = matched.groupBy("store_type", "is_holiday", "store_id").agg(
        F.max("store_size").alias("size"), F.sum("store_weekly_sales").alias("sales")
    )
    return per_store.groupBy("store_type", "is_holiday").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("size").alias("total_size"),
        F.sum("sales").cast("decimal(22,2)").alias("sum_sales"),
    )


def versions_in_both(fact: DataFrame, fact_v2: DataFrame) -> DataFrame:
    """The versions that each fact holds, marked ``fact`` or ``v2``, with bounds as dates."""

    def shaped(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("fact"),
            composite_key(S.KEY).alias("sale_key"),
            *S.KEY,
            "store_weekly_sales",
            F.col("vrsn_start_date").cast("date").alias("vrsn_start_date"),
            F.col("vrsn_end_date").cast("date").alias("vrsn_end_date"),
            "insert_date",
        )

    return shaped(fact, "fact").unionByName(shaped(fact_v2, "v2"))


def version_history(fact: DataFrame) -> DataFrame:
    """Every version numbered from the oldest within its key."""
    w = Window.partitionBy(*S.KEY).orderBy("vrsn_start_date", "insert_date")
    wk = Window.partitionBy(*S.KEY)
    return fact.select(
        *S.KEY,
        F.row_number().over(w).cast("int").alias("version_no"),
        F.count(F.lit(1)).over(wk).cast("int").alias("versions"),
        "store_weekly_sales",
        "vrsn_start_date",
        "vrsn_end_date",
        "insert_date",
    )


def holiday_flag_conflicts(latest_sales: DataFrame) -> DataFrame:
    """Weeks whose sales lines disagree about the holiday flag."""
    return (
        latest_sales.groupBy("sales_date")
        .agg(F.count_if(F.col("is_holiday")).alias("true_rows"), F.count_if(~F.col("is_holiday")).alias("false_rows"))
        .where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))
        .select(date_key("sales_date").alias("date_id"), F.col("true_rows").cast("bigint"), F.col("false_rows").cast("bigint"))
    )


def sales_without_features(latest_sales: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Sales store-weeks with no conditions row, with their department count."""
    per_week = latest_sales.groupBy("store_id", "sales_date").agg(F.count(F.lit(1)).alias("sales_rows"))
    return per_week.join(latest_features.select("store_id", "sales_date"), ["store_id", "sales_date"], "left_anti").select(
        "store_id", "sales_date", F.col("sales_rows").cast("bigint")
    )


def features_without_sales(latest_sales: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Store-weeks with conditions but no sales."""
    weeks = latest_sales.select("store_id", "sales_date").distinct()
    return latest_features.select("store_id", "sales_date").join(weeks, ["store_id", "sales_date"], "left_anti")


def unknown_store_sales(latest_sales: DataFrame, latest_stores: DataFrame) -> DataFrame:
    """Sales of stores missing from the store master, per store."""
    per_store = latest_sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("weekly_sales").alias("total_sales")
    )
    return per_store.join(latest_stores.select("store_id"), "store_id", "left_anti").select(
        "store_id", F.col("sales_rows").cast("bigint"), F.col("total_sales").cast("decimal(22,2)")
    )


def stores_without_sales(latest_sales: DataFrame, latest_stores: DataFrame) -> DataFrame:
    """Stores of the master that have no sales."""
    sold = latest_sales.select("store_id").distinct()
    return latest_stores.join(sold, "store_id", "left_anti").select("store_id", "store_type", "store_size")


def resent_sales_keys(raw_sales: DataFrame) -> DataFrame:
    """Sales keys loaded in more than one file, with their distinct amounts."""
    key = ["store", "dept", "date"]
    rows = raw_sales.where(F.col("store").isNotNull() & F.col("dept").isNotNull() & F.col("date").isNotNull())
    # A key's files and amounts are few; counting them as sets needs no further shuffle.
    agg = rows.repartition(*key).groupBy(*key).agg(
        F.size(F.collect_set("_source_file")).alias("files"),
        (F.size(F.collect_set("weekly_sales")) + F.max(F.col("weekly_sales").isNull().cast("int"))).alias("amounts"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return agg.where(F.col("files") > 1).select(
        *key,
        F.col("files").cast("bigint"),
        F.col("amounts").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
    )


def late_sales_rows(raw_sales: DataFrame) -> DataFrame:
    """Files holding rows dated before the newest week already loaded earlier.

    The watermark of a load is the greatest date among earlier loads.  Loads
    are few (one per file), so their running maximum is a window over a small
    table; rows are pre-aggregated per file and date before the join.
    """
    rows = raw_sales.where(F.col("date").isNotNull())
    loads = rows.groupBy("_loaded_at").agg(F.max("date").alias("_mx"))
    w = Window.orderBy("_loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.select("_loaded_at", F.max("_mx").over(w).alias("watermark"))
    per_date = rows.groupBy("_source_file", "_loaded_at", "date").agg(F.count(F.lit(1)).alias("_n"))
    late = per_date.join(marks, "_loaded_at").where(F.col("date") < F.col("watermark"))
    return late.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.sum("_n").cast("bigint").alias("late_rows"), F.min("date").alias("min_date"), F.max("watermark").alias("watermark")
    )


def fact_keys_missing_dim_store(current: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Current fact rows per store and department with no store-dimension row."""
    per_pair = current.groupBy("store_id", "dept_id").agg(F.count(F.lit(1)).alias("open_rows"))
    return per_pair.join(dim_store.select("store_id", "dept_id"), ["store_id", "dept_id"], "left_anti").select(
        "store_id", "dept_id", F.col("open_rows").cast("bigint")
    )


def store_master_changes(raw_stores: DataFrame) -> DataFrame:
    """Type or size changes between consecutive agreeing loads of each store."""
    rows = raw_stores.where(F.col("store").isNotNull())
    # One state per store and load: the load is its own bucket.
    loads = latest_load_state(rows.withColumn("_b", F.struct("_loaded_at", "_source_file")), ["store"], ["type", "size"], "_b")
    ok = loads.where("agree")
    w = Window.partitionBy("store").orderBy("_loaded_at", "_source_file")
    seq = ok.select(
        "store",
        "_loaded_at",
        F.lag("type").over(w).alias("old_type"),
        F.col("type").alias("new_type"),
        F.lag("size").over(w).alias("old_size"),
        F.col("size").alias("new_size"),
        F.lag("_loaded_at").over(w).alias("_prev"),
    )
    changed = F.col("_prev").isNotNull() & (
        ~F.col("old_type").eqNullSafe(F.col("new_type")) | ~F.col("old_size").eqNullSafe(F.col("new_size"))
    )
    return seq.where(changed).select(
        "store", F.col("_loaded_at").alias("loaded_at"), "old_type", "new_type", "old_size", "new_size"
    )


def load_to_run_assignment(raw_tables: dict[str, DataFrame], runs: Runs) -> DataFrame:
    """For every loaded file, the first build that saw it and whether it came late."""
    parts = [
        df.groupBy("_source_file").agg(F.min("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows_loaded"))
        for df in raw_tables.values()
    ]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    files = files.groupBy("_source_file").agg(F.min("loaded_at").alias("loaded_at"), F.sum("rows_loaded").alias("rows_loaded"))
    from storeweek.functions import run_bucket

    b = run_bucket("loaded_at", runs.stamps)
    ids = F.array(*[F.lit(i).cast("bigint") for i in runs.ids]) if runs.ids else F.array().cast("array<bigint>")
    parts_ = F.split(F.col("_source_file"), "/")
    folder_date = F.try_to_date(F.concat_ws("-", parts_.getItem(1), parts_.getItem(2), parts_.getItem(3)), "yyyy-MM-dd")
    out = files.select(
        F.substring_index("_source_file", "/", 1).alias("feed"),
        F.col("_source_file").alias("path"),
        "loaded_at",
        F.col("rows_loaded").cast("bigint"),
        F.when(b.isNotNull(), F.element_at(ids, b)).alias("run_id"),
        folder_date.alias("folder_date"),
        runs.date_of(b).alias("_run_date"),
    )
    return out.select(
        "feed",
        "path",
        "loaded_at",
        "rows_loaded",
        "run_id",
        "folder_date",
        (F.col("run_id").isNull() | (F.col("_run_date") > F.col("folder_date"))).alias("late"),
    )


def year_over_year_sales(current: DataFrame) -> DataFrame:
    """Each store's sales of a week beside those of 52 weeks earlier, and what the difference is made of.

    ``current`` has one row per sales key.  Only weeks in which any store has
    sales both times are compared.  Comparable departments have a row in both
    weeks, added ones only in the later, dropped ones only in the earlier.
    """
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    sales = current.select("store_id", "dept_id", day.alias("week"), F.coalesce("store_weekly_sales", F.lit(0)).alias("amount"))
    none = F.lit(None).cast(sales.schema["amount"].dataType)
    # A department's sales lie together before each is written for two weeks, so that only one row of it moves.
    sales = sales.repartition("store_id", "dept_id")
    this = F.struct(F.col("week"), F.col("amount").alias("now"), none.alias("ago"))
    later = F.struct(F.date_add("week", 364).alias("week"), none.alias("now"), F.col("amount").alias("ago"))
    both_times = sales.select("store_id", "dept_id", F.inline(F.array(this, later)))
    departments = both_times.groupBy("store_id", "dept_id", "week").agg(F.sum("now").alias("now"), F.sum("ago").alias("ago"))
    weeks = departments.groupBy("week").agg(F.count("now").alias("a"), F.count("ago").alias("b")).where("a > 0 and b > 0").select("week")
    both = F.col("now").isNotNull() & F.col("ago").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(22,2)")

    parts = departments.join(weeks, "week").groupBy("store_id", "week").agg(
        total(F.col("now")).alias("sales"),
        total(F.col("ago")).alias("year_ago_sales"),
        total(F.when(both, F.col("now") - F.col("ago"))).alias("comparable_change"),
        total(F.when(F.col("ago").isNull(), F.col("now"))).alias("added_sales"),
        total(F.when(F.col("now").isNull(), F.col("ago"))).alias("dropped_sales"),
        total(F.when(both, F.col("ago"))).alias("base"),
    )
    growth = F.when(F.col("base") != 0, F.col("comparable_change").cast("double") / F.col("base").cast("double"))
    return parts.select("store_id", date_key("week").alias("date_id"), *parts.columns[2:-1], growth.alias("comparable_growth"))


def reporting_gaps(raw_sales: DataFrame) -> DataFrame:
    """Runs of business weeks in which a department reported nothing, between weeks in which it did.

    ``store_silent_weeks`` counts those in which no department of the store
    reported.  A week's number, and its number among the store's own reporting
    weeks, tell by how much two reports are apart.
    """
    reports = raw_sales.select("store", "dept", "date").dropna().distinct()
    of_store = reports.select("store", "date").distinct()
    # One row per business week, 52 a year.
    weeks = of_store.select("date").distinct().withColumn("week", F.row_number().over(Window.orderBy("date")))
    numbered = of_store.join(F.broadcast(weeks), "date").withColumn("nth", F.row_number().over(Window.partitionBy("store").orderBy("date")))
    after = Window.partitionBy("store", "dept").orderBy("date")
    ahead = reports.join(numbered, ["store", "date"]).select(
        "store", "dept", "week", "nth", F.lead("week").over(after).alias("next_week"), F.lead("nth").over(after).alias("next_nth")
    )
    gaps = ahead.where("next_week > week + 1").withColumn("missing", F.col("next_week") - F.col("week") - 1)
    first = F.broadcast(weeks.select((F.col("week") - 1).alias("week"), F.col("date").alias("first_missing")))
    last = F.broadcast(weeks.select((F.col("week") + 1).alias("next_week"), F.col("date").alias("last_missing")))
    return gaps.join(first, "week").join(last, "next_week").select(
        F.col("store").alias("store_id"),
        F.col("dept").alias("dept_id"),
        "first_missing",
        "last_missing",
        F.col("missing").cast("bigint").alias("missing_weeks"),
        (F.col("missing") - (F.col("next_nth") - F.col("nth") - 1)).cast("bigint").alias("store_silent_weeks"),
    )


def sales_with_store_profile(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Total sales per store and holiday flag, with the rows behind them and the store's type and size."""
    known = F.coalesce(*(F.col(c).cast("double") for c in S.FEATURE_MEASURES)).isNotNull()
    per_week = fact.groupBy("store_id", "date_id").agg(
        F.sum("store_weekly_sales").alias("sales"), F.count(F.lit(1)).alias("rows"), F.count_if(known).alias("known")
    )
    totals = per_week.join(dim_date.select("date_id", "is_holiday"), "date_id").groupBy("store_id", "is_holiday").agg(
        F.sum("sales").cast("decimal(22,2)").alias("sum_sales"), F.sum("rows").alias("sales_rows"), F.sum("known").alias("condition_rows")
    )
    stores = dim_store.groupBy("store_id").agg(F.max("store_type").alias("store_type"), F.max("store_size").alias("store_size"))
    return totals.join(stores, "store_id", "left").select(
        "store_id", "is_holiday", "store_type", "store_size", "sum_sales", "sales_rows", "condition_rows"
    )

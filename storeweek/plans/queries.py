"""Named warehouse queries over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``raw_sales``, ``raw_features``, ``raw_stores``, ``landing_lines``,
``landing_files`` and ``build_runs``, one Parquet each) and returns a
DataFrame.  Queries that must write tables do so in a fresh folder under the
session's shared scratch location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek import schemas as S
from storeweek.functions import date_key
from storeweek.operators import latest, quality, scd
from storeweek.operators.likeness import most_alike
from storeweek.operators.regression import effects_within_groups
from storeweek.operators.screening import out_of_range
from storeweek.plans import forecast, marts, pipeline, reports, staging
from storeweek.plans.timeline import SKEY, Runs, SourceTimeline
from storeweek.session import configure, new_work_dir
from storeweek.sources import landing
from storeweek.sources.tables import input_path, read_input

# Clock of the next build and load time of the pending landing batch.
NEXT_BUILD_TS = dt.datetime(2024, 4, 29, 5, 30, 0)
NEXT_LOAD_TS = dt.datetime(2024, 4, 29, 4, 0, 0)
# Parameters of the single-key and time-travel lookups.
LOOKUP_STORE_ID = 1
LOOKUP_DATE_ID = 20170106
AS_OF_RUN_ID = 4
# Stores to compare each store with.
CONTROL_STORES = 5
# The build whose snapshot step is left out, a fault for the reconciliation to find.
SKIPPED_SNAPSHOT_RUN_ID = 4
# The correction whose versions are followed through a rebuild.
CORRECTED_STORE, CORRECTED_WEEK, CORRECTION = 1, dt.date(2016, 2, 5), 500


class Inputs:
    """Lazy access to the input tables of one folder and what derives from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @property
    def raw_sales(self) -> DataFrame:
        return self.table("raw_sales")

    @property
    def raw_features(self) -> DataFrame:
        return self.table("raw_features")

    @property
    def raw_stores(self) -> DataFrame:
        return self.table("raw_stores")

    def raw_tables(self) -> dict[str, DataFrame]:
        return {"raw_stores": self.raw_stores, "raw_sales": self.raw_sales, "raw_features": self.raw_features}

    def loaded(self) -> DataFrame:
        return landing.loaded_paths(
            {"stores": self.raw_stores, "sales": self.raw_sales, "features": self.raw_features}
        )

    def raw_paths(self) -> dict[str, list[str]]:
        return {name: [input_path(self.folder, name)] for name in ("raw_sales", "raw_features", "raw_stores")}

    @cached_property
    def runs(self) -> Runs:
        return Runs.from_build_runs(self.table("build_runs"))

    @cached_property
    def timeline(self) -> SourceTimeline:
        """The timeline of all builds; a query that reads it more than once moves the raw rows once."""
        return SourceTimeline(self.raw_sales, self.raw_features, self.runs)

    @cached_property
    def shared_timeline(self) -> SourceTimeline:
        """The timeline with its states written once, for callers that start several jobs on it."""
        tl = SourceTimeline(self.raw_sales, self.raw_features, self.runs)
        tl.states = pipeline.stored(tl.states, f"{new_work_dir(self.spark, 'states')}/states")
        return tl

    @cached_property
    def sales_timeline(self) -> SourceTimeline:
        """The timeline of sales alone, all that the dimensions need."""
        return SourceTimeline(self.raw_sales, self.raw_features.where(F.lit(False)), self.runs)

    def timeline_until(self, builds: int) -> SourceTimeline:
        """The timeline of the first ``builds`` builds; later loads are not read."""
        runs = self.runs.prefix(builds)
        return SourceTimeline(*(latest.visible_at(t, runs.stamps[-1]) for t in (self.raw_sales, self.raw_features)), runs)

    def history(self) -> DataFrame:
        return self.timeline.fact_history()

    def last_source(self) -> DataFrame:
        """The source of the last succeeded build: enriched sales at its clock."""
        t = self.runs.stamps[-1]
        return self.source_at(t)

    def source_at(self, clock: dt.datetime | None) -> DataFrame:
        """Enriched sales as loaded until ``clock``."""
        return marts.sales_enriched(
            latest.latest_sales(self.raw_sales, clock, keyed=True), latest.latest_features(self.raw_features, clock, keyed=True)
        )

    @property
    def timeline_before_last(self) -> SourceTimeline:
        """The timeline of all builds but the last, for queries that also read the last one's source."""
        return SourceTimeline(self.raw_sales, self.raw_features, self.runs, len(self.runs) - 1)

    def target_before_last(self) -> DataFrame:
        """The versioned fact after every succeeded build except the last."""
        return self.timeline_before_last.fact_history() if len(self.runs) > 1 else self._empty_fact()

    def snapshot_before_last(self) -> DataFrame:
        if len(self.runs) > 1:
            return self.timeline_before_last.snapshot_history()
        return self.spark.createDataFrame([], S.SALES_SNAPSHOT)

    def _empty_fact(self) -> DataFrame:
        return self.spark.createDataFrame([], S.FACT_SALES)


# ---- staging and source ---------------------------------------------------
def stg_stores(spark, folder):
    return staging.stg_stores(Inputs(spark, folder).raw_stores)


def stg_sales(spark, folder):
    return staging.stg_sales(Inputs(spark, folder).raw_sales)


def stg_features(spark, folder):
    return staging.stg_features(Inputs(spark, folder).raw_features)


def latest_sales(spark, folder):
    return latest.latest_sales(Inputs(spark, folder).raw_sales)


def latest_features(spark, folder):
    return latest.latest_features(Inputs(spark, folder).raw_features).select(
        "store_id", "sales_date", *S.FEATURE_MEASURES, "is_holiday"
    )


def latest_stores(spark, folder):
    return latest.latest_stores(Inputs(spark, folder).raw_stores)


def conflicting_source_keys(spark, folder):
    return latest.conflicting_source_keys(Inputs(spark, folder).raw_sales)


# ---- marts of one build ---------------------------------------------------
def dim_date_build(spark, folder):
    return marts.dim_date_build(latest.latest_sales(Inputs(spark, folder).raw_sales), NEXT_BUILD_TS)


def dim_store_build(spark, folder):
    i = Inputs(spark, folder)
    return marts.dim_store_build(latest.latest_sales(i.raw_sales), latest.latest_stores(i.raw_stores), NEXT_BUILD_TS)


def sales_enriched(spark, folder):
    return Inputs(spark, folder).source_at(None)


def fact_first_build(spark, folder):
    return scd.open_version(sales_enriched(spark, folder), NEXT_BUILD_TS)


def full_build(spark, folder):
    i = Inputs(spark, folder)
    return pipeline.full_build(i.spark, new_work_dir(i.spark, "full-build"), i.raw_paths(), NEXT_BUILD_TS)


# ---- replayed history -----------------------------------------------------
def replay_fact_history(spark, folder):
    return Inputs(spark, folder).history()


def replay_snapshot_history(spark, folder):
    return Inputs(spark, folder).timeline.snapshot_history()


def snapshot_to_fact(spark, folder):
    return marts.snapshot_to_fact(Inputs(spark, folder).timeline.snapshot_history())


def current_versions(spark, folder):
    return scd.current_versions(Inputs(spark, folder).history())


def closed_versions(spark, folder):
    return scd.closed_versions(Inputs(spark, folder).history())


def fact_as_of_run(spark, folder):
    i = Inputs(spark, folder)
    return i.timeline_until(i.runs.index_of(AS_OF_RUN_ID)).fact_history()


def run_change_summary(spark, folder):
    return Inputs(spark, folder).timeline.run_change_summary()


def version_history(spark, folder):
    return reports.version_history(Inputs(spark, folder).history())


def key_lookup(spark, folder):
    cur = scd.current_versions(Inputs(spark, folder).history())
    return scd.key_lookup(cur, store_id=LOOKUP_STORE_ID, date_id=LOOKUP_DATE_ID)


def dim_date_merge(spark, folder):
    return Inputs(spark, folder).sales_timeline.dim_date_history()


def dim_store_merge(spark, folder):
    i = Inputs(spark, folder)
    return i.sales_timeline.dim_store_history(i.raw_stores)


def dim_store_history(spark, folder):
    i = Inputs(spark, folder)
    return i.sales_timeline.dim_store_overwrites(i.raw_stores)


def except_current_state(spark, folder):
    tl = Inputs(spark, folder).timeline
    return quality.except_current_state(tl.fact_history(), marts.snapshot_to_fact(tl.snapshot_history()))


def fact_reconciliation_by_run(spark, folder):
    """Where the two facts disagree if the snapshot step of build ``SKIPPED_SNAPSHOT_RUN_ID`` never ran."""
    i = Inputs(spark, folder)
    skipped = [i.runs.index_of(SKIPPED_SNAPSHOT_RUN_ID)] if SKIPPED_SNAPSHOT_RUN_ID in i.runs.ids else []
    return i.timeline.disagreements(skipped)


def sales_restatement_by_run(spark, folder):
    return Inputs(spark, folder).timeline.sales_restatement()


# ---- one incremental step for the last build -----------------------------
def scd2_changed_keys(spark, folder):
    i = Inputs(spark, folder)
    return scd.join_changed_keys(i.last_source(), i.target_before_last())


def scd2_new_keys(spark, folder):
    i = Inputs(spark, folder)
    return scd.anti_join_new_rows(i.last_source(), i.target_before_last()).select(*S.KEY, *S.MEASURES)


def scd2_vanished_keys(spark, folder):
    i = Inputs(spark, folder)
    return scd.vanished_keys(i.last_source(), i.target_before_last()).select(
        *S.KEY, "store_weekly_sales", "vrsn_start_date"
    )


def scd2_close_changed(spark, folder):
    i = Inputs(spark, folder)
    return scd.scd2_close_changed(i.target_before_last(), i.last_source(), i.runs.stamps[-1])


def scd2_apply_run(spark, folder):
    i = Inputs(spark, folder)
    return scd.scd2_apply(i.target_before_last(), i.last_source(), i.runs.stamps[-1])


def snapshot_apply_run(spark, folder):
    i = Inputs(spark, folder)
    return scd.scd2_snapshot(i.snapshot_before_last(), i.last_source(), i.runs.stamps[-1])


# ---- reports --------------------------------------------------------------
def sales_by_store_holiday(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    return reports.sales_by_store_holiday(scd.current_versions(tl.fact_history()), tl.dim_date_history())


def sales_by_store_holiday_all_versions(spark, folder):
    tl = Inputs(spark, folder).timeline
    return reports.sales_by_store_holiday(tl.fact_history(), tl.dim_date_history())


def sales_by_store_type(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    current = scd.current_versions(tl.fact_history())
    return reports.sales_by_store_type(current, tl.dim_store_history(i.raw_stores), tl.dim_date_history())


def sales_condition_effects(spark, folder):
    """How a department's weekly sales move with each store-week condition, the others held fixed."""
    known = ["store_weekly_sales", "store_temperature", "fuel_price", "cpi", "unemployment"]
    source = sales_enriched(spark, folder).dropna(subset=known).fillna(0)  # no markdown that week
    effects, n = effects_within_groups(source, "store_weekly_sales", S.FEATURE_MEASURES, ["store_id", "dept_id"])
    rows = [(c, effects[i] if effects else None, n) for i, c in enumerate(S.FEATURE_MEASURES)]
    return spark.createDataFrame(rows, "condition string, coefficient double, rows_used bigint")


def forecast_weekly_sales(spark, folder):
    """The last weeks' sales beside their forecasts; the model and the coming weeks' forecasts are written too."""
    i = Inputs(spark, folder)
    work = new_work_dir(i.spark, "forecast")
    sales = pipeline.stored(latest.latest_sales(i.raw_sales), f"{work}/sales")
    found = forecast.forecast_proven(sales, work)
    return found.select("store_id", "dept_id", date_key("sales_date").alias("date_id"), F.col("weekly_sales").alias("actual_sales"), "forecast_sales")


def year_over_year_sales(spark, folder):
    return reports.year_over_year_sales(scd.current_versions(Inputs(spark, folder).history()))


def sales_reporting_gaps(spark, folder):
    return reports.reporting_gaps(Inputs(spark, folder).raw_sales)


def control_stores(spark, folder):
    """For each store, those whose weekly sales move most like its own, to judge changes in it against."""
    sales = latest.latest_sales(Inputs(spark, folder).raw_sales)
    weekly = sales.groupBy("store_id", "sales_date").agg(F.sum("weekly_sales").alias("sales"))
    weekly = pipeline.stored(weekly, f"{new_work_dir(spark, 'store-weeks')}/sales")
    return most_alike(weekly, "store_id", "sales_date", "sales", CONTROL_STORES).withColumnsRenamed(
        {"other": "control_store_id", "common": "common_weeks"}
    )


def holiday_flag_conflicts(spark, folder):
    return reports.holiday_flag_conflicts(latest.latest_sales(Inputs(spark, folder).raw_sales))


def sales_without_features(spark, folder):
    i = Inputs(spark, folder)
    return reports.sales_without_features(latest.latest_sales(i.raw_sales), latest.latest_features(i.raw_features))


def features_without_sales(spark, folder):
    i = Inputs(spark, folder)
    return reports.features_without_sales(latest.latest_sales(i.raw_sales), latest.latest_features(i.raw_features))


def unknown_store_sales(spark, folder):
    i = Inputs(spark, folder)
    return reports.unknown_store_sales(latest.latest_sales(i.raw_sales), latest.latest_stores(i.raw_stores))


def stores_without_sales(spark, folder):
    i = Inputs(spark, folder)
    return reports.stores_without_sales(latest.latest_sales(i.raw_sales), latest.latest_stores(i.raw_stores))


def resent_sales_keys(spark, folder):
    return reports.resent_sales_keys(Inputs(spark, folder).raw_sales)


def late_sales_rows(spark, folder):
    return reports.late_sales_rows(Inputs(spark, folder).raw_sales)


def fact_keys_missing_dim_store(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    return reports.fact_keys_missing_dim_store(
        scd.current_versions(tl.fact_history()), tl.dim_store_history(i.raw_stores)
    )


def store_master_changes(spark, folder):
    return reports.store_master_changes(Inputs(spark, folder).raw_stores)


def load_to_run_assignment(spark, folder):
    i = Inputs(spark, folder)
    return reports.load_to_run_assignment(i.raw_tables(), i.runs)


# ---- quality --------------------------------------------------------------
def _warehouse_tables(i: Inputs) -> dict[str, DataFrame]:
    tl = i.timeline
    return {
        "stg_stores": staging.stg_stores(i.raw_stores),
        "stg_sales": staging.stg_sales(i.raw_sales),
        "stg_features": staging.stg_features(i.raw_features),
        "dim_date": tl.dim_date_history(),
        "dim_store": tl.dim_store_history(i.raw_stores),
        "fact_sales": tl.fact_history(),
    }


def quality_report(spark, folder):
    return quality.quality_report(_warehouse_tables(Inputs(spark, folder)))


def check_not_null(spark, folder):
    t = _warehouse_tables(Inputs(spark, folder))
    parts = [quality.check_not_null(t[name], name, cols) for name, cols in quality.NOT_NULL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark, folder):
    i = Inputs(spark, folder)
    return quality.check_unique(staging.stg_stores(i.raw_stores), "stg_stores", "store_id").unionByName(
        quality.check_unique(i.sales_timeline.dim_date_history(), "dim_date", "date_id")
    )


def check_unique_combination(spark, folder):
    return quality.check_unique_combination(
        staging.stg_sales(Inputs(spark, folder).raw_sales), ["store_id", "dept_id", "sales_date"]
    )


def check_foreign_key(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    return quality.check_foreign_key(
        tl.fact_history(), tl.dim_date_history(), "date_id", ["store_id", "dept_id", "date_id"]
    )


def duplicate_key_count(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    parts = [
        quality.duplicate_key_count(i.raw_sales, "raw_sales", ["store", "dept", "date"]),
        quality.duplicate_key_count(i.raw_features, "raw_features", ["store", "date"]),
        quality.duplicate_key_count(i.raw_stores, "raw_stores", ["store"]),
        quality.duplicate_key_count(tl.dim_store_history(i.raw_stores), "dim_store", ["store_id", "dept_id"]),
        quality.duplicate_key_count(tl.dim_date_history(), "dim_date", ["date_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    hist = tl.fact_history()
    snap = tl.snapshot_history()
    t = i.runs.stamps[-1]
    enriched = i.source_at(t)
    return quality.table_row_counts(
        {
            "raw_stores": i.raw_stores,
            "raw_sales": i.raw_sales,
            "raw_features": i.raw_features,
            "dim_date": tl.dim_date_history(),
            "dim_store": tl.dim_store_history(i.raw_stores),
            "sales_enriched": enriched,
            "fact_sales": hist,
            "fact_sales_closed": scd.closed_versions(hist),
            "sales_snapshot": snap,
            "fact_sales_v2": marts.snapshot_to_fact(snap),
        }
    )


def column_completeness(spark, folder):
    cols = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment", "isholiday"]
    return quality.column_completeness(Inputs(spark, folder).raw_features, cols)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def check_row_counts(spark, folder):
    i = Inputs(spark, folder)
    tl = i.timeline
    t = i.runs.stamps[-1]
    enriched = i.source_at(t)
    hist = tl.fact_history()
    ever = tl.states.where("present").select(*SKEY).distinct()
    closed_expected = tl.run_change_summary().agg(F.sum("changed_keys").alias("n"))
    return quality.check_row_counts(
        {
            "enriched_rows": (_count(latest.latest_sales(i.raw_sales, t)), _count(enriched)),
            "open_rows": (_count(ever), _count(scd.current_versions(hist))),
            "closed_rows": (closed_expected, _count(scd.closed_versions(hist))),
        }
    )


def _landing_warehouse(i: Inputs, name: str) -> pipeline.Warehouse:
    return pipeline.Warehouse(i.spark, new_work_dir(i.spark, name), i.raw_paths())


def landing_load_record(spark, folder):
    i = Inputs(spark, folder)
    wh = _landing_warehouse(i, "load-record")
    wh.ingest(i.table("landing_lines"), i.table("landing_files"), NEXT_LOAD_TS)
    return wh.read("load_record")


def replace_resent_sales_files(spark, folder):
    """Replace the rows of sales files that were sent again, and show every sale that this changes.

    Only keys that such a file held before or holds now can differ, so the
    current sales are compared for those alone.
    """
    i = Inputs(spark, folder)
    wh = _landing_warehouse(i, "resent")
    before = wh.catalog.state()
    again = wh.replace_files(i.table("landing_lines"), i.table("landing_files"), "sales", NEXT_LOAD_TS)
    old, new = wh.read("raw_sales", before), wh.read("raw_sales")
    files = again.select(F.col("path").alias("_source_file"))
    key = ["store", "dept", "date"]
    keys = old.join(files, "_source_file", "left_semi").select(key).unionByName(new.join(files, "_source_file", "left_semi").select(key))
    keys = pipeline.stored(keys.distinct(), f"{new_work_dir(i.spark, 'resent-keys')}/keys")
    return latest.changed_sales(*(latest.latest_sales(t.join(keys, key, "left_semi")) for t in (old, new)))


def warehouse_from_export(spark, folder):
    """Load a full export into an empty warehouse, run its first build and report the sales of each store."""
    i = Inputs(spark, folder)
    wh = pipeline.Warehouse(i.spark, new_work_dir(i.spark, "from-export"))
    wh.load_export(i.table("export_lines"), NEXT_LOAD_TS)
    wh.build(NEXT_BUILD_TS)
    return reports.sales_with_store_profile(wh.read("fact_sales"), wh.read("dim_date"), wh.read("dim_store"))


def ingest_rerun_idempotence(spark, folder):
    i = Inputs(spark, folder)
    wh = _landing_warehouse(i, "load-twice")
    return wh.ingest_twice(i.table("landing_lines"), i.table("landing_files"), NEXT_LOAD_TS)


def _ingest(spark, folder, feed):
    i = Inputs(spark, folder)
    return landing.ingest_feed(i.table("landing_lines"), i.table("landing_files"), i.loaded(), feed, NEXT_LOAD_TS)


def ingest_sales_files(spark, folder):
    return _ingest(spark, folder, "sales")


def ingest_features_files(spark, folder):
    return _ingest(spark, folder, "features")


def ingest_stores_files(spark, folder):
    return _ingest(spark, folder, "stores")


def ingest_quarantine(spark, folder):
    i = Inputs(spark, folder)
    return landing.ingest_quarantine(i.table("landing_lines"), i.table("landing_files"), i.loaded(), NEXT_LOAD_TS)


def ingest_backlog(spark, folder):
    i = Inputs(spark, folder)
    return landing.ingest_backlog(i.spark, i.table("landing_files"), i.loaded())


def list_landing_files(spark, folder):
    i = Inputs(spark, folder)
    return landing.list_landing_files(i.table("landing_files"), i.loaded())


def preview_landing(spark, folder):
    i = Inputs(spark, folder)
    return landing.preview_landing(i.table("landing_lines"), i.table("landing_files"), i.loaded(), "sales", 5)


def _built_warehouse(i: Inputs, name: str) -> pipeline.Warehouse:
    """A warehouse as the logged builds left it."""
    wh = _landing_warehouse(i, name)
    wh.backfill(i.runs)
    return wh


def reload_next_batch(spark, folder):
    """Load the pending landing files and run one more build on the warehouse that the logged builds left."""
    i = Inputs(spark, folder)
    wh = _built_warehouse(i, "reload")
    wh.reload(i.table("landing_lines"), i.table("landing_files"), NEXT_LOAD_TS, NEXT_BUILD_TS)
    return wh.read("fact_sales")

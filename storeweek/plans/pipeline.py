"""The warehouse: loads of landed files, builds, and both as one reload.

``Warehouse`` owns one location, whose tables lie in a catalog: what a load or
a build writes appears in all tables at once, or not at all.  A build takes these
steps in a fixed order:

1. staging views over the raw tables, and the current sales, written aside once;
2. both dimensions, upserted (SCD1);
3. enrichment against the new date dimension, for the weeks that loads since the
   last build touched: no other week can have changed;
4. the SCD2 step of the fact and, apart from it, the snapshot step, which rewrite
   those weeks, and the second fact from the snapshot;
5. the quality report over the new tables; a failing warehouse test ends the
   build, and only the build log tells of it.

A load or build that was stopped is simply run again, at any later time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeweek import schemas as S
from storeweek.functions import lit_ts
from storeweek.operators import latest, quality, scd
from storeweek.plans import marts, staging
from storeweek.plans.timeline import Runs, SourceTimeline
from storeweek.sources import landing
from storeweek.sources.catalog import WEEK, Catalog, Change, State, fills_cluster, in_week_ranges
from storeweek.sources.tables import materialize_view

LOAD_RECORD = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)

#: The warehouse's tables, in the order in which a reload writes them.
TABLES = {
    "raw_stores": S.RAW_STORES,
    "raw_sales": S.RAW_SALES,
    "raw_features": S.RAW_FEATURES,
    "quarantine": landing.QUARANTINE,
    "load_record": LOAD_RECORD,
    "dim_date": S.DIM_DATE,
    "dim_store": S.DIM_STORE,
    "fact_sales": S.FACT_SALES,
    "sales_snapshot": S.SALES_SNAPSHOT,
    "fact_sales_v2": S.FACT_SALES_V2,
}
HISTORIES = ("fact_sales", "sales_snapshot", "fact_sales_v2")
BUILD_LOG = "build_log"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BuildFailed(RuntimeError):
    """A build stopped before publishing; the warehouse is unchanged."""


class Warehouse:
    """One warehouse location; ``base_raw`` names files that its raw tables begin with."""

    def __init__(self, spark: SparkSession, root: str, base_raw: Mapping[str, Sequence[str]] | None = None):
        self.spark = spark
        self.catalog = Catalog(spark, root, {**TABLES, BUILD_LOG: S.BUILD_RUNS}, HISTORIES)
        if base_raw and not self.catalog.state().number:
            with self.catalog.change() as c:
                for name, paths in base_raw.items():
                    c.adopt(name, paths)
                c.append("load_record", self._files_of_raw_rows(c))

    @staticmethod
    def _files_of_raw_rows(c: Change) -> DataFrame:
        """A record of the files that raw rows came from; nobody knows how many lines were rejected."""
        parts = [
            c.read(name)
            .where(F.col("_source_file").isNotNull())
            .groupBy(F.lit(feed).alias("feed"), F.col("_source_file").alias("path"))
            .agg(F.min("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows_loaded"))
            for feed, name in S.RAW_TABLE_OF_FEED.items()
        ]
        return reduce(DataFrame.unionByName, parts).withColumn("rows_rejected", F.lit(None).cast("bigint"))

    def read(self, table: str, state: State | None = None) -> DataFrame:
        return self.catalog.read(table, state)

    def succeeded_runs(self) -> Runs:
        return Runs.from_build_runs(self.read(BUILD_LOG))

    # ---- loads ------------------------------------------------------------
    def ingest(self, landing_lines: DataFrame, landing_files: DataFrame, loaded_at: dt.datetime) -> None:
        """Append the good lines of every pending file, put bad ones into quarantine and record the files."""
        with self.catalog.change() as c:
            self._load(c, landing_lines, landing_files, loaded_at)

    def _load(self, c: Change, landing_lines: DataFrame, landing_files: DataFrame, loaded_at: dt.datetime) -> None:
        record = c.read("load_record")
        pending = {feed: landing.pending_files(landing_files, record, feed) for feed in S.RAW_TABLE_OF_FEED}
        self.load_files(c, landing_lines, pending, loaded_at)

    @staticmethod
    def load_files(c: Change, lines: DataFrame, files: Mapping[str, DataFrame], loaded_at: dt.datetime) -> None:
        """Take the given files of each feed into the raw tables, the quarantine and the record of files."""
        rejected, record = [], []
        for feed, some in files.items():
            parsed = c.aside(landing.parse_lines(landing.data_lines(lines, some), feed, loaded_at))
            c.append(S.RAW_TABLE_OF_FEED[feed], landing.good_rows(parsed, feed))
            rejected.append(landing.bad_rows(parsed, feed))
            record.append(landing.file_record(some, parsed, feed, loaded_at))
        c.append("quarantine", reduce(DataFrame.unionByName, rejected))
        c.append("load_record", reduce(DataFrame.unionByName, record))

    def load_export(self, lines: DataFrame, loaded_at: dt.datetime) -> None:
        """Load every file of a full export, told by its lines alone."""
        paths = lines.select("path").distinct()
        with self.catalog.change() as c:
            files = {feed: paths.where(landing.feed_of(F.col("path")) == feed) for feed in S.RAW_TABLE_OF_FEED}
            self.load_files(c, lines, files, loaded_at)

    def replace_files(self, lines: DataFrame, landing_files: DataFrame, feed: str, loaded_at: dt.datetime) -> DataFrame:
        """Load files that were sent again under a loaded name in place of their old rows; returns their paths.

        Only those folders of the raw table are written anew that hold such rows.
        """
        with self.catalog.change() as c:
            record, table = c.read("load_record"), S.RAW_TABLE_OF_FEED[feed]
            loaded = record.where(F.col("feed") == feed).select("path")
            sent = landing_files.where("length > 0").select("path").distinct()
            again = c.aside(sent.join(loaded, "path", "left_semi").join(lines.select("path"), "path", "left_semi"))
            c.drop_rows(table, again.select(F.col("path").alias("_source_file")))
            c.drop_rows("load_record", again.select(F.lit(feed).alias("feed"), "path"))
            self.load_files(c, lines, {feed: again}, loaded_at)
            paths = again.collect()  # names of files; the table goes when the change is published
        return self.spark.createDataFrame(paths, again.schema)

    def ingest_twice(self, landing_lines: DataFrame, landing_files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
        """Load the pending files, load again, and count per feed what each load added.

        The second load is never published: what it adds stays beside the tables, to be looked at.
        """
        before = self.catalog.state()
        self.ingest(landing_lines, landing_files, loaded_at)
        backlog = landing.ingest_backlog(self.spark, landing_files, self.read("load_record"))
        second = self.catalog.change()
        self._load(second, landing_lines, landing_files, loaded_at)

        def per_feed(name: str, read: Callable[[str], DataFrame]) -> DataFrame:
            parts = [
                read(table).agg(F.count(F.lit(1)).alias(name)).select(F.lit(feed).alias("feed"), name)
                for feed, table in S.RAW_TABLE_OF_FEED.items()
            ]
            return reduce(DataFrame.unionByName, parts)

        def bad(name: str, lines: DataFrame) -> DataFrame:
            return lines.groupBy("feed").agg(F.count(F.lit(1)).alias(name))

        out = per_feed("rows_before", lambda t: self.read(t, before))
        for part in (
            per_feed("first_load_rows", lambda t: self.catalog.added(t, before)),
            per_feed("second_load_rows", second.added),
            bad("first_load_bad_lines", self.catalog.added("quarantine", before)),
            bad("second_load_bad_lines", second.added("quarantine")),
            backlog.select("feed", F.col("pending_files").alias("pending_after")),
        ):
            out = out.join(part, "feed", "left")
        return out.fillna(0)

    # ---- builds -----------------------------------------------------------
    def build(self, run_ts: dt.datetime, cutoff: dt.datetime | None = None, run_id: int | None = None) -> DataFrame:
        """Run one build at clock ``run_ts`` over what was loaded until ``cutoff``; returns its quality report."""
        return self._publish_build(self.catalog.change(), run_ts, cutoff, run_id)

    def reload(self, landing_lines: DataFrame, landing_files: DataFrame, loaded_at: dt.datetime, run_ts: dt.datetime) -> DataFrame:
        """Load all pending files and build on them, published together."""
        c = self.catalog.change()
        self._load(c, landing_lines, landing_files, loaded_at)
        if not landing.ingest_backlog(self.spark, landing_files, c.read("load_record")).where("pending_files > 0").isEmpty():
            raise BuildFailed("landing files are still pending after the load")
        return self._publish_build(c, run_ts, run_ts)

    def _publish_build(self, c: Change, run_ts: dt.datetime, cutoff: dt.datetime | None, run_id: int | None = None) -> DataFrame:
        runs = self.succeeded_runs()
        if runs.stamps and run_ts < runs.stamps[-1]:
            raise BuildFailed(f"build clock {run_ts} is older than the latest build {runs.stamps[-1]}")
        run_id = run_id if run_id is not None else max(runs.ids, default=0) + 1
        report = self._build(c, run_ts, cutoff)
        failing = quality.failing_tests(report)
        if failing:
            with self.catalog.change() as log:
                log.append(BUILD_LOG, self._log_entry(run_id, run_ts, "failed"))
            raise BuildFailed(f"quality tests failed: {[(r.table_name, r.check, r.columns) for r in failing]}")
        c.append(BUILD_LOG, self._log_entry(run_id, run_ts, "succeeded"))
        c.publish()
        return self.spark.createDataFrame(report, quality.QUALITY_REPORT)

    def _log_entry(self, run_id: int, run_ts: dt.datetime, status: str) -> DataFrame:
        return self.spark.createDataFrame([(run_id, run_ts, status)], S.BUILD_RUNS).coalesce(1)

    def _build(self, c: Change, run_ts: dt.datetime, cutoff: dt.datetime | None) -> list[Row]:
        raw = {name: c.read(name) for name in S.RAW_TABLE_OF_FEED.values()}
        staged = {
            "stg_stores": materialize_view(staging.stg_stores(raw["raw_stores"]), "stg_stores"),
            "stg_sales": materialize_view(staging.stg_sales(raw["raw_sales"]), "stg_sales"),
            "stg_features": materialize_view(staging.stg_features(raw["raw_features"]), "stg_features"),
        }
        weeks = self._touched_weeks(c, cutoff)
        sales = c.aside(latest.latest_sales(raw["raw_sales"], cutoff))
        stores = latest.latest_stores(raw["raw_stores"], cutoff)
        c.replace("dim_date", scd.scd1_merge(c.read("dim_date"), marts.dim_date_build(sales, run_ts), ["date_id"]))
        c.replace("dim_store", scd.scd1_merge(c.read("dim_store"), marts.dim_store_build(sales, stores, run_ts), ["store_id", "dept_id"]))

        in_weeks = F.col("sales_date").isin(weeks)
        features = latest.latest_features(raw["raw_features"].where(F.col("date").isin(weeks)), cutoff)
        source = marts.sales_enriched(sales.where(in_weeks), features, c.read("dim_date"))
        # The first versions are the source's rows, so one shuffle into ranges of weeks serves all three tables.
        first = not any(c.folders.get(t) for t in HISTORIES)
        source = c.aside(in_week_ranges(source) if first else source)
        scd.assert_unique_keys(source, S.KEY, "enriched source")

        touched = F.col("date_id").isin([int(w.strftime("%Y%m%d")) for w in weeks])
        many = not first and fills_cluster(self.spark, len(weeks))

        def met(rows: DataFrame) -> DataFrame:
            """Old versions and source rows, which meet by week if there are many."""
            return rows.repartition(WEEK) if many else rows

        fact, snapshot = (met(c.read(t).where(touched)) for t in ("fact_sales", "sales_snapshot"))
        c.replace_weeks("fact_sales", scd.scd2_apply(fact, met(source), run_ts, check_source=False), first or many)
        c.replace_weeks("sales_snapshot", scd.scd2_snapshot(snapshot, met(source), run_ts, check_source=False), first or many)
        c.replace_weeks("fact_sales_v2", marts.snapshot_to_fact(c.read("sales_snapshot").where(touched)), by_week=True)
        self._note_built(c, cutoff)
        c.notes["rows_enriched"] = source.count()
        return quality.quality_report(staged | {t: c.read(t) for t in ("dim_date", "dim_store", "fact_sales")}).collect()

    @staticmethod
    def _note_built(c: Change, cutoff: dt.datetime | None) -> None:
        """Keep in mind which raw rows the build saw."""
        folders = {t: c.folders.get(t, []) for t in ("raw_sales", "raw_features")}
        c.notes["built"] = {"folders": folders, "cutoff": cutoff.isoformat() if cutoff else None}

    @staticmethod
    def _touched_weeks(c: Change, cutoff: dt.datetime | None) -> list[dt.date]:
        """The business weeks with raw rows that the last build didn't see, or saw and this one doesn't."""
        built = c.notes.get("built") or {"folders": {}, "cutoff": None}
        before = dt.datetime.fromisoformat(built["cutoff"]) if built["cutoff"] else None
        first, last = sorted((before or dt.datetime.max, cutoff or dt.datetime.max))
        parts = []
        for table in ("raw_sales", "raw_features"):
            seen, now = built["folders"].get(table, []), c.folders.get(table, [])
            if set(seen) - set(now):  # rewritten, so that any row may differ
                seen = []
            new = c.catalog.frame(table, [f for f in now if f not in seen])
            old = c.catalog.frame(table, seen).where((F.col("_loaded_at") > lit_ts(first)) & (F.col("_loaded_at") <= lit_ts(last)))
            parts += [latest.visible_at(new, cutoff).select("date"), old.select("date")]
        rows = reduce(DataFrame.unionByName, parts).where("date is not null").distinct().collect()  # 52 a year
        return sorted(r.date for r in rows)

    # ---- many builds at once ----------------------------------------------
    def backfill(self, runs: Runs) -> None:
        """Write the state after ``runs`` directly, from the one-pass replay."""
        with self.catalog.change() as c:
            raw = {name: c.read(name) for name in S.RAW_TABLE_OF_FEED.values()}
            tl = SourceTimeline(raw["raw_sales"], raw["raw_features"], runs)
            # All tables derive from the per-key states; writing them once keeps
            # four tables from computing them again.
            tl.states = c.aside(tl.states)
            c.replace("dim_date", tl.dim_date_history())
            c.replace("dim_store", tl.dim_store_history(raw["raw_stores"]))
            many = fills_cluster(self.spark, c.read("dim_date").count())
            tl.states = tl.states.repartition(WEEK) if many else tl.states
            c.replace("fact_sales", tl.fact_history(), many)
            c.replace("sales_snapshot", tl.snapshot_history(), many)
            c.replace("fact_sales_v2", marts.snapshot_to_fact(c.read("sales_snapshot")), by_week=True)
            log = [(rid, ts, "succeeded") for rid, ts in zip(runs.ids, runs.stamps, strict=True)]
            c.append(BUILD_LOG, self.spark.createDataFrame(log, S.BUILD_RUNS).coalesce(1))
            self._note_built(c, runs.stamps[-1] if runs.stamps else dt.datetime.min)

    def table_counts(self) -> DataFrame:
        return quality.table_row_counts({t: self.read(t) for t in ("dim_date", "dim_store", *HISTORIES)})


def full_build(spark: SparkSession, root: str, raw_paths: Mapping[str, Sequence[str]], run_ts: dt.datetime) -> DataFrame:
    """One build on an empty warehouse; returns the row count of every built table."""
    wh = Warehouse(spark, root, raw_paths)
    wh.build(run_ts)
    enriched = spark.createDataFrame([("sales_enriched", wh.catalog.state().notes["rows_enriched"])], "table_name string, row_count bigint")
    return wh.table_counts().unionByName(enriched)

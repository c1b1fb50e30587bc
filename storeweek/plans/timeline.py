"""Closed-form replay of every build over the raw append logs.

Each succeeded build compares the whole current source (the enriched sales as
of its clock) with the open versions of the fact.  Replaying the builds one by
one would re-read and re-join the whole source once per build.  Instead, the
source of every build is derived in one pass:

* every raw row falls into the *bucket* of the first build whose clock is at
  or after its ``_loaded_at``; rows loaded after the last build are invisible;
* per sales key and bucket, and per store-week and bucket, the latest-load
  state is two partial aggregations (``operators.latest``);
* a key's source value can only change in a bucket where its sales key or its
  store-week received a load.  The loads of a store-week, one at most per build,
  are joined to its sales as a list; each sales row lasts until the key's next
  one and is split where the list has a load in between, which gives the key's
  enriched value from each *event* build up to the next;
* a version starts at every present event whose measures differ (NULL-safe)
  from the previous present event; it ends at the key's next start.

The same per-key state intervals give the run summary and both replayed
dimensions through difference counts over builds, so no key is expanded per
build.  The incremental operators in ``operators.scd`` are kept as separate
code; tests check that stepping them build by build gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeweek import schemas as S
from storeweek.functions import date_key, lit_date, lit_ts, run_bucket
from storeweek.operators.latest import FEATURE_VALUE_COLS, by_store_week, latest_load_state, visible_at, whole_keys
from storeweek.plans.marts import majority_holiday

#: ``date_id`` follows from the date; rows are dealt out by it (``latest.by_store_week``).
SKEY = ["store", "dept", "date", "date_id"]


@dataclass(frozen=True)
class Runs:
    """The succeeded builds in clock order (a small, bounded list)."""

    ids: tuple[int, ...]
    stamps: tuple[dt.datetime, ...]

    @classmethod
    def from_build_runs(cls, build_runs: DataFrame, until: dt.datetime | None = None) -> Runs:
        q = build_runs.where(F.col("status") == "succeeded")
        if until is not None:
            q = q.where(F.col("run_ts") <= lit_ts(until))
        rows = q.select("run_id", "run_ts").orderBy("run_ts", "run_id").collect()
        return cls(tuple(int(r.run_id) for r in rows), tuple(r.run_ts for r in rows))

    def __len__(self) -> int:
        return len(self.ids)

    def prefix(self, n: int) -> Runs:
        return Runs(self.ids[:n], self.stamps[:n])

    def plus(self, run_id: int, run_ts: dt.datetime) -> Runs:
        if self.stamps and run_ts < self.stamps[-1]:
            raise ValueError("a build clock must not be older than the latest build")
        return Runs(self.ids + (run_id,), self.stamps + (run_ts,))

    def index_of(self, run_id: int) -> int:
        return self.ids.index(run_id) + 1

    # Bucket index -> build attributes, as array lookups (NULL past the end).
    def ts_of(self, b: Column) -> Column:
        arr = F.array(*[lit_ts(t) for t in self.stamps]) if self.stamps else F.array().cast("array<timestamp_ntz>")
        return F.when(b.between(1, len(self)), F.element_at(arr, b))

    def date_of(self, b: Column) -> Column:
        arr = F.array(*[lit_date(t.date()) for t in self.stamps]) if self.stamps else F.array().cast("array<date>")
        return F.when(b.between(1, len(self)), F.element_at(arr, b))

    def table(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("b", T.IntegerType()),
                T.StructField("run_id", T.LongType()),
                T.StructField("run_ts", T.TimestampNTZType()),
            ]
        )
        return spark.createDataFrame(
            [(i + 1, rid, ts) for i, (rid, ts) in enumerate(zip(self.ids, self.stamps))], schema
        )


def _seen(df: DataFrame, runs: Runs, key_cols: list[str]) -> DataFrame:
    """The rows that some build saw."""
    return whole_keys(df, key_cols, runs.stamps[-1]) if runs.stamps else df.where(F.lit(False))


def _bucketed(df: DataFrame, runs: Runs) -> DataFrame:
    return df.withColumn("b", run_bucket("_loaded_at", runs.stamps))


class SourceTimeline:
    """Per sales key, its source state from each event build to the next.

    With ``builds``, it ends after so many of the ``runs``.  Later loads are left
    out once states are known, so that a query which also needs the source of the
    last build shuffles the raw rows once for both.
    """

    def __init__(self, raw_sales: DataFrame, raw_features: DataFrame, runs: Runs, builds: int | None = None):
        self.runs = runs if builds is None else runs.prefix(builds)
        self.spark = raw_sales.sparkSession
        week = ["store", "date", "date_id"]
        sales, feats = (
            latest_load_state(_bucketed(by_store_week(_seen(raw, runs, key[:-1])), runs), key, values, bucket_col="b")
            for raw, key, values in ((raw_sales, SKEY, ["weekly_sales", "isholiday"]), (raw_features, week, FEATURE_VALUE_COLS))
        )
        if builds is not None:
            sales, feats = (visible_at(t, self.runs.stamps[-1]) for t in (sales, feats))
        measures = F.struct(F.col("agree").alias("present"), *[F.col(c) for c in FEATURE_VALUE_COLS if c != "isholiday"])
        # At most one entry per build, in the order of builds.
        told = feats.groupBy(*week).agg(F.sort_array(F.collect_list(F.struct("b", measures.alias("f")))).alias("told"))
        until = F.lead("b").over(Window.partitionBy(*SKEY).orderBy("b"))
        rows = sales.withColumn("until", until).join(told, week, "left")
        between = F.filter("told", lambda x: (x["b"] > F.col("b")) & (F.col("until").isNull() | (x["b"] < F.col("until"))))
        events = F.concat(F.array("b"), F.coalesce(F.transform(between, lambda x: x["b"]), F.array().cast("array<int>")))
        rows = rows.withColumn("events", events).select("*", F.posexplode("events").alias("_nth", "_at"))
        known = F.filter("told", lambda x: x["b"] <= F.col("_at"))
        ev = rows.withColumn("f", F.try_element_at(known, F.lit(-1))["f"])
        f_ok = F.col("f").isNotNull() & F.col("f.present")
        self.states = ev.select(
            *SKEY,
            F.col("_at").alias("b"),
            F.coalesce(F.get("events", F.col("_nth") + 1), "until").alias("end_b"),
            F.col("agree").alias("present"),
            F.col("isholiday").alias("is_holiday"),
            F.col("weekly_sales").alias("store_weekly_sales"),
            F.when(f_ok, F.col("f.temperature")).alias("store_temperature"),
            *[F.when(f_ok, F.col(f"f.{c}")).alias(c) for c in S.FEATURE_MEASURES[1:]],
        )

    # ---- versions ---------------------------------------------------------
    def version_starts(self) -> DataFrame:
        """Present events whose measures differ from the previous present event."""
        wk = Window.partitionBy(*SKEY).orderBy("b")
        p = self.states.where("present")
        prev = [F.lag(m).over(wk).alias(f"_p_{m}") for m in S.MEASURES]
        p = p.select("*", F.lag("b").over(wk).alias("_pb"), *prev)
        differs = reduce(or_, [~F.col(m).eqNullSafe(F.col(f"_p_{m}")) for m in S.MEASURES])
        starts = p.where(F.col("_pb").isNull() | differs).select(
            *SKEY, "b", (F.col("_pb").isNull()).alias("first"), *S.MEASURES
        )
        return starts.withColumn("next_b", F.lead("b").over(wk))

    def fact_history(self) -> DataFrame:
        """Every version of the versioned sales fact after the last build."""
        st = self.version_starts()
        r = self.runs
        start_ts = r.ts_of(F.col("b"))
        return st.select(
            F.col("store").alias("store_id"),
            F.col("dept").alias("dept_id"),
            "date_id",
            *S.MEASURES,
            r.date_of(F.col("b")).alias("vrsn_start_date"),
            F.coalesce(r.date_of(F.col("next_b")), lit_date(S.OPEN_DATE)).alias("vrsn_end_date"),
            start_ts.alias("insert_date"),
            F.coalesce(r.ts_of(F.col("next_b")), start_ts).alias("update_date"),
        )

    def snapshot_stretches(self, skipped: Collection[int] = ()) -> DataFrame:
        """Stretches of builds over which a present key kept the same measures.

        The snapshot finds its changes here, apart from ``version_starts``, so
        that a reconciliation of the two facts compares two computations.  Rows
        of a key are numbered once overall and once among rows of equal
        measures; the difference of the two numbers stays the same as long as
        nothing else comes between.

        ``skipped`` holds numbers (from 1) of builds whose snapshot step did not
        run; the next build that ran sees what they would have seen.
        """
        in_order = Window.partitionBy(*SKEY).orderBy("b")
        seen = self.states
        if skipped:
            ran, upcoming = [], None
            for b in range(len(self.runs), 0, -1):
                upcoming = upcoming if b in skipped else b
                ran.append(upcoming)
            latest = Window.partitionBy(*SKEY, "b").orderBy(F.desc("_at"))
            seen = (
                self.states.select("*", F.col("b").alias("_at"))
                .withColumn("b", F.element_at(F.array(*[F.lit(b).cast("int") for b in reversed(ran)]), F.col("b")))
                .where(F.col("b").isNotNull())
                .withColumn("_nth", F.row_number().over(latest))
                .where(F.col("_nth") == 1)
            )
        alike = Window.partitionBy(*SKEY, *S.MEASURES).orderBy("b")
        numbered = seen.where("present").withColumn(
            "_stretch", F.row_number().over(in_order) - F.row_number().over(alike)
        )
        stretches = numbered.groupBy(*SKEY, *S.MEASURES, "_stretch").agg(F.min("b").alias("b"))
        return stretches.select(*SKEY, "b", *S.MEASURES, F.lead("b").over(in_order).alias("next_b"))

    def disagreements(self, skipped: Collection[int] = ()) -> DataFrame:
        """Per build, the open rows that only one of the two facts holds after it.

        Each open row counts +1 for the fact and -1 for the snapshot from its
        first build on, and the reverse from the build that closed it.  Where
        the running sum is not zero, one side lacks the row.  Only those
        stretches are spread over their builds, so agreement costs no rows.
        """

        def steps(versions: DataFrame, sign: int) -> DataFrame:
            ends = F.array(
                F.struct(F.col("b").alias("k"), F.lit(sign).alias("d")),
                F.struct(F.col("next_b").alias("k"), F.lit(-sign).alias("d")),
            )
            return versions.select(*SKEY, *S.MEASURES, F.inline(ends)).where(F.col("k").isNotNull())

        row = [*SKEY, *S.MEASURES]
        both = steps(self.version_starts(), 1).unionByName(steps(self.snapshot_stretches(skipped), -1))
        w = Window.partitionBy(*row).orderBy("k")
        lasting = (
            both.groupBy(*row, "k")
            .agg(F.sum("d").alias("d"))
            .select(*row, "k", F.sum("d").over(w).alias("d"), F.lead("k").over(w).alias("_end"))
            .where(F.col("d") != 0)
        )
        last = F.coalesce(F.col("_end") - 1, F.lit(len(self.runs)))
        per_run = lasting.select(*row, "d", F.explode(F.sequence(F.col("k"), last)).alias("b"))
        return per_run.join(self.runs.table(self.spark), "b").select(
            "run_id",
            "run_ts",
            F.when(F.col("d") > 0, "fact_minus_v2").otherwise("v2_minus_fact").alias("direction"),
            F.col("store").alias("store_id"),
            F.col("dept").alias("dept_id"),
            "date_id",
            *S.MEASURES,
        )

    def snapshot_history(self) -> DataFrame:
        """Every row of the check-strategy snapshot after the last build."""
        st = self.snapshot_stretches()
        r = self.runs
        return st.select(
            F.col("store").alias("store_id"),
            F.col("dept").alias("dept_id"),
            "date_id",
            *S.MEASURES,
            r.ts_of(F.col("b")).alias("valid_from"),
            r.ts_of(F.col("next_b")).alias("valid_to"),
            r.ts_of(F.col("b")).alias("updated_at"),
        )

    # ---- per-build counts -------------------------------------------------
    def run_change_summary(self) -> DataFrame:
        """Per build: new, changed, unchanged and vanished keys, and the fact's size after it."""
        n = len(self.runs)
        starts = self.version_starts()
        per_start = starts.groupBy("b").agg(
            F.count_if(F.col("first")).alias("new_keys"), F.count_if(~F.col("first")).alias("changed_keys")
        )
        # Keys present in a build's source, as a difference count over builds.
        pres = self.states.where("present")
        deltas = pres.select(F.col("b").alias("k"), F.lit(1).alias("d")).unionByName(
            pres.where(F.col("end_b").isNotNull()).select(F.col("end_b").alias("k"), F.lit(-1).alias("d"))
        )
        per_delta = deltas.groupBy("k").agg(F.sum("d").alias("d"))
        base = self.runs.table(self.spark)
        t = (
            base.join(per_start, "b", "left")
            .join(per_delta.withColumnRenamed("k", "b"), "b", "left")
            .fillna(0, ["new_keys", "changed_keys", "d"])
        )
        # One row per build: a window over the whole build list is small.
        wall = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        t = (
            t.withColumn("source_rows", F.sum("d").over(wall))
            .withColumn("open_rows", F.sum("new_keys").over(wall))
            .withColumn("versions", F.sum(F.col("new_keys") + F.col("changed_keys")).over(wall))
        )
        t = t.withColumn("prev_open", F.coalesce(F.lag("open_rows").over(Window.orderBy("b")), F.lit(0)))
        del n
        return t.select(
            F.col("run_id").cast("bigint"),
            "run_ts",
            F.col("new_keys").cast("bigint"),
            F.col("changed_keys").cast("bigint"),
            (F.col("source_rows") - F.col("new_keys") - F.col("changed_keys")).cast("bigint").alias("unchanged_keys"),
            (F.col("prev_open") - (F.col("source_rows") - F.col("new_keys"))).cast("bigint").alias("vanished_keys"),
            F.col("open_rows").cast("bigint"),
            (F.col("versions") - F.col("open_rows")).cast("bigint").alias("closed_rows"),
        )

    def sales_restatement(self) -> DataFrame:
        """Per build and store, how newly reported and corrected sales moved the reported total."""
        wk = Window.partitionBy(*SKEY).orderBy("b")
        amount = F.coalesce("store_weekly_sales", F.lit(0))
        moved = self.version_starts().select(
            "store",
            "b",
            "first",
            amount.alias("now"),
            F.lag(amount).over(wk).alias("before"),
            (~F.col("store_weekly_sales").eqNullSafe(F.lag("store_weekly_sales").over(wk))).alias("differs"),
        )
        per_build = moved.groupBy("store", "b").agg(
            F.sum(F.when(F.col("first"), F.col("now")).otherwise(0)).alias("new"),
            F.sum(F.when(~F.col("first"), F.col("now") - F.col("before")).otherwise(0)).alias("corrected"),
            F.count_if(~F.col("first") & F.col("differs")).alias("keys"),
        )
        ws = Window.partitionBy("store").orderBy("b")
        total = F.sum(F.col("new") + F.col("corrected")).over(ws.rowsBetween(Window.unboundedPreceding, 0))
        until = F.coalesce(F.lead("b").over(ws) - 1, F.lit(len(self.runs)))
        # A build that changed nothing in a store repeats the total of the one before.
        spread = per_build.select("*", total.alias("closing"), until.alias("until")).select(
            "*", F.explode(F.sequence("b", "until")).alias("k")
        )
        here = F.col("k") == F.col("b")
        money = "decimal(22,2)"
        new, corrected = (F.when(here, F.col(c)).otherwise(0).cast(money) for c in ("new", "corrected"))
        runs = self.runs.table(self.spark).withColumnRenamed("b", "k")
        return spread.join(runs, "k").select(
            "run_id",
            "run_ts",
            F.col("store").alias("store_id"),
            (F.col("closing") - new - corrected).cast(money).alias("opening_sales"),
            new.alias("new_sales"),
            corrected.alias("corrected_sales"),
            F.col("closing").cast(money).alias("closing_sales"),
            F.when(here, F.col("keys")).otherwise(0).cast("bigint").alias("corrected_keys"),
        )

    # ---- replayed dimensions ---------------------------------------------
    def _segments(self, group_cols: list[str], extra: dict[str, Column]) -> DataFrame:
        """Difference counts of present keys per group and build, as running segments.

        Output: the group columns, ``k`` (segment start build), ``k_end`` (next
        segment start, NULL for the last) and the running sums of ``extra``.
        """
        pres = self.states.where("present")
        plus = pres.select(*group_cols, F.col("b").alias("k"), *[v.alias(n) for n, v in extra.items()])
        minus = pres.where(F.col("end_b").isNotNull()).select(
            *group_cols, F.col("end_b").alias("k"), *[(-v).alias(n) for n, v in extra.items()]
        )
        d = plus.unionByName(minus).groupBy(*group_cols, "k").agg(*[F.sum(n).alias(n) for n in extra])
        w = Window.partitionBy(*group_cols).orderBy("k")
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return d.select(
            *group_cols,
            "k",
            F.lead("k").over(w).alias("k_end"),
            *[F.sum(n).over(run).alias(n) for n in extra],
        )

    def dim_date_history(self) -> DataFrame:
        """The date dimension after upserting every build's new rows."""
        one = F.lit(1)
        seg = self._segments(
            ["date"],
            {
                "_t": F.when(F.col("is_holiday"), one).otherwise(0),
                "_f": F.when(~F.col("is_holiday"), one).otherwise(0),
                "_n": one,
            },
        ).where(F.col("_n") > 0)
        n = len(self.runs)
        last = F.coalesce(F.col("k_end") - 1, F.lit(n))
        agg = seg.groupBy("date").agg(
            F.min("k").alias("first_k"),
            F.max(F.struct(last.alias("last_k"), F.col("_t"), F.col("_f"))).alias("_l"),
        )
        r = self.runs
        return agg.select(
            date_key("date").alias("date_id"),
            F.col("date").alias("store_date"),
            majority_holiday(F.col("_l._t"), F.col("_l._f")).alias("is_holiday"),
            r.ts_of(F.col("first_k")).alias("insert_date"),
            r.ts_of(F.col("_l.last_k")).alias("update_date"),
        )

    def _store_stretches(self, raw_stores: DataFrame) -> DataFrame:
        """Builds ``o0`` up to before ``o1`` whose source had a store and department with this type and size."""
        n = len(self.runs)
        pairs = self._segments(["store", "dept"], {"_n": F.lit(1)}).where(F.col("_n") > 0)
        pairs = pairs.select("store", "dept", F.col("k").alias("p0"), F.coalesce("k_end", F.lit(n + 1)).alias("p1"))
        st = latest_load_state(_bucketed(_seen(raw_stores, self.runs, ["store"]), self.runs), ["store"], ["type", "size"], "b")
        ws = Window.partitionBy("store").orderBy("b")
        stores = st.select(
            "store",
            F.col("b").alias("s0"),
            F.coalesce(F.lead("b").over(ws), F.lit(n + 1)).alias("s1"),
            "agree",
            "type",
            "size",
        ).where("agree")
        return pairs.join(stores, "store").select(
            "store",
            "dept",
            F.greatest("p0", "s0").alias("o0"),
            F.least("p1", "s1").alias("o1"),
            "type",
            "size",
        ).where(F.col("o0") < F.col("o1"))

    def dim_store_overwrites(self, raw_stores: DataFrame) -> DataFrame:
        """Every change of a store dimension row's type or size, with the build that made it."""
        w = Window.partitionBy("store", "dept").orderBy("o0")
        rows = self._store_stretches(raw_stores).select(
            "*",
            F.lag("o0").over(w).alias("_before"),
            F.lag("type").over(w).alias("old_type"),
            F.lag("size").over(w).alias("old_size"),
        )
        same = F.col("type").eqNullSafe(F.col("old_type")) & F.col("size").eqNullSafe(F.col("old_size"))
        changed = rows.where(F.col("_before").isNotNull() & ~same)
        return changed.join(self.runs.table(self.spark), F.col("o0") == F.col("b")).select(
            "run_id",
            "run_ts",
            F.col("store").alias("store_id"),
            F.col("dept").alias("dept_id"),
            F.col("old_type").alias("old_store_type"),
            F.col("type").alias("new_store_type"),
            F.col("old_size").alias("old_store_size"),
            F.col("size").alias("new_store_size"),
        )

    def dim_store_history(self, raw_stores: DataFrame) -> DataFrame:
        """The store dimension after upserting every build's new rows."""
        agg = self._store_stretches(raw_stores).groupBy("store", "dept").agg(
            F.min("o0").alias("first_k"),
            F.max(F.struct((F.col("o1") - 1).alias("last_k"), "type", "size")).alias("_l"),
        )
        r = self.runs
        return agg.select(
            F.col("store").alias("store_id"),
            F.col("dept").alias("dept_id"),
            F.col("_l.type").alias("store_type"),
            F.col("_l.size").alias("store_size"),
            r.ts_of(F.col("first_k")).alias("insert_date"),
            r.ts_of(F.col("_l.last_k")).alias("update_date"),
        )


def fact_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The versioned fact as it stood right after the build with clock ``as_of``."""
    t = lit_ts(as_of)
    closed_later = F.col("update_date") > t
    reopened = (F.col("vrsn_end_date") != lit_date(S.OPEN_DATE)) & closed_later
    return history.where(F.col("insert_date") <= t).select(
        *S.KEY,
        *S.MEASURES,
        "vrsn_start_date",
        F.when(reopened, lit_date(S.OPEN_DATE)).otherwise(F.col("vrsn_end_date")).alias("vrsn_end_date"),
        "insert_date",
        F.when(reopened, F.col("insert_date")).otherwise(F.col("update_date")).alias("update_date"),
    )

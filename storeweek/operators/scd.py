"""Incremental table maintenance: SCD1 upserts, SCD2 steps, check snapshots.

Each function takes the target table's current rows and the new source and
returns the target's next state as a DataFrame; writing it is left to the
caller (``plans.pipeline``).  Keys are compared with ``=`` and measures with
NULL-safe equality, so NULL to a value and a value to NULL are changes and NULL
to NULL is not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek import schemas as S
from storeweek.functions import any_changed, changed_count, lit_date, run_date, run_stamp


class DuplicateSourceKeys(ValueError):
    """The source holds a key more than once, so it cannot be versioned."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail when any key repeats; NULL key parts also fail.

    The check is one aggregation with map-side combine; only the number of
    bad keys reaches the driver.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .count()
    )
    if bad:
        raise DuplicateSourceKeys(f"{what} has repeated or NULL keys on {list(keys)}")


# ---- filters --------------------------------------------------------------
def current_versions(fact: DataFrame) -> DataFrame:
    """Open versions of the versioned fact."""
    return fact.where(F.col("vrsn_end_date") == lit_date(S.OPEN_DATE))


def closed_versions(fact: DataFrame) -> DataFrame:
    """Superseded versions of the versioned fact."""
    return fact.where(F.col("vrsn_end_date") != lit_date(S.OPEN_DATE))


def key_lookup(df: DataFrame, **key) -> DataFrame:
    """Equality filter on a whole or partial key, joined by AND."""
    cond = F.lit(True)
    for c, v in key.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Correct rows in place: ``assignments`` apply where ``predicate`` holds.

    A NULL predicate matches nothing; all other rows and columns are unchanged.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[
            (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


# ---- SCD1 -----------------------------------------------------------------
def scd1_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], keep: Sequence[str] = ("insert_date",)
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    A new key is inserted.  A matched key takes every source column, NULLs
    included, except the ``keep`` columns, which stay as they were.  Keys
    missing from the source stay.  The row is chosen by presence, not by
    coalescing values, so an update to NULL is applied.
    """
    cols = target.columns
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_s", F.lit(True)).alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full")
    has_s = F.col("s._s").isNotNull()
    has_t = F.col("t._t").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(has_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in keep:
            out.append(F.when(has_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(has_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


# ---- SCD2 (versioned fact with date bounds) -------------------------------
def open_version(source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New open versions ``[run date, OPEN)`` stamped with the run clock."""
    stamp = run_stamp(run_ts)
    return source.select(
        *S.KEY,
        *S.MEASURES,
        run_date(run_ts).alias("vrsn_start_date"),
        lit_date(S.OPEN_DATE).alias("vrsn_end_date"),
        stamp.alias("insert_date"),
        stamp.alias("update_date"),
    )


def join_changed_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source keys whose open version differs in any measure, with how many differ."""
    cur = current_versions(target).select(*S.KEY, *S.MEASURES).alias("t")
    s = source.select(*S.KEY, *S.MEASURES).alias("s")
    j = s.join(cur, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in S.KEY], "inner")
    return j.where(any_changed("t", "s", S.MEASURES)).select(
        *[F.col(f"s.{k}").alias(k) for k in S.KEY], changed_count("t", "s", S.MEASURES).alias("changed_columns")
    )


def anti_join_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows with no open version."""
    return source.join(current_versions(target).select(*S.KEY), S.KEY, "left_anti")


def vanished_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """Open versions whose key is absent from the source; they stay open."""
    return current_versions(target).join(source.select(*S.KEY), S.KEY, "left_anti")


def semi_join_rows_to_close(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Open rows whose key changed."""
    return current_versions(target).join(keys.select(*S.KEY), S.KEY, "left_semi")


def scd2_close_changed(target: DataFrame, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Close open versions whose measures changed: end = run date, update_date = run clock.

    Every other row is returned unchanged and no row is added.
    """
    changed = join_changed_keys(source, target).select(*S.KEY, F.lit(True).alias("_chg"))
    j = target.join(changed, S.KEY, "left")
    close = F.coalesce(F.col("_chg"), F.lit(False)) & (F.col("vrsn_end_date") == lit_date(S.OPEN_DATE))
    return j.select(
        *S.KEY,
        *S.MEASURES,
        "vrsn_start_date",
        F.when(close, run_date(run_ts)).otherwise(F.col("vrsn_end_date")).alias("vrsn_end_date"),
        "insert_date",
        F.when(close, run_stamp(run_ts)).otherwise(F.col("update_date")).alias("update_date"),
    )


def _step(target: DataFrame, is_open: Column, closed: Mapping[str, Column], opened: DataFrame) -> DataFrame:
    """Set ``closed`` in open rows whose measures changed, and add ``opened``'s row of every changed or new key.

    One join: the source meets the open rows only, and older ones pass it.  It makes
    two rows of each pair, of which those without ``_row`` are dropped at once.
    """
    t = target.withColumn("_open", is_open).alias("t")
    s = opened.withColumn("_open", F.lit(True)).alias("s")
    j = t.join(s, reduce(and_, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in [*S.KEY, "_open"]]), "full")
    old, new = F.col("t._open").isNotNull(), F.col("s._open").isNotNull()
    j = j.withColumn("_changed", old & new & any_changed("t", "s", S.MEASURES))
    changed, row = F.col("_changed"), F.lit(True).alias("_row")
    kept = [(F.when(changed, closed[c]).otherwise(F.col(f"t.{c}")) if c in closed else F.col(f"t.{c}")).alias(c) for c in target.columns]
    added = [F.col(f"s.{c}").alias(c) for c in target.columns]
    both = F.array(F.when(old, F.struct(*kept, row)), F.when(new & (~old | changed), F.struct(*added, row)))
    return j.select(F.inline(both)).where("_row").drop("_row")


def scd2_apply(target: DataFrame, source: DataFrame, run_ts: dt.datetime, check_source: bool = True) -> DataFrame:
    """One whole SCD2 step: close changed versions, then open a version
    for every source row whose key has no open version left."""
    if check_source:
        assert_unique_keys(source, S.KEY)
    closed = {"vrsn_end_date": run_date(run_ts), "update_date": run_stamp(run_ts)}
    is_open = F.col("vrsn_end_date") == lit_date(S.OPEN_DATE)
    return _step(target, is_open, closed, open_version(source, run_ts))


def scd2_changes(target: DataFrame, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Only the rows that one SCD2 step writes: closed old versions and new open ones."""
    changed = join_changed_keys(source, target).select(*S.KEY)
    closing = semi_join_rows_to_close(target, changed)
    closed = closing.select(
        *S.KEY,
        *S.MEASURES,
        "vrsn_start_date",
        run_date(run_ts).alias("vrsn_end_date"),
        "insert_date",
        run_stamp(run_ts).alias("update_date"),
    )
    opened = open_version(
        source.join(current_versions(target).select(*S.KEY), S.KEY, "left_anti").unionByName(
            source.join(changed, S.KEY, "left_semi")
        ),
        run_ts,
    )
    return closed.unionByName(opened)


# ---- check-strategy snapshot (timestamp bounds, NULL open end) ------------
def scd2_snapshot(target: DataFrame, source: DataFrame, run_ts: dt.datetime, check_source: bool = True) -> DataFrame:
    """One step of the check-strategy snapshot over the ten measures.

    Open rows (``valid_to`` NULL) whose measures changed get ``valid_to`` = run
    clock with ``updated_at`` left as it was; every source row whose key then
    has no open row gets a new row ``valid_from = updated_at = run clock``.
    """
    if check_source:
        assert_unique_keys(source, S.KEY)
    stamp = run_stamp(run_ts)
    opened = source.select(
        *S.KEY,
        *S.MEASURES,
        stamp.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        stamp.alias("updated_at"),
    )
    return _step(target, F.col("valid_to").isNull(), {"valid_to": stamp}, opened)


def snapshot_changes(target: DataFrame, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Only the rows that one snapshot step writes: newly closed rows and new open rows."""
    stamp = run_stamp(run_ts)
    open_rows = target.where(F.col("valid_to").isNull())
    o = open_rows.select(*S.KEY, *S.MEASURES).alias("t")
    s = source.select(*S.KEY, *S.MEASURES).alias("s")
    changed = (
        s.join(o, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in S.KEY], "inner")
        .where(any_changed("t", "s", S.MEASURES))
        .select(*[F.col(f"s.{k}").alias(k) for k in S.KEY])
    )
    closed = open_rows.join(changed, S.KEY, "left_semi").select(
        *S.KEY, *S.MEASURES, "valid_from", stamp.alias("valid_to"), "updated_at"
    )
    fresh = source.join(open_rows.select(*S.KEY), S.KEY, "left_anti").unionByName(
        source.join(changed, S.KEY, "left_semi")
    )
    opened = fresh.select(
        *S.KEY,
        *S.MEASURES,
        stamp.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        stamp.alias("updated_at"),
    )
    return closed.unionByName(opened)

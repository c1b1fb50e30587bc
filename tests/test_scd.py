"""SCD1 upserts, SCD2 steps and check-strategy snapshots on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storeweek import schemas as S
from storeweek.operators import scd

RUN1 = dt.datetime(2024, 1, 1, 12, 0)
RUN2 = dt.datetime(2024, 1, 8, 12, 0)


def _source(spark, rows):
    """Rows (store, dept, date_id, sales, markdown1) widened to the ten measures."""
    full = []
    for store, dept, date_id, sales, md1 in rows:
        m = [None] * len(S.MEASURES)
        m[0] = None if sales is None else Decimal(sales)
        m[S.MEASURES.index("markdown1")] = None if md1 is None else Decimal(md1)
        full.append((store, dept, date_id, *m))
    return spark.createDataFrame(full, S.SALES_ENRICHED)


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault((r.store_id, r.dept_id, r.date_id), []).append(r)
    return out


def test_scd2_apply_closes_changed_and_opens_new(spark):
    first = _source(spark, [(1, 1, 20160108, "10.00", None), (1, 2, 20160108, "5.00", None), (2, 1, 20160108, "1.00", "2.00")])
    v1 = scd.open_version(first, RUN1)
    second = _source(
        spark,
        [
            (1, 1, 20160108, "10.00", None),  # unchanged
            (1, 2, 20160108, "6.00", None),  # changed measure
            (2, 1, 20160108, "1.00", None),  # value to NULL is a change
            (3, 1, 20160108, "4.00", None),  # new key
        ],
    )
    v2 = scd.scd2_apply(v1, second, RUN2).collect()
    keys = _by_key(v2)
    assert len(keys[(1, 1, 20160108)]) == 1
    for k in [(1, 2, 20160108), (2, 1, 20160108)]:
        versions = sorted(keys[k], key=lambda r: r.vrsn_start_date)
        assert len(versions) == 2
        assert versions[0].vrsn_end_date == RUN2.date()
        assert versions[0].update_date == RUN2
        assert versions[1].vrsn_start_date == RUN2.date()
        assert versions[1].vrsn_end_date == S.OPEN_DATE
    assert keys[(3, 1, 20160108)][0].vrsn_start_date == RUN2.date()
    # A key missing from the source keeps its open version.
    third = _source(spark, [(1, 1, 20160108, "10.00", None)])
    v3 = scd.scd2_apply(spark.createDataFrame(v2, S.FACT_SALES), third, RUN2).collect()
    assert len([r for r in v3 if r.vrsn_end_date == S.OPEN_DATE]) == 4


def test_scd2_changes_equals_difference_of_whole_steps(spark):
    first = _source(spark, [(1, 1, 20160108, "10.00", None), (1, 2, 20160108, "5.00", "1.00")])
    v1 = scd.open_version(first, RUN1)
    second = _source(spark, [(1, 1, 20160108, "10.00", None), (1, 2, 20160108, "5.00", None), (2, 2, 20160115, None, None)])
    whole = {tuple(r) for r in scd.scd2_apply(v1, second, RUN2).collect()}
    before = {tuple(r) for r in v1.collect()}
    changes = {tuple(r) for r in scd.scd2_changes(v1, second, RUN2).collect()}
    kept = {r for r in before if r in whole}
    assert changes == whole - kept


def test_scd2_rejects_repeated_source_keys(spark):
    v1 = scd.open_version(_source(spark, [(1, 1, 20160108, "1.00", None)]), RUN1)
    dup = _source(spark, [(1, 1, 20160108, "1.00", None), (1, 1, 20160108, "2.00", None)])
    with pytest.raises(scd.DuplicateSourceKeys):
        scd.scd2_apply(v1, dup, RUN2)


def test_snapshot_null_to_null_is_no_change(spark):
    src = _source(spark, [(1, 1, 20160108, None, None), (1, 2, 20160108, "3.00", None)])
    empty = spark.createDataFrame([], S.SALES_SNAPSHOT)
    s1 = scd.scd2_snapshot(empty, src, RUN1)
    src2 = _source(spark, [(1, 1, 20160108, None, None), (1, 2, 20160108, "3.50", None)])
    s2 = scd.scd2_snapshot(s1, src2, RUN2).collect()
    keys = _by_key(s2)
    assert len(keys[(1, 1, 20160108)]) == 1
    rows = sorted(keys[(1, 2, 20160108)], key=lambda r: r.valid_from)
    assert [r.valid_to for r in rows] == [RUN2, None]
    assert rows[0].updated_at == RUN1
    changes = {tuple(r) for r in scd.snapshot_changes(s1, src2, RUN2).collect()}
    assert changes == {tuple(r) for r in s2} - {tuple(r) for r in s1.collect()}


def test_scd1_merge_updates_to_null_and_keeps_insert_date(spark):
    target = spark.createDataFrame(
        [(1, 1, "A", 100, RUN1, RUN1), (2, 1, "B", 200, RUN1, RUN1)], S.DIM_STORE
    )
    source = spark.createDataFrame([(1, 1, "A", None, RUN2, RUN2), (3, 1, "C", 300, RUN2, RUN2)], S.DIM_STORE)
    got = {(r.store_id, r.dept_id): r for r in scd.scd1_merge(target, source, ["store_id", "dept_id"]).collect()}
    assert got[(1, 1)].store_size is None
    assert got[(1, 1)].insert_date == RUN1 and got[(1, 1)].update_date == RUN2
    assert got[(2, 1)].store_size == 200
    assert got[(3, 1)].insert_date == RUN2


def test_update_where_null_predicate_matches_nothing(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "a long, b long")
    out = scd.update_where(df, F.col("b") > 6, {"b": F.lit(0).cast("long")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (2, 5), (3, 0)]

"""What builds and loads leave behind: corrections, overwrites, restated totals, the record of files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storeweek import schemas as S
from storeweek.operators import latest, quality, scd
from storeweek.plans import marts, queries, reports
from storeweek.plans.timeline import fact_as_of


@pytest.fixture(scope="module")
def inputs(spark, small_folder):
    return queries.Inputs(spark, small_folder)


def test_reconciliation_names_the_build_whose_snapshot_was_left_out(spark, small_folder, inputs):
    assert inputs.shared_timeline.disagreements().isEmpty()
    found = queries.fact_reconciliation_by_run(spark, small_folder).groupBy("run_id", "direction").count().collect()
    run = next(r for r in inputs.timeline.run_change_summary().collect() if r.run_id == queries.SKIPPED_SNAPSHOT_RUN_ID)
    expected = {"fact_minus_v2": run.new_keys + run.changed_keys, "v2_minus_fact": run.changed_keys}
    assert {(r.run_id, r.direction): r["count"] for r in found} == {(run.run_id, k): n for k, n in expected.items() if n}
    assert expected["v2_minus_fact"] > 0


def test_reconciliation_finds_a_difference_in_either_fact(inputs):
    tl = inputs.shared_timeline
    fact, v2 = tl.fact_history(), marts.snapshot_to_fact(tl.snapshot_history())
    assert quality.except_current_state(fact, v2).isEmpty()
    key = scd.current_versions(fact).select(*S.KEY).orderBy(*S.KEY).first()
    here = " and ".join(f"{k} = {key[k]}" for k in S.KEY)
    lacking = quality.except_current_state(fact.where(f"not ({here})"), v2).collect()
    assert [(r.direction, *(r[k] for k in S.KEY)) for r in lacking] == [("v2_minus_fact", *key)]
    lacking = quality.except_current_state(fact, v2.where(f"not ({here})")).collect()
    assert [(r.direction, *(r[k] for k in S.KEY)) for r in lacking] == [("fact_minus_v2", *key)]


def test_restated_totals_follow_the_open_versions_of_each_build(spark, small_folder, inputs):
    rows = queries.sales_restatement_by_run(spark, small_folder).collect()
    found = {(r.run_id, r.store_id): r for r in rows}
    assert len(found) == len(rows)
    history = inputs.history().cache()
    before: dict = {}
    for run_id, ts in zip(inputs.runs.ids, inputs.runs.stamps):
        current = scd.current_versions(fact_as_of(history, ts)).select(*S.KEY, "store_weekly_sales").collect()
        now = {(r.store_id, r.dept_id, r.date_id): r.store_weekly_sales for r in current}
        stores = {k[0] for k in now}
        assert stores == {s for r, s in found if r == run_id}
        for store in stores:
            mine = {k: v for k, v in now.items() if k[0] == store}
            row = found[run_id, store]
            assert row.opening_sales == sum(v or 0 for k, v in before.items() if k[0] == store)
            assert row.new_sales == sum(v or 0 for k, v in mine.items() if k not in before)
            assert row.corrected_sales == sum((v or 0) - (before[k] or 0) for k, v in mine.items() if k in before)
            assert row.closing_sales == sum(v or 0 for v in mine.values())
            assert row.corrected_keys == sum(before[k] != v for k, v in mine.items() if k in before)
        before = now


def test_store_overwrites_equal_stepping_the_dimension(spark, small_folder, inputs):
    dim, expected = {}, set()
    for run_id, ts in zip(inputs.runs.ids, inputs.runs.stamps):
        new = marts.dim_store_build(latest.latest_sales(inputs.raw_sales, ts), latest.latest_stores(inputs.raw_stores, ts), ts)
        for r in new.collect():
            key, value = (r.store_id, r.dept_id), (r.store_type, r.store_size)
            if key in dim and dim[key] != value:
                expected.add((run_id, *key, *dim[key], *value))
            dim[key] = value
    rows = queries.dim_store_history(spark, small_folder).collect()
    found = {(r.run_id, r.store_id, r.dept_id, r.old_store_type, r.old_store_size, r.new_store_type, r.new_store_size) for r in rows}
    assert found == expected and len(rows) == len(expected) > 0


def test_sales_by_store_type_counts_a_size_once_per_store(spark):
    current = spark.createDataFrame(
        [(1, 1, 20160205, D("10.00")), (1, 2, 20160205, D("5.50")), (2, 1, 20160205, None), (2, 1, 20160212, D("1.00")), (9, 1, 20160205, D("99.00"))],
        "store_id bigint, dept_id bigint, date_id int, store_weekly_sales decimal(12,2)",
    )
    stores = spark.createDataFrame(
        [(1, 1, "A", 100), (1, 2, "A", 100), (2, 1, "A", 30)], "store_id bigint, dept_id bigint, store_type string, store_size bigint"
    )
    dates = spark.createDataFrame([(20160205, True), (20160212, False)], "date_id int, is_holiday boolean")
    found = {tuple(r) for r in reports.sales_by_store_type(current, stores, dates).collect()}
    assert found == {("A", True, 2, 130, D("15.50")), ("A", False, 1, 30, D("1.00"))}


def test_every_landed_file_is_recorded_once(spark, small_folder, inputs):
    rows = queries.landing_load_record(spark, small_folder).collect()
    found = {(r.feed, r.path): r for r in rows}
    landed = {(r.path.split("/")[0], r.path) for r in inputs.table("landing_files").where("length > 0").collect()}
    assert len(found) == len(rows) and landed <= set(found)
    bad = queries.ingest_quarantine(spark, small_folder).groupBy("path").count().collect()
    assert {r.path: r["count"] for r in bad} == {r.path: r.rows_rejected for r in rows if r.rows_rejected}
    assert any(r.rows_loaded == r.rows_rejected == 0 for r in rows)  # a file with a header only


def test_a_second_load_adds_nothing(spark, small_folder):
    rows = queries.ingest_rerun_idempotence(spark, small_folder).collect()
    assert {r.feed for r in rows} == set(S.FEEDS)
    for r in rows:
        assert (r.second_load_rows, r.second_load_bad_lines, r.pending_after) == (0, 0, 0)
    for feed in ("sales", "stores"):
        expected = getattr(queries, f"ingest_{feed}_files")(spark, small_folder).count()
        assert next(r for r in rows if r.feed == feed).first_load_rows == expected > 0

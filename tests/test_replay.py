"""The one-pass replay equals stepping the incremental operators build by build.

The replay derives every build's source from bucketed latest-load states and
window functions; here each succeeded build is instead run as one whole SCD2
step (and one snapshot step) over the source as of its clock.
"""

from __future__ import annotations

import os

import pytest

from storeweek import schemas as S
from storeweek.operators import latest, scd
from storeweek.plans import marts
from storeweek.plans.queries import Inputs


@pytest.fixture(scope="module")
def stepped(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    fact = spark.createDataFrame([], S.FACT_SALES)
    snap = spark.createDataFrame([], S.SALES_SNAPSHOT)
    for ts in i.runs.stamps:
        source = marts.sales_enriched(latest.latest_sales(i.raw_sales, ts), latest.latest_features(i.raw_features, ts))
        fact = scd.scd2_apply(fact, source, ts).checkpoint()
        snap = scd.scd2_snapshot(snap, source, ts).checkpoint()
    return i, fact, snap


def _set(df):
    # Nulls sort by their text so rows with null measures still order.
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_replayed_fact_equals_stepped_builds(stepped):
    i, fact, _ = stepped
    replay = i.timeline.fact_history().select(*S.FACT_COLUMNS)
    assert _set(replay) == _set(fact.select(*S.FACT_COLUMNS))


def test_replayed_snapshot_equals_stepped_builds(stepped):
    i, _, snap = stepped
    replay = i.timeline.snapshot_history().select(*S.SNAPSHOT_COLUMNS)
    assert _set(replay) == _set(snap.select(*S.SNAPSHOT_COLUMNS))


def test_snapshot_and_fact_agree_on_open_rows(stepped):
    _, fact, snap = stepped
    open_fact = scd.current_versions(fact).select(*S.KEY, *S.MEASURES)
    open_snap = snap.where("valid_to is null").select(*S.KEY, *S.MEASURES)
    assert open_fact.exceptAll(open_snap).count() == 0
    assert open_snap.exceptAll(open_fact).count() == 0

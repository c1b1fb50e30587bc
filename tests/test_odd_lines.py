"""Landing lines and time stamps at their limits."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from storeweek.functions import lit_ts, run_bucket
from storeweek.sources.landing import parse_lines

NOW = dt.datetime(2024, 5, 3, 6, 30, 0, 125)


def test_very_long_and_very_wide_lines_are_parsed_or_set_aside(spark):
    lines = [
        ("stores/a.csv", 2, '7,"' + "A" * 100_000 + '",1500'),
        ("stores/a.csv", 3, "8,B" + "," * 30_000),
        ("stores/a.csv", 4, '9,"B, with ""quotes""",12'),
        ("stores/a.csv", 5, '10,"C'),
    ]
    got = {r.line_no: r for r in parse_lines(spark.createDataFrame(lines, "path string, line_no long, line string"), "stores", NOW).collect()}
    assert got[2].reason is None and len(got[2].type) == 100_000 and got[2].size == 1500
    assert "found 30002" in got[3].reason
    assert got[4].reason is None and got[4].type == 'B, with "quotes"'
    assert got[5].reason is not None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_stamps_do_not_depend_on_the_machines_zone(spark, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        got = spark.range(1).select(lit_ts(NOW).cast("string").alias("t")).first().t
    finally:
        monkeypatch.undo()
        os.environ.setdefault("TZ", "UTC")
        time.tzset()
    assert got == "2024-05-03 06:30:00.000125"


def test_loads_find_their_build_among_thousands(spark):
    start = dt.datetime(2000, 1, 1)
    stamps = [start + dt.timedelta(days=7 * i) for i in range(3000)]
    rows = spark.range(0, 21_100, 37).select((lit_ts(start) + F.make_dt_interval(F.col("id"))).alias("at"), "id")
    for r in rows.select("id", run_bucket("at", stamps).alias("b")).collect():
        expected = -(-r.id // 7) + 1
        assert r.b == (expected if expected <= 3000 else None)

"""Quality checks and the typed parsing of landing lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeweek.operators import quality
from storeweek.sources import landing

LOADED = dt.datetime(2024, 2, 1, 6, 0)


def test_check_not_null_counts_per_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a long, b string")
    got = {r.column_name: (r.failures, r.passed) for r in quality.check_not_null(df, "t", ["a", "b"]).collect()}
    assert got == {"a": (1, False), "b": (2, False)}


def test_check_unique_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "a long")
    got = [tuple(r) for r in quality.check_unique(df, "t", "a").collect()]
    assert got == [("t", "a", "1", 2)]


def test_check_unique_combination_groups_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a long, b long")
    got = [tuple(r) for r in quality.check_unique_combination(df, ["a", "b"]).collect()]
    assert got == [(1, None, 2)]


def test_anti_join_orphans(spark):
    child = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k long, v string")
    parent = spark.createDataFrame([(1,)], "k long")
    got = sorted(r.v for r in quality.anti_join_orphans(child, parent, "k").collect())
    assert "y" in got and "x" not in got


def test_parse_lines_sorts_good_and_bad(spark):
    # Made-up landing lines for the test, with deliberately broken ones.
    lines = spark.createDataFrame(
        [
            ("sales/f.csv", 2, "1,1,2016-01-08,10.5,FALSE"),
            ("sales/f.csv", 3, '2,3,2016-01-08,"-4.25",TRUE'),
            ("sales/f.csv", 4, "3,1,2016-01-08,NA,FALSE"),
            ("sales/f.csv", 5, "4,1,2016-13-45,1.00,FALSE"),
            ("sales/f.csv", 6, "5,1,2016-01-08,abc,FALSE"),
            ("sales/f.csv", 7, "6,1,2016-01-08,1.00"),
            ("sales/f.csv", 8, "7,1,2016-01-08,,maybe"),
        ],
        "path string, line_no long, line string",
    )
    rows = {r.line_no: r for r in landing.parse_lines(lines, "sales", LOADED).collect()}
    assert rows[2].reason is None and rows[2].weekly_sales == Decimal("10.50") and rows[2].isholiday is False
    assert rows[3].reason is None and rows[3].weekly_sales == Decimal("-4.25") and rows[3].isholiday is True
    assert rows[4].reason is None and rows[4].weekly_sales is None
    assert rows[2]._loaded_at == LOADED and rows[2]._source_file == "sales/f.csv"
    for n in (5, 6, 7, 8):
        assert rows[n].reason, n
    assert "fields" in rows[7].reason

"""Loads, builds and streams that are stopped on the way, on a small warehouse made for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storeweek import schemas as S
from storeweek.operators import latest
from storeweek.plans import reports
from storeweek.plans.pipeline import TABLES, BuildFailed, Warehouse

MONDAY = dt.datetime(2020, 3, 2, 4)
WEEKS = [dt.date(2020, 2, 21), dt.date(2020, 2, 28)]

#: Landed files made up for the tests, with a bad line in two of them.
FILES = {
    "stores/b/stores.csv": ["Store,Type,Size", "1,A,120", "2,B,80"],
    "sales/b/more.csv": ["Store,Dept,Date,Weekly_Sales,IsHoliday", "1,1,2020-03-06,70.5,FALSE", "1,1,2020-02-28,12,FALSE", "1,x,2020-02-28,11,FALSE"],
    "sales/b/header.csv": ["Store,Dept,Date,Weekly_Sales,IsHoliday"],
    "features/b/features.csv": ["header", "1,2020-03-06," + ",".join(["1.5"] * 9) + ",FALSE", "too short"],
}


@pytest.fixture
def inputs(spark, tmp_path):
    """A warehouse's first raw rows, and files that landed since."""
    at = dt.datetime(2020, 3, 1)
    sales = [(s, d, w, D(10 * s + d), False, at, "sales/a.csv") for s in (1, 2) for d in (1, 2) for w in WEEKS]
    rows = {"raw_sales": sales, "raw_stores": [(1, "A", 100, at, "stores/a.csv")], "raw_features": []}
    for name, some in rows.items():
        schema = next(S.RAW_SCHEMAS[f] for f, t in S.RAW_TABLE_OF_FEED.items() if t == name)
        spark.createDataFrame(some, schema).coalesce(1).write.parquet(str(tmp_path / name))
    lines = spark.createDataFrame([(p, i, x) for p, some in FILES.items() for i, x in enumerate(some, 1)], S.LANDING_LINES)
    files = spark.createDataFrame([(p, 9, at) for p in FILES], S.LANDING_FILES)
    return {n: [str(tmp_path / n)] for n in rows}, lines, files


def tables(warehouse):
    return {t: warehouse.read(t) for t in TABLES}


class Stop(Exception):
    pass


def test_a_build_rewrites_only_weeks_that_loads_touched(spark, tmp_path, inputs):
    raw, lines, files = inputs
    warehouse = Warehouse(spark, str(tmp_path / "w"), raw)
    warehouse.build(dt.datetime(2020, 3, 1, 12))
    (old,) = warehouse.catalog.state().folders["fact_sales"]
    warehouse.reload(lines, files, MONDAY, MONDAY)
    state = warehouse.catalog.state()
    new = next(f for f in state.folders["fact_sales"] if f != old)
    assert (state.weeks[old], state.weeks[new]) == ([20200221], [20200228, 20200306])
    versions = warehouse.read("fact_sales").where("store_id = 1 and dept_id = 1 and date_id = 20200228").orderBy("insert_date").collect()
    assert [(v.store_weekly_sales, v.vrsn_end_date) for v in versions] == [(D("11.00"), MONDAY.date()), (D("12.00"), dt.date(9999, 12, 31))]
    warehouse.build(MONDAY + dt.timedelta(days=1))
    assert warehouse.catalog.state().folders["fact_sales"][:2] == state.folders["fact_sales"]


def test_a_failing_build_publishes_only_its_log_entry(spark, tmp_path, inputs, monkeypatch):
    raw, _, _ = inputs
    warehouse = Warehouse(spark, str(tmp_path / "w"), raw)
    monkeypatch.setattr("storeweek.operators.quality.failing_tests", lambda report: report[:1])
    with pytest.raises(BuildFailed):
        warehouse.build(MONDAY)
    assert [tuple(r) for r in warehouse.read("build_log").collect()] == [(1, MONDAY, "failed")]
    assert warehouse.read("fact_sales").isEmpty() and warehouse.read("dim_date").isEmpty()


def write_files(root, files):
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes("\r\n".join(lines).encode() + b"\r\n")


def test_files_sent_again_replace_their_rows(spark, tmp_path, inputs):
    raw, _, files = inputs
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), raw)
    held = [(1, 1, WEEKS[0], D(77), False, dt.datetime(2020, 2, 1), "sales/old.csv")]
    with warehouse.catalog.change() as c:
        c.append("raw_sales", spark.createDataFrame(held, S.RAW_SALES))
    again = ["header", f"1,2,{WEEKS[0]},5,FALSE", "1,2,never,5,FALSE"]
    lines = spark.createDataFrame([("sales/a.csv", i, x) for i, x in enumerate(again, 1)], S.LANDING_LINES)
    sent = files.unionByName(spark.createDataFrame([("sales/a.csv", 9, MONDAY)], S.LANDING_FILES))
    before = latest.latest_sales(warehouse.read("raw_sales")).collect()
    assert [r.path for r in warehouse.replace_files(lines, sent, "sales", MONDAY).collect()] == ["sales/a.csv"]
    after = latest.latest_sales(warehouse.read("raw_sales"))
    # The first key falls back to what an older file says; all others but one are gone.
    assert {(r.store_id, r.dept_id, r.weekly_sales) for r in after.collect()} == {(1, 1, D(77)), (1, 2, D(5))}
    effects = latest.changed_sales(spark.createDataFrame(before, after.schema), after).groupBy("effect").count().collect()
    assert {tuple(r) for r in effects} == {("changed", 2), ("removed", 6)}
    assert warehouse.read("quarantine").count() == 1


@pytest.mark.parametrize("quoted", [False, True])
def test_an_export_loads_alike_with_and_without_quotes(spark, tmp_path, quoted):
    """The export is made up for the test, bad lines included."""

    def line(*fields: str) -> str:
        return ",".join(f'"{x}"' if quoted else x for x in fields) + ("\r" if quoted else "")

    export = {
        "stores/s.csv": ["header", '1,"A, ""old""",70', line("2", "NA", "")],
        "sales/s.csv": ["header", line("1", "1", "2020-02-28", "1000.5", "TRUE"), line("2", "1", "2020-02-28", "7", "TRUE"), line("2", "1", "2020-03-06", "NA", "FALSE")]
        + ['1,1,2020-02-28,"1,000.5",TRUE', '1,1,2020-02-28,"9,TRUE', '1,"1"1,2020-02-28,9,TRUE', '"1,1,2020-02-28,9,TRUE"', ""],
        "features/s.csv": ["header", line("2", "2020-02-28", "40", *["NA"] * 8, "TRUE")],
    }
    rows = [(p, i, x) for p, some in export.items() for i, x in enumerate(some, 1)]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load_export(spark.createDataFrame(rows, S.LANDING_LINES), MONDAY)
    assert {r.line_no for r in warehouse.read("quarantine").collect()} == {5, 6, 7, 8, 9}
    warehouse.build(MONDAY)
    found = reports.sales_with_store_profile(*(warehouse.read(t) for t in ("fact_sales", "dim_date", "dim_store")))
    assert {tuple(r) for r in found.collect()} == {(1, True, 'A, "old"', 70, D("1000.5"), 1, 0), (2, True, None, None, D(7), 1, 1), (2, False, None, None, None, 1, 0)}

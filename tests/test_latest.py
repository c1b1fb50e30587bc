"""Latest-load state of append logs, checked against a brute-force reading."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from storeweek import schemas as S
from storeweek.operators import latest

T1 = dt.datetime(2024, 1, 1, 6, 0)
T2 = dt.datetime(2024, 1, 8, 6, 0)
T3 = dt.datetime(2024, 1, 15, 6, 0)
D1 = dt.date(2016, 1, 8)
D2 = dt.date(2016, 1, 15)


def _sales_rows():
    d = Decimal
    return [
        # plain key, loaded once
        (1, 1, D1, d("10.00"), False, T1, "sales/a.csv"),
        # re-sent later with a correction: the later load wins
        (1, 2, D1, d("5.00"), False, T1, "sales/a.csv"),
        (1, 2, D1, d("7.50"), False, T2, "sales/b.csv"),
        # exact repeat inside one file: still one agreeing version
        (2, 1, D1, d("3.00"), True, T1, "sales/a.csv"),
        (2, 1, D1, d("3.00"), True, T1, "sales/a.csv"),
        # two lines of the latest file disagree: conflicting, no current value
        (2, 2, D2, d("1.00"), False, T2, "sales/b.csv"),
        (2, 2, D2, d("2.00"), False, T2, "sales/b.csv"),
        # same load time, two files: the greater file name is the latest
        (3, 1, D2, d("4.00"), False, T2, "sales/b.csv"),
        (3, 1, D2, d("4.50"), False, T2, "sales/c.csv"),
        # NULL amount in the latest load replaces a value
        (3, 2, D2, d("9.00"), False, T1, "sales/a.csv"),
        (3, 2, D2, None, False, T2, "sales/b.csv"),
        # NULL next to a value in one file disagrees
        (4, 1, D1, None, False, T1, "sales/a.csv"),
        (4, 1, D1, d("1.00"), False, T1, "sales/a.csv"),
        # NULL key parts never form a key
        (None, 1, D1, d("1.00"), False, T1, "sales/a.csv"),
        (5, None, D1, d("1.00"), False, T1, "sales/a.csv"),
        (5, 1, None, d("1.00"), False, T1, "sales/a.csv"),
        # loaded only after the cutoff used below
        (6, 1, D1, d("8.00"), False, T3, "sales/d.csv"),
        (1, 1, D1, d("11.00"), False, T3, "sales/d.csv"),
    ]


def _brute_latest(rows, cutoff=None):
    by_key = defaultdict(list)
    for r in rows:
        store, dept, date, amt, hol, ts, f = r
        if store is None or dept is None or date is None:
            continue
        if cutoff is not None and ts > cutoff:
            continue
        by_key[(store, dept, date)].append(r)
    out = set()
    for key, rs in by_key.items():
        top = max((r[5], r[6]) for r in rs)
        last = {(r[3], r[4]) for r in rs if (r[5], r[6]) == top}
        if len(last) == 1:
            amt, hol = next(iter(last))
            out.add((*key, amt, hol))
    return out


def test_latest_sales_matches_brute_force(spark):
    rows = _sales_rows()
    df = spark.createDataFrame(rows, S.RAW_SALES)
    for cutoff in (None, T2, T1):
        got = {tuple(r) for r in latest.latest_sales(df, cutoff).collect()}
        assert got == _brute_latest(rows, cutoff), cutoff


def test_latest_sales_picks_correction_and_drops_conflicts(spark):
    df = spark.createDataFrame(_sales_rows(), S.RAW_SALES)
    got = {(r.store_id, r.dept_id, r.sales_date): r.weekly_sales for r in latest.latest_sales(df, T2).collect()}
    assert got[(1, 2, D1)] == Decimal("7.50")
    assert got[(3, 1, D2)] == Decimal("4.50")
    assert got[(3, 2, D2)] is None
    assert (2, 2, D2) not in got
    assert (4, 1, D1) not in got
    assert got[(2, 1, D1)] == Decimal("3.00")


def test_conflicting_source_keys_counts_versions(spark):
    df = spark.createDataFrame(_sales_rows(), S.RAW_SALES)
    got = {(r.store_id, r.dept_id, r.sales_date): (r.lines, r.distinct_versions) for r in latest.conflicting_source_keys(df).collect()}
    assert got == {(2, 2, D2): (2, 2), (4, 1, D1): (2, 2)}


def test_latest_stores_keeps_type_text_and_null_size(spark):
    rows = [
        (1, " a ", 100, T1, "stores/s1.csv"),
        (1, "A", None, T2, "stores/s2.csv"),
        (2, "B", 200, T1, "stores/s1.csv"),
        (2, "B", 200, T1, "stores/s1.csv"),
        (None, "C", 5, T1, "stores/s1.csv"),
    ]
    df = spark.createDataFrame(rows, S.RAW_STORES)
    got = {tuple(r) for r in latest.latest_stores(df).collect()}
    assert got == {(1, "A", None), (2, "B", 200)}

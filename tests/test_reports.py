"""Reports, checks, forecasts and effects on small made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeweek import schemas as S
from storeweek.operators import quality, scd
from storeweek.operators.likeness import most_alike
from storeweek.operators.regression import effects_within_groups
from storeweek.operators.screening import out_of_range
from storeweek.plans import forecast, marts, reports

OPEN, THEN = S.OPEN_DATE, dt.date(2016, 3, 1)
FACT = "store_id bigint, dept_id bigint, date_id int, store_weekly_sales decimal(12,2), vrsn_start_date date, vrsn_end_date date, insert_date timestamp_ntz"


@pytest.fixture(scope="module")
def fact(spark):
    """Store 1's first week was corrected from 10 to 12, and store 2 has an unknown amount."""
    rows = [
        (1, 1, 20160205, D(10), dt.date(2016, 2, 6), THEN),
        (1, 1, 20160205, D(12), THEN, OPEN),
        (1, 2, 20160205, D("0.5"), THEN, OPEN),
        (1, 1, 20160212, D(3), THEN, OPEN),
        (2, 1, 20160212, None, THEN, OPEN),
        (2, 1, 20160219, D(99), THEN, OPEN),
    ]
    return spark.createDataFrame([(*r, dt.datetime(2016, 3, 1)) for r in rows], FACT)


@pytest.fixture(scope="module")
def dates(spark):
    rows = [(20160212, dt.date(2016, 2, 12), False), (20160205, dt.date(2016, 2, 5), True)]
    return spark.createDataFrame(rows, "date_id int, store_date date, is_holiday boolean")


def test_sales_by_store_and_holiday_in_order(fact, dates):
    got = [tuple(r) for r in reports.sales_by_store_holiday(scd.current_versions(fact), dates).collect()]
    assert got == [(1, False, D(3)), (1, True, D("12.5")), (2, False, None)]
    every = [tuple(r) for r in reports.sales_by_store_holiday(fact, dates).collect()]
    assert every[1] == (1, True, D("22.5"))


def test_versions_are_found_by_state_and_key(fact):
    assert [r.store_weekly_sales for r in scd.closed_versions(fact).collect()] == [D(10)]
    found = scd.key_lookup(scd.current_versions(fact), store_id=1, date_id=20160205).collect()
    assert {(r.dept_id, r.store_weekly_sales) for r in found} == {(1, D(12)), (2, D("0.5"))}
    history = reports.version_history(fact).where("store_id = 1 and dept_id = 1 and date_id = 20160205").orderBy("version_no")
    assert [(r.version_no, r.versions, r.store_weekly_sales) for r in history.collect()] == [(1, 2, D(10)), (2, 2, D(12))]


def test_sales_without_a_known_date_drop_out(spark, dates):
    sales = spark.createDataFrame([(1, dt.date(2016, 2, 5)), (2, dt.date(2016, 2, 6)), (3, None)], "store_id int, sales_date date")
    assert [(r.store_id, r.date_id) for r in marts.join_date_key(sales, dates).collect()] == [(1, 20160205)]


def test_counts_of_rows_and_repeated_keys(spark, fact):
    counted = quality.table_row_counts({"a": fact, "none": fact.limit(0)}).collect()
    assert {tuple(r) for r in counted} == {("a", 6), ("none", 0)}
    assert tuple(quality.duplicate_key_count(fact, "a", ["store_id", "date_id"]).first()) == ("a", "store_id,date_id", 1, 2)
    one, two = (fact.limit(n).agg(F.count("*").alias("n")) for n in (1, 2))
    found = quality.check_row_counts({"same": (one, one), "other": (one, two)}).collect()
    assert {tuple(r)[:3] for r in found} == {("same", 1, 1), ("other", 1, 2)}


def weekly_sales(seed: int) -> dict:
    draw = random.Random(seed)
    first = dt.date(2016, 1, 8)
    keys = [(s, d, first + dt.timedelta(weeks=w)) for s in (1, 2, 3) for d in (1, 2, 3) for w in range(70)]
    return {k: D(draw.randrange(-500, 9000)) / 100 for k in keys if draw.random() < 0.6 and k[2].day != 15}


def test_year_over_year_equals_brute_force(spark):
    sales = weekly_sales(4)
    rows = [(s, d, int(w.strftime("%Y%m%d")), x) for (s, d, w), x in sales.items()]
    current = spark.createDataFrame(rows, "store_id bigint, dept_id bigint, date_id int, store_weekly_sales decimal(12,2)")
    year, weeks, want = dt.timedelta(days=364), {k[2] for k in sales}, {}
    for store in (1, 2, 3):
        for week in (w for w in weeks if w - year in weeks):
            now, ago = ({d: sales[store, d, w] for d in (1, 2, 3) if (store, d, w) in sales} for w in (week, week - year))
            if now or ago:
                both = now.keys() & ago.keys()
                change, base = sum(now[d] - ago[d] for d in both), sum(ago[d] for d in both)
                added, dropped = sum(now[d] for d in now.keys() - both), sum(ago[d] for d in ago.keys() - both)
                want[store, int(week.strftime("%Y%m%d"))] = (sum(now.values()), sum(ago.values()), change, added, dropped, float(change / base) if base else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.year_over_year_sales(current).collect()}
    assert got.keys() == want.keys()
    for k, x in want.items():
        assert got[k][:5] == x[:5] and got[k][5] == (None if x[5] is None else pytest.approx(x[5]))


def test_reporting_gaps_equal_brute_force(spark):
    sales = [k for k in weekly_sales(9) if k[0] != 3 or k[2].month != 6]
    raw = spark.createDataFrame([*sales, *sales[:50], (1, None, sales[0][2]), (None, 1, None)], "store bigint, dept bigint, date date")
    weeks, want = sorted({k[2] for k in sales}), set()
    for store, dept in {k[:2] for k in sales}:
        seen = [i for i, w in enumerate(weeks) if (store, dept, w) in sales]
        for a, b in zip(seen, seen[1:], strict=False):
            if missing := weeks[a + 1 : b]:
                silent = sum(not any((store, d, w) in sales for d in (1, 2, 3)) for w in missing)
                want.add((store, dept, missing[0], missing[-1], len(missing), silent))
    assert any(x[-1] for x in want)
    assert {tuple(r) for r in reports.reporting_gaps(raw).collect()} == want


def test_amounts_far_from_the_median_are_set_aside(spark):
    columns = "store_id bigint, dept_id bigint, is_holiday boolean, weekly_sales decimal(12,2)"
    history = [(1, 1, False, D(x)) for x in (10, 11, 12, 13, 14, 15, 16, 17)] + [(1, 2, False, D(5))] * 8 + [(1, 3, False, D(5))] * 7
    history += [(1, 1, False, None), (1, 1, True, D(900))]
    lines = [(1, 1, False, D("23.5")), (1, 1, False, D("23.51")), (1, 1, True, D(7)), (1, 2, False, D("5.01")), (1, 2, False, D(5)), (1, 3, False, D(99)), (1, 2, None, D(99)), (1, 2, False, None)]
    found = out_of_range(spark.createDataFrame(lines, columns), spark.createDataFrame(history, columns)).collect()
    # The first department's median is 13.5, and half of its amounts are within 2 of it.
    assert {tuple(r)[3:] for r in found} == {(D("23.51"), D("13.5"), 8), (D("5.01"), D(5), 8)}


def test_effects_equal_a_local_solver(spark):
    draw = np.random.default_rng(1)
    x, group = draw.normal(size=(300, 3)) * [1, 50, 0.01], draw.integers(0, 9, 300)
    y = x @ [2, -0.3, 70] + 1000.0 * group + draw.normal(size=300)
    constants = (group[:, None] == np.arange(9)).astype(float)
    want = np.linalg.lstsq(np.hstack([x, constants]), y, rcond=None)[0][:3]
    rows = spark.createDataFrame([(int(g), *map(float, r), float(v)) for g, r, v in zip(group, x, y, strict=True)], "g int, a double, b double, c double, y double")
    effects, n = effects_within_groups(rows, "y", ["a", "b", "c"], ["g"])
    assert n == 300 and np.allclose(effects, want, rtol=1e-8)
    moved = rows.withColumn("y", 2 * F.col("y") + F.when(F.col("g") == 3, 500).otherwise(0))
    assert np.allclose(effects_within_groups(moved, "y", ["a", "b", "c"], ["g"])[0], 2 * want, rtol=1e-8)
    assert effects_within_groups(rows.withColumn("c", F.col("a") - F.col("b")), "y", ["a", "b", "c"], ["g"]) == (None, 300)
    assert effects_within_groups(rows.limit(0), "y", ["a"], ["g"]) == (None, 0)


def test_forecasts_use_earlier_weeks_only(spark, tmp_path):
    start, draw = dt.date(2016, 1, 8), random.Random(2)
    weeks = [start + dt.timedelta(weeks=w) for w in range(130)]
    rows = [(s, d, w, D(round(100 * s * d * (1 + w.month / 12) * draw.uniform(0.8, 1.2))) / 100) for s in (1, 2) for d in (1, 2, 3) for w in weeks]
    rows += [(1, 9, weeks[-1], D(5)), (7, 1, weeks[-1], None)]
    sales = spark.createDataFrame(rows, "store_id bigint, dept_id bigint, sales_date date, weekly_sales decimal(12,2)")
    found = forecast.forecast_proven(sales, str(tmp_path / "a"))
    assert found.count() == 2 * 3 * 8 + 2 and found.where("forecast_sales is null or isnan(forecast_sales)").isEmpty()
    assert forecast.relative_error(found, sales) <= forecast.ALLOWED
    coming = spark.read.parquet(str(tmp_path / "a/next_weeks"))
    assert coming.select("sales_date").distinct().count() == 8 and coming.agg(F.min("sales_date")).first()[0] > weeks[-1]
    later = F.when(F.col("sales_date") >= weeks[-8], F.lit(1)).otherwise(F.col("weekly_sales"))
    changed = forecast.forecast_proven(sales.withColumn("weekly_sales", later.cast("decimal(12,2)")), str(tmp_path / "b"))

    def by_key(df):
        return {(r.store_id, r.dept_id, r.sales_date): r.forecast_sales for r in df.collect()}

    assert by_key(found) == pytest.approx(by_key(changed))


@pytest.mark.parametrize("block", [4, 1000])
def test_most_alike_stores_equal_brute_force(spark, block):
    draw, start = np.random.default_rng(3), dt.date(2016, 1, 8)
    season, sales = draw.normal(size=(3, 90)), {}
    for store in range(14):
        amounts = np.round(1000 * (store + 1) * (5 + season[store % 3] + draw.normal(size=90)), 2)
        sales[store] = {w: float(amounts[w]) for w in range(90) if draw.random() < 0.9}
    sales[14] = {w: 3 * x for w, x in sales[2].items()}
    sales[15] = dict.fromkeys(range(90), 0.1)  # constant
    sales[16] = {w: 1e9 if w < 20 else 0.1 + 0.01 * (w == 50) for w in range(90)}  # almost constant where store 17 has sales
    sales[17] = {w: float(w % 7) for w in range(20, 90)}
    sales[18] = {w: float(w % 5) for w in range(51)}  # too few weeks
    want = {}
    for a, of_a in sales.items():
        for b, of_b in sales.items():
            weeks = sorted(of_a.keys() & of_b.keys())
            x, y = [of_a[w] for w in weeks], [of_b[w] for w in weeks]
            if a != b and len(weeks) >= 52 and len(set(x)) > 1 and len(set(y)) > 1:
                want.setdefault(a, []).append((-np.corrcoef(x, y)[0, 1], b, len(weeks)))
    rows = [(s, start + dt.timedelta(weeks=w), x) for s, of in sales.items() for w, x in of.items()] + [(1, dt.date(2030, 1, 4), None)]
    series = spark.createDataFrame(rows, "store bigint, week date, sales double")
    got = {}
    for r in most_alike(series, "store", "week", "sales", 5, block).orderBy("store", "rank").collect():
        assert r.rank == len(got.setdefault(r.store, [])) + 1
        got[r.store].append(r)
    assert got.keys() == want.keys() and 17 in got and 15 not in got
    for store, found in got.items():
        best, exact = sorted(want[store])[:5], {b: (-x, n) for x, b, n in want[store]}
        assert [r.likeness for r in found] == pytest.approx([-x for x, _, _ in best], abs=1e-6)
        assert all((pytest.approx(r.likeness, abs=1e-6), r.common) == exact[r.other] for r in found)
    assert most_alike(series.limit(0), "store", "week", "sales", 5).count() == 0

"""Sales are the largest table: once dealt out, their rows stay where they are in every later step."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from storeweek.operators import scd
from storeweek.plans import queries
from storeweek.plans.pipeline import Warehouse


@pytest.mark.parametrize(
    "name",
    ["latest_sales", "resent_sales_keys", "current_versions", "year_over_year_sales", "scd2_changed_keys", "scd2_new_keys", "scd2_vanished_keys", "scd2_close_changed"],
)
def test_single_sales_are_not_shuffled_again(spark, small_folder, name):
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")  # as for tables of real size
    try:
        plan = getattr(queries, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(joins, before)
    moved = re.findall(r"Exchange hashpartitioning\((.*?)\), ENSURE_REQUIREMENTS", plan)
    assert not [keys for keys in moved if "dept" in keys]  # others hold sums per store or week
    assert "REPARTITION_BY_COL" in plan


@pytest.mark.parametrize(
    "name", ["scd2_apply_run", "scd2_new_keys", "scd2_vanished_keys", "table_row_counts", "check_row_counts", "except_current_state"]
)
def test_history_and_source_share_the_shuffle_of_raw_rows(spark, small_folder, name):
    found = getattr(queries, name)(spark, small_folder)
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = set(re.findall(r"REPARTITION_BY_COL, \[plan_id=(\d+)\]", final))
    assert len(dealt) == 2  # raw sales and store-week conditions


def test_first_versions_are_not_shuffled_to_meet_an_empty_fact(spark, small_folder, tmp_path):
    source = queries.fact_first_build(spark, small_folder)
    source.write.parquet(f"{tmp_path}/source")
    fact = Warehouse(spark, f"{tmp_path}/warehouse").read("fact_sales")
    step = scd.scd2_apply(fact, spark.read.parquet(f"{tmp_path}/source"), dt.datetime(2027, 1, 1))
    assert step.count() == source.count()
    assert "Exchange" not in step._jdf.queryExecution().executedPlan().toString()

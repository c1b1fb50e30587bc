"""Data-quality checks, counts and reconciliation.

A check returns a DataFrame of violations (empty passes) or one summary row
per test.  Counting checks are single aggregations with map-side combine, so
they cost one pass over the table and ship only counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeweek import schemas as S


def _rows(spark: SparkSession, schema: T.StructType, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def check_not_null(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: the number of NULL rows and whether there are none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("failures").cast("bigint"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_unique(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """Repeated non-NULL values of one column, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated combinations of ``cols``; NULL parts group together."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(*cols, F.col("occurrences").cast("bigint"))
    )


def anti_join_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with no parent row; NULL keys never match, duplicates kept."""
    return child.join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, report_cols: Sequence[str]) -> DataFrame:
    """Child rows whose ``key`` is NULL or missing from the parent."""
    return anti_join_orphans(child, parent, key).select(*report_cols)


def duplicate_key_count(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, and the surplus rows they carry."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("duplicated_keys"), F.sum(F.col("_n") - 1).alias("surplus_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key"),
            F.col("duplicated_keys").cast("bigint"),
            F.coalesce(F.col("surplus_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        )
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Global row count of each table, combined into one result."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total rows beside the non-NULL count of each column."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr("_total", f"stack({len(cols)}, {stack}) as (column_name, non_null_rows)").select(
        "column_name", F.col("_total").cast("bigint").alias("total_rows"), F.col("non_null_rows").cast("bigint")
    )


CHECK_ROW_COUNTS = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("actual", T.LongType()),
    ]
)


def check_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare expected and actual counts; each side is a one-row ``n`` DataFrame."""
    parts = []
    for name, (exp, act) in pairs.items():
        parts.append(
            exp.select(F.col("n").alias("expected"))
            .crossJoin(act.select(F.col("n").alias("actual")))
            .select(F.lit(name).alias("check_name"), "expected", "actual")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("expected").cast("bigint"),
        F.col("actual").cast("bigint"),
        (F.col("expected") == F.col("actual")).alias("passed"),
    )


def except_current_state(fact: DataFrame, fact_v2: DataFrame) -> DataFrame:
    """Open rows of either fact that the other lacks, over key and measures.

    Distinct rows, NULLs equal, both directions; passing means no rows.  Both
    facts are grouped together, so rows that lie by a part of the key stay there.
    """
    cols = S.KEY + S.MEASURES
    a = fact.where(F.col("vrsn_end_date") == F.lit(S.OPEN_DATE)).select(*cols)
    b = fact_v2.where(F.col("vrsn_end_date") == F.lit(S.OPEN_TS).cast("timestamp_ntz")).select(*cols)
    both = a.withColumn("_v2", F.lit(False)).unionByName(b.withColumn("_v2", F.lit(True)))
    held = both.groupBy(*cols).agg(F.min("_v2").alias("_first"), F.max("_v2").alias("_last"))
    direction = F.when(F.col("_last"), "v2_minus_fact").otherwise("fact_minus_v2")
    return held.where(F.col("_first") == F.col("_last")).select(direction.alias("direction"), *cols)


QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def not_null_tests(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    return [(t, c) for t, cols in NOT_NULL.items() for c in cols if t in tables]


# Declared tests of the warehouse: required columns, unique columns, the
# unique store/department pair and the fact's date reference.
NOT_NULL = {
    "stg_stores": ["store_id"],
    "stg_sales": ["store_id", "dept_id", "sales_date", "weekly_sales"],
    "stg_features": ["store_id", "sales_date"],
    "dim_date": ["date_id"],
    "dim_store": ["store_id", "dept_id"],
    "fact_sales": ["date_id"],
}
UNIQUE = [("stg_stores", "store_id"), ("dim_date", "date_id")]
UNIQUE_COMBINATION = [("dim_store", ["store_id", "dept_id"])]
RELATIONSHIP = [("fact_sales", "date_id", "dim_date", "date_id")]

# Tests over raw feeds only warn: feed dirt is reported, not fatal.  Tests over
# warehouse tables fail the build.
WARN_ONLY_TABLES = {"stg_stores", "stg_sales", "stg_features"}


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared tests as (table_name, check, columns, failures, passed)."""
    parts = []
    for t, cols in NOT_NULL.items():
        parts.append(
            check_not_null(tables[t], t, cols).select(
                "table_name", F.lit("not_null").alias("check"), F.col("column_name").alias("columns"), "failures"
            )
        )
    for t, c in UNIQUE:
        parts.append(
            check_unique(tables[t], t, c)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(t).alias("table_name"), F.lit("unique").alias("check"), F.lit(c).alias("columns"), "failures")
        )
    for t, cols in UNIQUE_COMBINATION:
        parts.append(
            check_unique_combination(tables[t], cols)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(t).alias("table_name"),
                F.lit("unique_combination").alias("check"),
                F.lit(",".join(cols)).alias("columns"),
                "failures",
            )
        )
    for child, col, parent, pcol in RELATIONSHIP:
        parts.append(
            anti_join_orphans(tables[child].select(col), tables[parent].select(F.col(pcol).alias(col)), col)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(child).alias("table_name"),
                F.lit("relationship").alias("check"),
                F.lit(col).alias("columns"),
                "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "check", "columns", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed")
    )


def failing_tests(report_rows: list) -> list:
    """Report rows that fail a build (warehouse tables only)."""
    return [r for r in report_rows if not r.passed and r.table_name not in WARN_ONLY_TABLES]

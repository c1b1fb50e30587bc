"""The input tables, read with their fixed schemas, and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeweek import schemas as S

INPUT_SCHEMAS = {
    "raw_sales": S.RAW_SALES,
    "raw_features": S.RAW_FEATURES,
    "raw_stores": S.RAW_STORES,
    "landing_lines": S.LANDING_LINES,
    "landing_files": S.LANDING_FILES,
    "build_runs": S.BUILD_RUNS,
}


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the given tables ``{folder}/{name}.parquet`` with its fixed schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(input_path(folder, name))
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name without storing rows."""
    df.createOrReplaceTempView(name)
    return df

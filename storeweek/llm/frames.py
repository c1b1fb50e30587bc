"""Small helpers shared by the operators: input tables, column names, batch slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from storeweek.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    The result no longer depends on executors that may be lost, and steps that
    read it more than once don't compute it again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh(name: str) -> str:
    """A column name that no input column has."""
    return f"__{name}_{uuid.uuid4().hex[:8]}"


def slices(texts: Sequence[str], max_chars: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``max_chars`` characters, one text at least."""
    lo = size = 0
    for i, text in enumerate(texts):
        if i > lo and size + len(text) > max_chars:
            yield lo, i
            lo, size = i, 0
        size += len(text)
    if lo < len(texts):
        yield lo, len(texts)

"""Landing folders: listing, backlog, preview and typed loading of CSV lines.

A landing file is comma-separated with one header line; fields bind by
position, may be double-quoted, and both ``NA`` and the empty field mean NULL.
A carriage return at a line's end isn't part of it.
Lines arrive as rows ``(path, line_no, line)``.  Parsing is all built-in
expressions (``from_csv``, ``try_cast``, regular expressions), so it runs in
whole-stage code generation with no Python per line.

A line is *bad* when its field count is wrong or a value does not parse or
overflows its type; bad lines go to the quarantine output with a reason, good
lines become typed rows with lineage.  Every data line of a pending file ends
up in exactly one of the two.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeweek import schemas as S
from storeweek.functions import lit_ts


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int", "date", "decimal(p,s)", "bool" or "text"


# Positional layout of each feed, in file order.
FEED_FIELDS = {
    "stores": [Field("store", "int"), Field("type", "text"), Field("size", "int")],
    "sales": [
        Field("store", "int"),
        Field("dept", "int"),
        Field("date", "date"),
        Field("weekly_sales", "decimal(12,2)"),
        Field("isholiday", "bool"),
    ],
    "features": [
        Field("store", "int"),
        Field("date", "date"),
        Field("temperature", "decimal(5,2)"),
        Field("fuel_price", "decimal(5,3)"),
        Field("markdown1", "decimal(10,2)"),
        Field("markdown2", "decimal(10,2)"),
        Field("markdown3", "decimal(10,2)"),
        Field("markdown4", "decimal(10,2)"),
        Field("markdown5", "decimal(10,2)"),
        Field("cpi", "decimal(10,4)"),
        Field("unemployment", "decimal(5,3)"),
        Field("isholiday", "bool"),
    ],
}

QUARANTINE = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: A whole field in double quotes, in which a doubled quote stands for one.
_QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def feed_of(path: Column) -> Column:
    """The feed of a landing path is its first folder."""
    return F.substring_index(path, "/", 1)


def unquoted(line: Column) -> Column:
    """The line with each quoted field replaced by a letter; quotes that never close or end within a field stay."""
    return F.when(line.contains('"'), F.regexp_replace(line, _QUOTED, "$1q")).otherwise(line)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields excluded."""
    plain = unquoted(line)
    return F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1


def split_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields of a line as text, quotes honoured; ``NA`` and empty become NULL.

    Much wider lines are cut first, as the CSV parser ends the job on them.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(1, n + 1))
    narrow = F.when(field_count(line) <= 2 * n, line).otherwise(F.substring_index(line, ",", 2 * n))
    return F.from_csv(narrow, schema, {"mode": "PERMISSIVE", "nullValue": "", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1"})


def _null_token(c: Column) -> Column:
    return F.when(c.isNull() | (c == "") | (c == "NA"), F.lit(None).cast("string")).otherwise(c)


def _parse(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for one text field; ok is false only for a present, unparsable value."""
    present = raw.isNotNull()
    if kind == "int":
        val = F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint"))
    elif kind == "date":
        val = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    elif kind.startswith("decimal"):
        val = F.when(raw.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), raw.try_cast(kind))
    elif kind == "bool":
        up = F.upper(raw)
        val = F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False))
    else:
        val = raw
    ok = ~present | val.isNotNull()
    return val, ok


def parse_lines(lines: DataFrame, feed: str, loaded_at: dt.datetime) -> DataFrame:
    """Type the data lines of one feed.

    Output: the feed's raw columns with ``_loaded_at`` and ``_source_file``,
    plus ``path``, ``line_no``, ``line`` and ``reason`` (NULL for a good line).
    The CSV split is evaluated once per line; typing and validation read its
    fields.
    """
    fields = FEED_FIELDS[feed]
    n = len(fields)
    # The split runs inside a one-row generator: filters on the result (good
    # or bad line) are pushed down through projections with their aliases
    # inlined, which would otherwise re-run the CSV parse in every field check.
    text = F.regexp_replace("line", "\r$", "")
    open_quote = text.contains('"') & unquoted(text).rlike('(^|,)"')
    parsed = F.struct(split_fields(text, n).alias("_f"), field_count(text).alias("_nf"), open_quote.alias("_open"))
    split = lines.select("path", "line_no", "line", F.inline(F.array(parsed)))
    texts = split.select(
        "path", "line_no", "line", "_nf", "_open", *[_null_token(F.col(f"_f.c{i}")).alias(f"_r{i}") for i in range(1, n + 1)]
    )
    schema = S.RAW_SCHEMAS[feed]
    typed = texts.select(
        "*",
        *[
            _parse(F.col(f"_r{i}"), fd.kind)[0].cast(schema[fd.name].dataType).alias(fd.name)
            for i, fd in enumerate(fields, start=1)
        ],
    )
    problems = [F.when(F.col("_nf") != n, F.concat(F.lit(f"expected {n} fields, found "), F.col("_nf").cast("string")))]
    problems.append(F.when(F.col("_open"), F.lit("a quote that doesn't end its field")))
    for i, fd in enumerate(fields, start=1):
        problems.append(F.when(F.col(f"_r{i}").isNotNull() & F.col(fd.name).isNull(), F.lit(f"bad {fd.name}")))
    reason = F.concat_ws("; ", *problems)
    return typed.select(
        *[fd.name for fd in fields],
        lit_ts(loaded_at).alias("_loaded_at"),
        F.col("path").alias("_source_file"),
        "path",
        "line_no",
        "line",
        F.when(reason == "", F.lit(None).cast("string")).otherwise(reason).alias("reason"),
    )


def loaded_paths(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (feed, path) of every file already in a raw table."""
    parts = [
        df.select(F.lit(feed).alias("feed"), F.col("_source_file").alias("path")).distinct()
        for feed, df in raw_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_landing_files(landing_files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every non-empty landing file with its feed and whether it is loaded."""
    files = landing_files.where(F.col("length") > 0).withColumn("feed", feed_of(F.col("path")))
    mark = loaded.select("feed", "path", F.lit(True).alias("_hit"))
    return files.join(mark, ["feed", "path"], "left").select(
        "feed", "path", "length", "modified_at", F.coalesce(F.col("_hit"), F.lit(False)).alias("loaded")
    )


def ingest_backlog(spark: SparkSession, landing_files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Pending and loaded non-empty files per feed; all three feeds always appear."""
    listed = list_landing_files(landing_files, loaded)
    counts = listed.groupBy("feed").agg(
        F.count_if(~F.col("loaded")).alias("pending_files"), F.count_if(F.col("loaded")).alias("loaded_files")
    )
    feeds = spark.createDataFrame([(f,) for f in S.FEEDS], "feed string")
    return feeds.join(counts, "feed", "left").select(
        "feed",
        F.coalesce("pending_files", F.lit(0)).cast("bigint").alias("pending_files"),
        F.coalesce("loaded_files", F.lit(0)).cast("bigint").alias("loaded_files"),
    )


def pending_files(landing_files: DataFrame, loaded: DataFrame, feed: str) -> DataFrame:
    """Non-empty files of ``feed`` whose path is not yet in the feed's raw table."""
    files = landing_files.where((F.col("length") > 0) & F.col("path").startswith(f"{feed}/"))
    done = loaded.where(F.col("feed") == feed).select("path")
    return files.join(done, "path", "left_anti").select("path")


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines (not headers) of the given files; copies of a line count once."""
    return (
        lines.join(files, "path", "left_semi")
        .where(F.col("line_no") > 1)
        .dropDuplicates(["path", "line_no"])
    )


def parse_pending(
    landing_lines: DataFrame, landing_files: DataFrame, loaded: DataFrame, feed: str, loaded_at: dt.datetime
) -> DataFrame:
    """Parsed data lines of the pending files of ``feed`` (good and bad)."""
    files = pending_files(landing_files, loaded, feed)
    return parse_lines(data_lines(landing_lines, files), feed, loaded_at)


def good_rows(parsed: DataFrame, feed: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*[f.name for f in S.RAW_SCHEMAS[feed].fields])


def bad_rows(parsed: DataFrame, feed: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "path", "line_no", "line", "reason"
    )


def file_record(files: DataFrame, parsed: DataFrame, feed: str, loaded_at: dt.datetime) -> DataFrame:
    """One row per loaded file with its numbers of good and bad lines; both are 0 if it has only a header."""
    lines = parsed.groupBy("path").agg(
        F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    )
    return files.distinct().join(lines, "path", "left").select(
        F.lit(feed).alias("feed"),
        "path",
        lit_ts(loaded_at).alias("loaded_at"),
        F.coalesce("good", F.lit(0)).alias("rows_loaded"),
        F.coalesce("bad", F.lit(0)).alias("rows_rejected"),
    )


def ingest_feed(
    landing_lines: DataFrame, landing_files: DataFrame, loaded: DataFrame, feed: str, loaded_at: dt.datetime
) -> DataFrame:
    """Typed rows with lineage for every good line of the feed's pending files."""
    return good_rows(parse_pending(landing_lines, landing_files, loaded, feed, loaded_at), feed)


def ingest_quarantine(
    landing_lines: DataFrame, landing_files: DataFrame, loaded: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """Every bad data line of the pending files of all three feeds."""
    out = None
    for feed in S.FEEDS:
        b = bad_rows(parse_pending(landing_lines, landing_files, loaded, feed, loaded_at), feed)
        out = b if out is None else out.unionByName(b)
    return out


def preview_landing(
    landing_lines: DataFrame, landing_files: DataFrame, loaded: DataFrame, feed: str = "sales", n: int = 5
) -> DataFrame:
    """Up to ``n`` data lines of the pending files, split into text fields."""
    files = pending_files(landing_files, loaded, feed)
    width = len(FEED_FIELDS[feed])
    f = split_fields(F.col("line"), width)
    return (
        data_lines(landing_lines, files)
        .limit(n)
        .select(*[_null_token(f.getField(f"c{i}")).alias(f"c{i}") for i in range(1, width + 1)])
    )

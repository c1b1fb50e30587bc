"""Splitting a corpus into shards under a byte limit by extendible hashing.

A document's key hashes to a string of bits.  A directory over the first bits
names a shard for each prefix; a shard that is too large splits on its next
bit, and only that one does.  Shards therefore follow the data: a key that
holds a third of all rows gets as many shards as its bytes need, while the
rest keep short prefixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import fresh, written

#: Bits of a row's hash: 64 of its key, then 64 that tell rows of one key apart.
HASH_BITS = 128
#: Spare bits that one pass looks at beyond the depth that evenly spread bytes need.
SPARE_BITS = 4
#: A directory over so many bits has at most 65,536 entries and travels to the texts; a larger one is joined by shuffles.
BROADCAST_BITS = 16


def _bits(*values: Column) -> Column:
    return F.lpad(F.bin(F.xxhash64(*values)), 64, "0")


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text", shard: str = "shard") -> DataFrame:
    """``docs`` with the column ``shard``: ``s`` and the hash prefix of its shard.

    Every shard holds at most ``max_bytes`` bytes of text, unless it is a single
    document larger than that.  Rows of equal key stay together until they
    outgrow a shard.  A null text has no bytes, a null key is a key like any
    other, and an empty table has no shards.  An input column named like
    ``shard`` is replaced.  ``docs`` must give the same rows in the same order
    whenever it is read, as a stored table does.
    """
    bits, cell, found, prefix = fresh("bits"), fresh("cell"), fresh("found"), fresh("prefix")
    rows = docs.drop(shard).withColumn(bits, F.concat(_bits(F.col(key)), _bits(F.monotonically_increasing_id())))
    sizes = rows.select(F.col(bits).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("bytes"))
    out, depth, open_rows = rows.withColumn(found, F.lit(None).cast("string")), 0, sizes
    while depth < HASH_BITS:
        total = open_rows.agg(F.sum("bytes")).first()[0] or 0
        upto = min(HASH_BITS, depth + SPARE_BITS + math.ceil(math.log2(max(1, total / max_bytes))))
        nodes = written(split_nodes(open_rows, depth, upto, max_bytes), "shard-nodes")
        deepest = nodes.where("leaf").agg(F.max(F.length("prefix"))).first()[0]
        too_large = nodes.where((F.length("prefix") == upto) & ~F.col("fits"))
        if deepest is not None:
            entries = directory(nodes, depth, deepest).select(F.col("entry").alias(cell), F.col("prefix").alias(prefix))
            if deepest <= BROADCAST_BITS:
                entries = F.broadcast(entries)
            out = out.withColumn(cell, F.substring(bits, 1, deepest)).join(entries, cell, "left")
            out = out.withColumn(found, F.coalesce(found, prefix)).drop(cell, prefix)
        if upto == HASH_BITS or too_large.isEmpty():
            break
        open_rows = sizes.withColumn("prefix", F.substring("bits", 1, upto)).join(too_large.select("prefix"), "prefix", "left_semi").drop("prefix")
        depth = upto
    return out.withColumn(shard, F.concat(F.lit("s"), F.coalesce(found, F.lit("")))).drop(bits, found)


def split_nodes(sizes: DataFrame, depth: int, upto: int, max_bytes: int) -> DataFrame:
    """Every hash prefix of ``depth`` to ``upto`` bits with its bytes.

    ``fits`` says that it needs no further split, ``leaf`` that its parent did.
    """
    cells = sizes.groupBy(F.substring("bits", 1, upto).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
    nodes = cells.select(F.explode(F.sequence(F.lit(depth), F.lit(upto))).alias("depth"), "*")
    nodes = nodes.groupBy(F.expr("substring(cell, 1, depth)").alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"))
    nodes = nodes.withColumn("fits", (F.col("bytes") <= max_bytes) | (F.col("docs") == 1) | (F.length("prefix") == HASH_BITS))
    parents = nodes.where(~F.col("fits")).select(F.col("prefix").alias("parent"), F.lit(True).alias("parent_split"))
    above = F.expr("if(length(prefix) = 0, null, substring(prefix, 1, length(prefix) - 1))")
    nodes = nodes.withColumn("parent", above).join(parents, "parent", "left")
    return nodes.select("prefix", "bytes", "docs", "fits", (F.col("fits") & (F.col("parent_split").isNotNull() | (F.length("prefix") == 0))).alias("leaf"))


def directory(nodes: DataFrame, depth: int, deepest: int) -> DataFrame:
    """For each prefix of ``deepest`` bits that occurs, the shard it belongs to."""
    entries = nodes.where(F.length("prefix") == deepest).select(F.col("prefix").alias("entry"))
    above = entries.select("entry", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("n")).select("entry", F.expr("substring(entry, 1, n)").alias("prefix"))
    return above.join(nodes.where("leaf").select("prefix"), "prefix")


def write_shards(docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id", text: str = "text", shard: str = "shard") -> None:
    """Write ``docs`` as one folder and file per shard under ``path``."""
    assign_shards(docs, max_bytes, key, text, shard).repartition(shard).write.partitionBy(shard).parquet(path)

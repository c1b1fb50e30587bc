"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.llm import (
    benchmark_leaks,
    byte_shards,
    decision_list,
    license_marks,
    line_templates,
    ngram_join,
    page_text,
    piece_codec,
    rule_ensemble,
    suffix_tree_lm,
    token_shards,
    word_repeats,
)
from storeweek.llm.frames import read_table
from storeweek.session import new_work_dir

SHARD_BYTES = 32 << 20


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in shards of at most 32 MB of text; where each document went."""
    path = new_work_dir(spark, "document-shards")
    byte_shards.write_shards(read_table(spark, folder, "documents"), path, SHARD_BYTES)
    stored = spark.read.schema("doc_id bigint, text string, shard string").parquet(path)
    return stored.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return rule_ensemble.score_quality(docs, labels, _remainder(5) == 0)


def document_token_shards(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode the corpus into token shards and read every document's ids back."""
    path = new_work_dir(spark, "token-shards")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_shards.write_token_shards(read_table(spark, folder, "documents"), path, tokenizer)
    return token_shards.read_token_shards(spark, path)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a learned list of quality rules keeps."""
    return decision_list.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    return suffix_tree_lm.score_texts(read_table(spark, folder, "documents"), _remainder(7) == 2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, and where."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that recur in others."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, folder, "documents"), "n_dropped")
    return cleaned.select("doc_id", "text", "n_dropped")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text decoded from them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.decode_documents(piece_codec.encode_documents(read_table(spark, folder, "documents"), model), model)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of alike documents that each one belongs to, and its number of links."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


#: Names of licenses whose every mention is counted.
NAMED = ("mit license", "apache license", "general public license")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """How often and where every document names a common license, and the labels of all notices in it."""
    found = license_marks.find_notices(read_table(spark, folder, "documents"))
    named = F.filter("marks", lambda x: x.notice.isin(*NAMED))

    def labels(marks):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(marks, lambda x: x.label))), ",")

    starts = F.transform(named, lambda x: x.start)
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("marks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("marks", lambda x: x.likeness)), F.lit(0.0)).alias("score"),
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most often, and hashes of all runs and of the text without them."""
    found = word_repeats.collapse_repeats(docs.select("doc_id", "text"))
    times = F.transform("runs", lambda x: F.struct((x.length / x.period).alias("times"), (-x.start).alias("start"), (-x.period).alias("period"), x.length.alias("length")))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x.start, x.length, x.period))
    most = found.withColumn("most", F.array_max(times))
    return most.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        "most.length",
        (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

"""From raw documents to token ids, in five stages.

``STAGES`` names the stages and their functions in order.  Each takes the
session, the documents that the stage before it left, and the folder that holds
the tables ``labels`` and ``benchmark``; what it returns is written before the
next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.llm import benchmark_leaks, line_templates, ngram_join, piece_codec, rule_ensemble
from storeweek.llm.frames import read_table, written


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules let pass."""
    return rule_ensemble.drop_poor(docs, read_table(spark, folder, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that others have too."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of alike ones."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.decode_documents(piece_codec.encode_documents(docs, model), model)


STAGES = [
    ("quality", drop_poor_documents),
    ("lines", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` of ``folder`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

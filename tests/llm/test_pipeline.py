"""The whole corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from made_text import prose

from storeweek.llm import piece_codec

FOOTER = "All rights are reserved by the makers of this page and nobody else may print it"


@pytest.fixture(scope="module")
def encoded(spark, docs_of, tokenizers, tmp_path_factory):
    """What is left of 200 documents: every fourth is junk, and some repeat others, lines or a benchmark item."""
    texts = {i: prose(i, 60 + i % 40) for i in range(200)}
    texts |= {i: texts[i].replace(" ", "### ") for i in range(0, 200, 4)}  # deliberately spoiled
    item = prose(1000, 40)
    texts[301] = f"{prose(301, 50)} {item} {prose(302, 50)}"
    texts[303] = texts[1]
    texts[305] = texts[2] + " " + prose(305, 2)
    shown = {i: f"{texts[i]}\n{FOOTER}" if i % 4 == 3 and i < 200 else texts[i] for i in texts}
    labels = [(i, int(i % 4 > 0), 0) for i in range(200)]
    folder = tmp_path_factory.mktemp("corpus")
    docs_of(shown).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, corpus_pipeline.run(spark, str(folder)).collect()


def test_junk_copies_and_leaks_go_and_all_others_stay(encoded):
    _, rows = encoded
    assert sorted(r.doc_id for r in rows) == [i for i in range(200) if i % 4]


def test_all_but_the_first_text_lose_the_common_line_and_nothing_else(encoded, tokenizers):
    texts, rows = encoded
    model = piece_codec.codec(os.path.join(tokenizers, "piece_bpe_32k.model")).model
    for r in rows:
        assert r.text == texts[r.doc_id] + (f"\n{FOOTER}" if r.doc_id == 3 else "")
        assert r.ids == model.encode(r.text)

"""Finding license notices and names in texts.

All runs of a few words of each text are hashed and joined with those of the
known notices.  A shared run votes for a diagonal: its place in the text less
its place in the notice.  A notice with added or missing words votes for
neighbouring diagonals, which are merged; the stretch of text that they span is
then compared with the notice word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeweek.llm.byte_words import byte_class, gram_hashes, text_bytes, words
from storeweek.llm.frames import fresh

#: Letters in lower case, digits, and all bytes of characters beyond ASCII.
WORD = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
#: Words of a run; a shorter notice is one run.
RUN = 5
#: Share of a notice's words that a text must hold in order.
LIKENESS = 0.8
#: Words that may be added or missing between two runs, as a share of the notice.
DRIFT = 0.2
SLICE = 1 << 22
#: Runs of notices up to which they are sent to all executors.
SMALL = 1 << 20

#: Names and opening passages of common licenses, with a label for each.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons": "cc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def notice_words(notice: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", notice.encode().lower())


def _found_words(texts: pa.Array):
    data, bounds = text_bytes(texts)
    capital = (data >= 0x41) & (data <= 0x5A)
    data = data + 32 * capital.astype(np.uint8)
    return data, words(data, bounds, WORD)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE`` bytes, one text at least."""
    bounds, lo = text_bytes(texts)[1], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE, "right")) - 1)
        yield lo, hi
        lo = hi


def _runs(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """All runs of the given numbers of words: ``doc``, ``run`` (a hash) and ``place`` of its first word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _slices(batch.column(1)):
                _, found = _found_words(batch.column(1)[lo:hi])
                first = np.searchsorted(found.text, np.arange(hi - lo + 1))
                for k in sizes:
                    h, at = gram_hashes(found, k)
                    cuts = np.searchsorted(at, first)
                    runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(h.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], runs], ["doc", "runs"])

    lists = docs.mapInArrow(hashed, "doc bigint, runs array<bigint>")
    return lists.select("doc", F.posexplode("runs").alias("place", "run"))


def _notice_runs(notices: list[list[bytes]]) -> list[tuple[int, int, int, int]]:
    """Hash, notice, place in it, and drift allowed, for each run of each notice."""
    rows = []
    for number, text in enumerate(notices):
        _, found = _found_words(pa.array([b" ".join(text).decode()]))
        h, at = gram_hashes(found, min(RUN, len(text)))
        drift = int(DRIFT * len(text)) if len(text) > RUN else 0
        rows += [(x, number, place, drift) for x, place in zip(h.view(np.int64).tolist(), at.tolist(), strict=True)]
    return rows


def in_order(notice: list[bytes], text: list[bytes]) -> int:
    """Words of ``notice`` that ``text`` holds in the same order.

    This is the longest common subsequence, with a row of the usual table in
    the bits of one number.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(notice)) - 1
    for word in text:
        shared = row & places.get(word, 0)
        row = (row + shared | row - shared) & full
    return len(notice) - row.bit_count()


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Where documents name or quote a license.

    One row per document: ``doc_id``, ``n_words`` and ``marks``, a list of
    ``notice``, ``label``, ``start`` and ``end`` (numbers of words from 0, the
    end excluded) and ``likeness`` (share of the notice's words found in order),
    by start.  Notices of up to five words are found wherever their words stand
    in a row, longer ones where four fifths of their words do so in order and
    at least one run of five words is unchanged.  Case and punctuation don't count.  Null and
    empty texts have no words, documents without id are read like others,
    repeated rows each get their result, and texts are read whole.
    """
    known = [(name, label, notice_words(name)) for name, label in notices.items()]
    known = [x for x in known if x[2]]
    rows = _notice_runs([x[2] for x in known])
    spark = docs.sparkSession
    wanted = spark.createDataFrame(rows, "run bigint, notice int, offset int, drift int")
    if len(rows) <= SMALL:
        wanted = F.broadcast(wanted)
    docs = docs.select("doc_id", "text")
    key = F.xxhash64("doc_id", "text")
    runs = _runs(docs.select(key.alias("doc"), "text"), sorted({min(RUN, len(x[2])) for x in known}))
    places = runs.join(wanted, "run").withColumn("diagonal", F.col("place") - F.col("offset"))
    votes = places.groupBy("doc", "notice", "diagonal", "drift").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    by_place = Window.partitionBy("doc", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.col("drift")
    merged = votes.withColumn("stretch", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_place))
    stretches = merged.groupBy("doc", "notice", "stretch").agg(*(f("diagonal").alias(n) for f, n in ((F.min, "low"), (F.max, "high"))))
    stretches = stretches.groupBy("doc").agg(F.collect_list(F.struct("notice", "low", "high")).alias("stretches"))
    mine = fresh("doc")
    found = docs.withColumn(mine, key).join(stretches, F.col(mine) == F.col("doc"), "left").select("doc_id", "text", "stretches")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _slices(batch.column(1)):
                data, found = _found_words(batch.column(1)[lo:hi])
                first = np.searchsorted(found.text, np.arange(hi - lo + 1))
                raw, marks = data.tobytes(), []
                for i, some in enumerate(batch.column(2)[lo:hi].to_pylist()):
                    begin, end = (found[j][first[i] : first[i + 1]] for j in (0, 1))
                    marks.append(sorted(_marks(raw, begin, end, some or [], known), key=lambda x: (x["start"], x["end"], x["notice"])))
                columns = [batch.column(0)[lo:hi], pa.array(np.diff(first), pa.int64()), pa.array(marks, _MARKS)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(verify, f"doc_id {kind}, n_words bigint, marks array<struct<notice: string, label: string, start: bigint, end: bigint, likeness: double>>")


_MARKS = pa.list_(pa.struct([("notice", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("likeness", pa.float64())]))


def _marks(raw: bytes, begin: np.ndarray, end: np.ndarray, stretches: list[dict], known: list) -> Iterator[dict]:
    """The stretches of one text that hold up when compared word by word."""
    for x in stretches:
        name, label, notice = known[x["notice"]]
        lo, hi = max(0, x["low"]), min(len(begin), x["high"] + len(notice))
        text = [raw[a:b] for a, b in zip(begin[lo:hi].tolist(), end[lo:hi].tolist(), strict=True)]
        shared = in_order(notice, text)
        if shared >= (LIKENESS if len(notice) > RUN else 1) * len(notice):
            yield {"notice": name, "label": label, "start": lo, "end": hi, "likeness": shared / len(notice)}

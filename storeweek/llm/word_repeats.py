"""Collapsing stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal.  Runs are found with a dictionary of basic factors: each stretch of 1,
2, 4, 8... words gets a name that equal stretches share, made from the names of
its halves.  Where a stretch's next occurrence begins within its own length,
the distance is a period; neighbouring stretches with the same distance are one
run, which they span from its first to its last word.  A stretch that occurs
once is left out from then on, as no longer one that holds it can recur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeweek.llm.byte_words import byte_class, mixed, text_bytes, words
from storeweek.llm.frames import fresh

#: Bytes outside words: the space and tab to carriage return.
SPACE = b" \t\n\x0b\x0c\r"
NOT_SPACE = ~byte_class(SPACE)
#: A run repeats its period this often, and has this many words, at least.
TIMES = 4
LEAST = 6
SLICE = 1 << 22

RUNS = T.ArrayType(T.StructType([T.StructField(x, T.LongType(), False) for x in ("start", "length", "period")]), False)


def find_runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, by start and period.

    ``names`` tells equal words by equal numbers, ``text`` the text that each
    word belongs to; runs don't cross texts.
    """
    found = [np.zeros((3, 0), np.int64)]
    name = mixed(names + mixed(text.astype(np.uint64)))
    longest = int(np.bincount(text).max(initial=0)) if len(text) else 0
    at, size = np.arange(len(name)), 1
    while len(at) and size <= max(1, longest // 2):
        order = at[np.argsort(name[at], kind="stable")]
        again = name[order[1:]] == name[order[:-1]]
        gap = np.zeros(len(name), np.int64)
        gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
        # Each period has one size of stretch: the smallest power of two that holds it.
        start = np.flatnonzero((gap > size // 2) & (gap <= size))
        if len(start):
            new = np.concatenate([[True], (np.diff(start) != 1) | (np.diff(gap[start]) != 0)])
            first, last = start[new], start[np.concatenate([new[1:], [True]])]
            period = gap[first]
            length = last - first + size + period
            keep = length >= np.maximum(LEAST, TIMES * period)
            found.append(np.stack([first, length, period])[:, keep])
        recurs = np.zeros(len(name), bool)
        recurs[order[1:][again]] = recurs[order[:-1][again]] = True
        at = np.flatnonzero(recurs[: max(0, len(name) - size)] & recurs[size:])
        longer = np.zeros(len(name), np.uint64)
        longer[at] = mixed(name[at] * np.uint64(0x9E3779B97F4A7C15) + name[at + size])
        name, size = longer, 2 * size
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _collapsed(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """For slices of ``texts``: the runs of each one, and its words without repetitions."""
    lo, sizes = 0, np.cumsum(text_sizes(texts))
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(sizes, (sizes[lo - 1] if lo else 0) + SLICE, "right")))
        data, bounds = text_bytes(texts[lo:hi])
        found = words(data, bounds, NOT_SPACE)
        start, length, period = find_runs(found.hash, found.text)
        steps = np.zeros(len(found.text) + 1, np.int64)
        np.add.at(steps, start + period, 1)
        np.add.at(steps, start + length, -1)
        kept = np.cumsum(steps[:-1]) == 0
        first = np.searchsorted(found.text, np.arange(hi - lo + 1))
        raw = data.tobytes()
        rows = []
        for i in range(hi - lo):
            split = raw[bounds[i] : bounds[i + 1]].split()
            if not (stay := kept[first[i] : first[i + 1]]).all():
                split = [split[j] for j in np.flatnonzero(stay)]
            rows.append(b" ".join(split))
        owner = found.text[start] if len(start) else start
        cuts = pa.array(np.searchsorted(owner, np.arange(hi - lo + 1)), pa.int32())
        parts = [pa.array(x, pa.int64()) for x in (start - first[owner], length, period)]
        fields = [pa.field(x, pa.int64(), False) for x in ("start", "length", "period")]
        yield pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(parts, fields=fields)), pa.array(rows, pa.binary()).cast(pa.string())
        lo = hi


def text_sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(texts)[1])


def collapse_repeats(docs: DataFrame, runs: str = "runs") -> DataFrame:
    """``docs`` with each text's repetitions collapsed, and a column ``runs`` that tells where they were.

    ``runs`` lists start (number of a word, from 0), length and period in
    words, by start and period.  Of each run the first period stays; the words
    kept are joined by one space.  Null texts count as empty and have no runs,
    as have texts without words; equal rows get equal results, and texts of any
    length are read whole.  An input column named like ``runs`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() not in (runs.lower(), "text")]
    text, spans = fresh("text"), fresh("runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            for found, texts in _collapsed(batch.column(0)):
                rest = batch.slice(lo, len(texts))
                yield pa.RecordBatch.from_arrays([texts, found, *rest.columns[1:]], [text, spans, *names])
                lo += len(texts)

    kept = docs.select("text", *(F.col(f"`{c}`") for c in names))
    schema = T.StructType([T.StructField(text, T.StringType()), T.StructField(spans, RUNS), *kept.schema.fields[1:]])
    order = [F.col(text).alias("text") if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() != runs.lower()]
    return kept.mapInArrow(collapse, schema).select(*order, F.col(spans).alias(runs))

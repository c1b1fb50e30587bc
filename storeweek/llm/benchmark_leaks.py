"""Finding benchmark passages in a corpus, edited copies included.

Benchmark items are cut into overlapping windows.  By the q-gram lemma, a
stretch of text within ``e`` edits of a window shares at least
``length - q + 1 - e * q`` of its q-grams, all near one diagonal.  A first pass
over each text keeps only stretches dense enough in benchmark q-grams; those
are matched by overlapping diagonal bands, and what passes the bound is
verified by alignment within the band.  Letters and digits count, in lower
case; spacing and punctuation don't.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import fresh, slices

Q = 8
#: Window lengths in use: an item has windows of the longest that it can fill.
LENGTHS = (64, 48, 32, 24)
#: One edit is allowed for so many characters of a window.
EDIT_EVERY = 12
#: Characters of benchmark text that one pass over the corpus looks for.
BLOCK_CHARS = 2_000_000
SLICE = 1 << 20
_GAP = 0


@functools.cache
def _counted() -> np.ndarray:
    """Which of the first code points are letters or digits."""
    return np.array([chr(i).isalnum() for i in range(0x3000)])


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of ``text`` in lower case, and where they stand."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x) == 1 else c for c, x in ((c, c.lower()) for c in text))
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = _counted()
    at = np.flatnonzero(table[np.minimum(codes, len(table) - 1)] | (codes >= len(table)))
    return codes[at], at


def string(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of ``Q`` codes, which is a power of two: runs of 1, 2, 4... are joined."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    h, n, factor = codes.astype(np.uint64), 1, 0x100000001B3
    while n < Q:
        joined = h[:-n] * np.uint64(factor)
        joined += h[n:]
        h, n, factor = joined, 2 * n, factor * factor % (1 << 64)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h


def edits(length: int) -> int:
    return length // EDIT_EVERY


def bound(length: int) -> int:
    """q-grams that a match of a window must share with it."""
    return length - Q + 1 - edits(length) * Q


def aligned(window: str, text: str, most: int) -> tuple[int, int, int] | None:
    """Best place of ``window`` in ``text`` within ``most`` edits: (edits, start, end).

    ``text`` begins up to a band's width before the match, so only cells that
    close to the diagonal are filled.
    """
    if (exact := text.find(window)) >= 0:
        return 0, exact, exact + len(window)
    width = len(text) - len(window) + most
    if width < 0:  # the text ends too early
        return None
    above = {j: (0, j) for j in range(min(width, len(text)) + 1)}
    for i, c in enumerate(window, 1):
        row: dict[int, tuple[int, int]] = {}
        for j in range(max(0, i - most), min(len(text), i + width) + 1):
            options = []
            if j and j - 1 in above:
                cost, start = above[j - 1]
                options.append((cost + (text[j - 1] != c), start))
            if j in above:
                options.append((above[j][0] + 1, above[j][1]))
            if j - 1 in row:
                options.append((row[j - 1][0] + 1, row[j - 1][1]))
            if options:
                row[j] = min(options)
        above = row
        if min(x[0] for x in row.values()) > most:
            return None
    cost, end = min((x[0], j) for j, x in above.items())
    return (cost, above[end][1], end) if cost <= most else None


class LeakFinder:
    """Windows of benchmark items, indexed by q-gram.

    They start so close together that a passage as long as a window, from
    anywhere in an item, is within the allowed edits of one of them.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.windows: list[tuple[int, str]] = []
        grams, where, offset = [], [], []
        for item, codes in items:
            length = next((x for x in LENGTHS if x <= len(codes)), None)
            if length is None:
                continue
            for at in sorted({*range(0, len(codes) - length + 1, 2 * edits(length) + 1), len(codes) - length}):
                h = gram_hashes(codes[at : at + length])
                grams.append(h)
                where.append(np.full(len(h), len(self.windows), np.int32))
                offset.append(np.arange(len(h), dtype=np.int16))
                self.windows.append((item, string(codes[at : at + length])))
        self.lengths = sorted({len(w) for _, w in self.windows})
        if not grams:
            return
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.where, self.offset = every[order], np.concatenate(where)[order], np.concatenate(offset)[order]
        self.shift = np.uint64(64 - max(16, int(len(every)).bit_length() + 6))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[every >> self.shift] = True

    def dense(self, h: np.ndarray) -> np.ndarray:
        """Positions of q-grams that lie in a stretch that may hold a window."""
        hits = np.zeros(len(h) + 1, np.int32)
        np.cumsum(self.seen[h >> self.shift], out=hits[1:])
        near = np.zeros(len(h) + 1, np.int32)
        for length in self.lengths:
            span = min(length + edits(length) - Q + 1, len(h))
            at = np.flatnonzero(hits[span:] - hits[:-span] >= bound(length))
            near += np.bincount(at, minlength=len(near)).astype(np.int32)
            near -= np.bincount(at + span, minlength=len(near)).astype(np.int32)
        return np.flatnonzero(np.cumsum(near[:-1]) > 0)

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) for each window found in ``codes``."""
        h = gram_hashes(codes)
        if not self.windows or not len(h):
            return []
        at = self.dense(h)
        at = at[self.seen[h[at] >> self.shift]]
        lo, hi = np.searchsorted(self.grams, h[at], "left"), np.searchsorted(self.grams, h[at], "right")
        times = hi - lo
        place = np.repeat(at, times)
        entry = np.repeat(lo - (np.cumsum(times) - times), times) + np.arange(len(place))
        window, diagonal = self.where[entry], place - self.offset[entry] + LENGTHS[0]
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        width = 2 * (edits(LENGTHS[0]) + 1)  # bands overlap by half, so one of them holds all diagonals of a match
        for half in (0, width // 2):
            bands, counts = np.unique(window.astype(np.int64) * (1 << 40) + (diagonal + half) // width, return_counts=True)
            for band, n in zip(bands.tolist(), counts.tolist(), strict=True):
                number, band = band >> 40, band & ((1 << 40) - 1)
                item, text = self.windows[number]
                if n < bound(len(text)):
                    continue
                most = edits(len(text))
                begin = max(0, band * width - half - LENGTHS[0] - most)
                region = string(codes[begin : begin + len(text) + width + 2 * most])
                if match := aligned(text, region, most):
                    cost, start, end = match
                    found.setdefault((number, begin + start), (item, begin + start, begin + end, cost))
        return sorted(found.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold passages of benchmark items.

    One row per document and item found: ``doc_id``, ``item_id``, ``start`` and
    ``end`` (characters of the whole text that the matches span) and ``edits``
    (of the closest match).  A passage counts from 64 letters and digits on (from
    74 on with up to five edits in it), or as a whole item from 24 on; shorter
    items can't be told from chance.  Texts
    and items may be null or empty and then match nothing; equal rows are found
    alike.  A benchmark of any size is searched for in blocks.
    """
    found = None
    for finder in _finders(benchmark):
        part = _search(docs, finder)
        found = part if found is None else found.unionByName(part)
    return found


def _finders(benchmark: DataFrame) -> Iterator[LeakFinder]:
    items, held, some = [], 0, False
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        codes = letters(row["text"])[0]
        items.append((row["item_id"], codes))
        held += len(codes)
        if held >= BLOCK_CHARS:
            yield LeakFinder(items)
            items, held, some = [], 0, True
    if items or not some:
        yield LeakFinder(items)


def _search(docs: DataFrame, finder: LeakFinder) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = shared.value
        for batch in batches:
            texts, rows = [x or "" for x in batch.column(1).to_pylist()], []
            for lo, hi in slices(texts, SLICE):
                read = [letters(x) for x in texts[lo:hi]]
                gap = np.full(Q, _GAP, np.uint32)
                run = np.concatenate([x for codes, _ in read for x in (codes, gap)])
                starts = np.cumsum([0] + [len(codes) + Q for codes, _ in read])
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for item, start, end, cost in finder.find(run):
                    # A match may reach into the gaps around its text by the edits that it has, but not across them.
                    doc = int(np.searchsorted(starts, (start + end) // 2, "right")) - 1
                    at = read[doc][1]
                    first, last = int(at[max(start - starts[doc], 0)]), int(at[min(end - starts[doc], len(at)) - 1]) + 1
                    a, b, c = best.get((doc, item), (first, last, cost))
                    best[doc, item] = (min(a, first), max(b, last), min(c, cost))
                rows += [(lo + doc, item, *x) for (doc, item), x in best.items()]
            if rows:
                at, item, start, end, cost = zip(*rows, strict=True)
                keys = batch.column(0).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([keys, pa.array(item, pa.int64()), *(pa.array(x, pa.int32()) for x in (start, end, cost))], ["doc_id", "item_id", "start", "end", "edits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id bigint, start int, end int, edits int")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Documents without an id are searched and dropped by their text.
    """
    key, leak = F.xxhash64("doc_id", "text"), fresh("leak")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(leak)).distinct()
    return docs.join(leaks, key == F.col(leak), "left_anti")

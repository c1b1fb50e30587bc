"""Joining documents whose word n-grams are alike.

Texts are sets of five-word shingles; two are linked if their Jaccard
similarity is 0.8 or more.  Equal texts are one class from the start.  Classes
that share a band of MinHash values are candidates.  Their remaining values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is below a small tolerance.  The
survivors' connected groups are verified exactly.

No step lists the pairs of a group: within a bucket only who belongs together
is passed on, and links are counted where they are verified.  Buckets and
groups larger than a block are compared block by block in separate tasks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import fresh, slices, written

SHINGLE = 5
HASHES = 128
BAND = 4
#: MinHash values compared before each look at the posterior.
STEP = 16
TOLERANCE = 1e-4
BLOCK = 1024
SLICE = 1 << 20


@functools.cache
def _random(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, where each text's begin, and a hash of each text's words.

    Words are separated by white space.  A text of one to four words is one
    shingle; one without words has a single shingle that only such texts share.
    """
    words = [x.split() for x in texts]
    known: dict[str, int] = {}
    for x in words:
        for w in x:
            if w not in known:
                known[w] = len(known)
    values = np.array([int.from_bytes(_digest(w), "little") for w in known] or [0], np.uint64)
    counts = np.array([len(x) for x in words], np.int64)
    size = np.maximum(counts, SHINGLE)
    first = np.cumsum(size) - size
    run = np.zeros(int(size.sum()) + SHINGLE, np.uint64)
    at = np.arange(int(counts.sum())) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    run[at] = values[np.fromiter((known[w] for x in words for w in x), np.int64, int(counts.sum()))]
    h = np.zeros(int(size.sum()), np.uint64)
    for k in range(SHINGLE):
        h = h * np.uint64(0xD6E8FEB86659FD93) + run[k : k + len(h)]
    number = size - SHINGLE + 1
    begin = np.cumsum(number) - number
    keep = np.arange(int(number.sum())) + np.repeat(first - begin, number)
    h = _mixed(h[keep])
    place = np.arange(len(h), dtype=np.uint64) - np.repeat(begin, number).astype(np.uint64)
    whole = np.add.reduceat(_mixed(h + place * np.uint64(0xA24BAED4963EE407)), begin) if len(begin) else h
    return h, begin, whole


def _digest(word: str) -> bytes:
    import xxhash

    return xxhash.xxh64_digest(word.encode("utf-8", "surrogatepass"))


def signatures(h: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits) of each text."""
    low, out = (h >> np.uint64(16)).astype(np.uint32), np.empty((len(begin), HASHES), np.uint32)
    flip, times = (x.astype(np.uint32) for x in (_random(HASHES, 1) >> np.uint64(20), _random(HASHES, 2) & np.uint64(0xFFFFFFFF)))
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((low ^ flip[k]) * times[k], begin)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of each signature."""
    parts = signature.reshape(len(signature), -1, BAND).astype(np.uint64)
    keys = np.arange(parts.shape[1], dtype=np.uint64) * np.uint64(0xA24BAED4963EE407) + np.zeros(parts.shape[:2], np.uint64)
    for k in range(BAND):
        keys = _mixed(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys.view(np.int64)


@functools.cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """After each step, the matches below which a pair is given up.

    With a uniform prior, ``m`` of ``n`` equal values make the similarity Beta
    (m + 1, n - m + 1); its tail beyond the threshold equals the chance of at
    most ``m`` successes in ``n + 1`` trials.
    """

    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return tuple(next(m for m in range(n + 1) if tail(m, n) >= TOLERANCE) for n in range(STEP, HASHES + 1, STEP))


def survivors(short: np.ndarray, a: np.ndarray, b: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Which of the pairs (a, b) of rows of ``short`` stay candidates after all values are compared."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int32)
    for i, most in enumerate(least):
        part = short[:, i * STEP : (i + 1) * STEP]
        matches = matches + (part[a[alive]] == part[b[alive]]).sum(1, dtype=np.int32)
        stay = matches >= most
        alive, matches = alive[stay], matches[stay]
    return alive


def joined(n: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For ``n`` members, the first member of each one's connected group.

    Each member is compared with those not yet placed only, so a bucket of many
    alike takes about as many comparisons as it has members.
    """
    lead, left = np.arange(n), np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            now = queue.pop()
            hit = linked(np.full(len(left), now), left)
            lead[left[hit]] = root
            queue += left[hit].tolist()
            left = np.delete(left, hit)
    return lead


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut a group of equal first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for c in range(keys):
            x = batch.column(c).to_numpy()
            changed[1:] |= x[1:] != x[:-1]
            changed[0] |= bool(held) and held[-1].column(c)[-1].as_py() != x[0]
        cut = np.flatnonzero(changed)
        if len(cut):
            if held or cut[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, cut[-1])])
            held = []
            batch = batch.slice(cut[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _bounds(table: pa.Table, keys: int) -> np.ndarray:
    changed = np.ones(table.num_rows + 1, bool)
    changed[1:-1] = False
    for c in range(keys):
        x = table.column(c).to_numpy()
        changed[1:-1] |= x[1:] != x[:-1]
    return np.flatnonzero(changed)


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of keys that occur twice or more, dealt out for comparison.

    A key with more than ``BLOCK`` rows is cut into blocks by ``same``, and each
    pair of blocks meets once, in a task of its own: ``block`` names the pair,
    ``own`` a row's block, ``inner`` says that a block meets itself.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int"))
    rows = rows.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    rows = rows.withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
    return rows.withColumn("inner", F.col("own") == F.col("other")).drop("other", "blocks")


def _candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """Edges that connect all classes whose signatures pass the posterior test."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = least_matches(threshold)
        for table in _groups(batches, 2):
            same = table.column("same").to_numpy()
            short = np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint16).reshape(len(same), HASHES)
            bounds = _bounds(table, 2)
            sizes, lead = np.diff(bounds), np.arange(len(same))
            first = np.repeat(bounds[:-1], sizes)
            hit = survivors(short, first, lead, least)
            lead[hit] = first[hit]
            apart = (np.add.reduceat(lead != first, bounds[:-1]) > 0) & (sizes > 2)
            for lo, n in zip(bounds[:-1][apart].tolist(), sizes[apart].tolist(), strict=True):
                own = short[lo : lo + n]
                lead[lo : lo + n] = lo + joined(n, lambda a, b, own=own: survivors(own, a, b, least))
            at = np.flatnonzero(lead != np.arange(len(same)))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(same[at], same[lead[at]])), pa.array(np.minimum(same[at], same[lead[at]]))], ["a", "b"])

    bands = signed.select("same", F.explode("bands").alias("band"))
    bands = _in_blocks(bands, "band").join(signed.select("same", "short"), "same").select("band", "block", "same", "short")
    return bands.repartition("band", "block").sortWithinPartitions("band", "block", "same").mapInArrow(compare, "a bigint, b bigint").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of edges (a, b) with a > b.

    Every node is tied to the smallest of its neighbours, by turns among the
    larger and the smaller ones, until each group is a star.  Rounds are
    written tables; none gathers a node's neighbours in one place.
    """
    edges, before = written(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").unionByName(least.select("a", F.col("m").alias("b")))
        edges = written(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets has in common."""
    sizes = [len(x) for x in sets]
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row, often = np.repeat(np.arange(len(sets)), sizes), np.bincount(column)
    common = np.zeros((len(sets), len(sets)), np.float32)
    use = np.flatnonzero(often > 1)
    place = np.full(len(values), -1)
    place[use] = np.arange(len(use))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for lo in range(0, len(use), 4096):
        a, b = np.searchsorted(column, [lo, lo + 4096])
        held = np.zeros((len(sets), min(4096, len(use) - lo)), np.float32)
        held[row[a:b], column[a:b] - lo] = 1
        common += held @ held.T
    return common


def _verified(groups: DataFrame, threshold: float) -> DataFrame:
    """Within each candidate group, exact links: each class's count of linked documents, and edges."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 2):
            same, copies, own, inner = (table.column(c).to_numpy() for c in ("same", "copies", "own", "inner"))
            held = table.column("shingles")
            bounds, lead, links = _bounds(table, 2), np.arange(len(same)), np.zeros(len(same), np.int64)
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                sets = [np.frombuffer(held[i].as_py(), np.int64) for i in range(lo, hi)]
                sizes, common = np.array([len(x) for x in sets], np.float64), shared(sets)
                alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
                np.fill_diagonal(alike, False)
                home = own[lo:hi]  # two blocks that meet count links between them only
                across = alike if inner[lo] else alike & (home[:, None] != home)
                links[lo:hi] = across @ copies[lo:hi]
                lead[lo:hi] = lo + joined(hi - lo, lambda a, b, alike=alike: np.flatnonzero(alike[a, b]))
            yield pa.RecordBatch.from_arrays([pa.array(same), pa.array(same[lead]), pa.array(links)], ["same", "lead", "links"])

    rows = groups.select("root", "block", "same", "copies", "own", "inner", "shingles")
    return rows.repartition("root", "block").sortWithinPartitions("root", "block", "same").mapInArrow(verify, "same bigint, lead bigint, links bigint")


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Which documents are alike, one row for each input row.

    ``doc_id``; ``class_id``, the smallest ``doc_id`` of all documents that
    links connect; ``n_links``, how many other documents this one is linked to,
    copies of one text each counted; ``text_key``, a hash of the text; and
    ``group_key``, which documents of one class share whatever their ids.
    Null and empty texts are copies of each other.  Other columns are not read.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for lo, hi in slices(texts, SLICE):
                h, begin, whole = shingles(texts[lo:hi])
                found, some = signatures(h, begin), batch.slice(lo, hi - lo)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * (HASHES // BAND)), pa.array(band_keys(found).ravel()))
                short = pa.array([x.tobytes() for x in found.astype(np.uint16)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("text_key"), pa.array(whole.view(np.int64)), bands, short], ["doc_id", "text_key", "same", "bands", "short"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for lo, hi in slices(texts, SLICE):
                h, begin, _ = shingles(texts[lo:hi])
                sets = [np.unique(x).tobytes() for x in np.split(h, begin[1:])]
                some = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in ("same", "root", "copies")), pa.array(sets, pa.binary())], ["same", "root", "copies", "shingles"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    signed = written(rows.mapInArrow(sign, "doc_id bigint, text_key bigint, same bigint, bands array<bigint>, short binary"), "signatures")
    members = signed.select("doc_id", "text_key", "same")
    classes = members.groupBy("same").agg(F.min("doc_id").alias("first"), F.min("text_key").alias("text_key"), F.count("*").alias("copies"))
    roots = written(connected(_candidates(signed.dropDuplicates(["same"]), threshold)).withColumnRenamed("node", "same"), "candidate-groups")
    wanted = roots.join(classes, "same").select("same", "root", "copies", "text_key")
    texts = rows.select("text", "text_key").join(wanted, "text_key").dropDuplicates(["text_key"])
    cut_rows = written(texts.mapInArrow(cut, "same bigint, root bigint, copies bigint, shingles binary"), "shingle-sets")
    return _labelled(members, classes, cut_rows, threshold)


def _labelled(members: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    found = written(_verified(_in_blocks(sets, "root"), threshold), "verified-links")
    links = found.groupBy("same").agg(F.sum("links").alias("links"))
    edges = found.where("same != lead").select(F.greatest("same", "lead").alias("a"), F.least("same", "lead").alias("b")).distinct()
    groups = connected(edges).withColumnRenamed("node", "same")
    named = classes.join(groups, "same", "left").withColumn("root", F.coalesce("root", "same"))
    first = named.groupBy("root").agg(F.min("first").alias("class_id"))
    named = named.join(first, "root").join(links, "same", "left")
    named = named.select("same", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.join(named, "same").select("doc_id", "class_id", "n_links", "text_key", F.col("root").alias("group_key"))


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of alike ones, the one of the smallest ``doc_id``.

    All columns stay.  Repeated rows are copies like any others.
    """
    key, kept_id = fresh("key"), fresh("id")
    found = similar_documents(docs, threshold)
    first = found.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first"))
    first = first.select(F.col("first.text_key").alias(key), F.col("first.doc_id").alias(kept_id))
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit("")))).join(first, key)
    kept = keyed.where(F.col("doc_id").cast("bigint").eqNullSafe(F.col(kept_id)))
    return kept.dropDuplicates([key]).select(*docs.columns)

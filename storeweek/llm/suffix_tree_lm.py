"""A language model of variable-length contexts, and texts scored with it.

The model is a probabilistic suffix tree over bytes.  A context of up to seven
bytes becomes a state if what follows it diverges enough from what follows its
own suffix, however small its share of the corpus is.  Each state's next-byte
distribution is smoothed with its suffix's.  Each byte of a text is scored by
the longest state before it.

Spelling alone undervalues words that the corpus has often, so a word's
probability is the mean of what the tree gives its bytes and what a unigram
word model with add-one smoothing gives it, in which unknown words share one
place by their spelling, so that all chances add up to 1.  That model alone is also reported,
as the yardstick.

Neither model is ever held in one place.  Texts are put together in chunks.  Each
chunk tells every part of the model how often it has which words and contexts;
the part adds up what all chunks told it, grows its branches of the tree, and
answers each chunk for just the words and contexts that it has.  These travel as
sorted, packed lists of numbers: a row per chunk and part, not one per context.

Words are runs of anything but ASCII white space, with A-Z in lower case; one
end symbol follows each text.  To the tree a text is its words, a space after
each, and the end symbol.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import slices, written

#: With the byte that follows, a context fills a 64-bit number.
DEPTH = 7
#: Contexts of this depth are few at any size; below each, a branch is grown by itself.
TOP = 2
#: Gain in log-likelihood (nats) that a context must bring over its suffix.
MIN_GAIN = 30.0
#: Weight of the suffix's distribution, in occurrences.
SMOOTHING = 20.0
#: Characters that are put together in a chunk, one text at least.
CHUNK = 1 << 23
#: Bytes of text for which the model gets one more part, and how many parts it has at least.
PART, PARTS = 1 << 24, 48
#: Numbers that are sought at once.
SOUGHT = 1 << 20
_END, _SPACE = 10, 32
_ODD = 0x9E3779B97F4A7C15


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse (modulo 2**64), and a random number per byte."""
    up = np.full(n, _ODD, np.uint64)
    down = np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def symbols(texts: list[str | None]) -> np.ndarray:
    """All texts as one run of bytes, the first preceded by an end symbol."""
    words = [b" ".join((x or "").encode("utf-8", "replace").lower().split()) for x in texts]
    return np.frombuffer(b"\n" + b"".join(x + b" \n" if x else b"\n" for x in words), np.uint8)


def token_ends(run: np.ndarray) -> np.ndarray:
    """Where each token of ``run`` ends: at the space after a word, or at the end symbol, a token itself."""
    return np.flatnonzero((run[1:] == _SPACE) | (run[1:] == _END)) + 1


def word_hashes(run: np.ndarray) -> np.ndarray:
    """The hash of each token of ``run``."""
    up, down, value = _powers(1 << 16)
    hashes, ends = [], token_ends(run)
    starts = np.concatenate([[1], ends[:-1] + 1])
    final = run[ends] == _END
    starts[final], ends = ends[final], ends + final
    lo = 0
    while lo < len(ends):  # powers of a piece stay in the processor's cache
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + len(up), "right")))
        first, last = int(starts[lo]), int(ends[hi - 1])
        if last - first > len(up):
            up, down, value = _powers(1 << int(last - first).bit_length())
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(value[run[first:last]] * up[: last - first], out=sums[1:])
        hashes.append((sums[ends[lo:hi] - first] - sums[starts[lo:hi] - first]) * down[starts[lo:hi] - first])
        lo = hi
    h = np.concatenate(hashes)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


def context_codes(run: np.ndarray) -> np.ndarray:
    """For each position but the first: up to seven bytes before it, and it, as one number.

    No context reaches back beyond the end symbol before its text.
    """
    n = len(run) - 1
    back = np.concatenate([run[::-1], np.zeros(DEPTH, np.uint8)])
    codes = np.ndarray((n,), "<u8", back, strides=(1,))[::-1].copy()
    stops = np.flatnonzero((run == _END) | (run == 0))
    for d in range(1, DEPTH):
        codes[stops[stops + d <= n] + d - 1] &= np.uint64((1 << 8 * (d + 1)) - 1)
    return codes


def spellings(run: np.ndarray) -> np.ndarray:
    """``context_codes`` with the next byte on top and the furthest one last.

    In this order, those that share a state stand side by side, so that lists of them and of their chances pack well.
    """
    return context_codes(run).byteswap()


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first; of sorted ones, pack the differences."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, len(planes) // size).T.ravel().view(kind)


def packed_runs(values: np.ndarray) -> bytes:
    """Numbers of which many equal ones follow each other, as lengths and values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    lengths = packed(np.diff(starts, append=len(values)).astype(np.uint32))
    return len(lengths).to_bytes(8, "little") + lengths + packed(values[starts])


def unpacked_runs(data: bytes, kind: type) -> np.ndarray:
    cut = 8 + int.from_bytes(data[:8], "little")
    return np.repeat(unpacked(data[cut:], kind), unpacked(data[8:cut], np.uint32))


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


#: What tells the part that knows a word, and the part that knows a context with its next byte (``spellings``).
WORD, BRANCH = np.uint64((1 << 64) - 1), np.uint64(((1 << 8 * (TOP + 1)) - 1) << 8 * (DEPTH - TOP - 1))


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts ``keys`` by the part of the model that knows them, and where each part begins."""
    part = (((keys * np.uint64(_ODD)) >> np.uint64(40)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def _least_above_state() -> int:
    """How often a context must occur at least for a longer one to reach the gain.

    A context that occurs ``n`` times gains most if its suffix, which occurs ``m`` times, has what
    follows it nowhere else: ``n * log((m + 2 * SMOOTHING) / (n + SMOOTHING))``.
    """
    m = 1
    while max(n * math.log((m + 2 * SMOOTHING) / (n + SMOOTHING)) for n in range(1, m + 1)) < MIN_GAIN:
        m += 1
    return m


def grow(codes: np.ndarray, n: np.ndarray, chance: np.ndarray, best: np.ndarray, depths: range, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Carry the chances of the last bytes of ``codes`` on through contexts of ``depths``.

    ``chance`` is what the context above gives, ``best`` what the longest state
    so far gives.  All codes that share a context of these depths must be there.
    Contexts that occur less than ``least`` times are not followed further.
    """
    chance, best = chance.copy(), best.copy()
    live = np.arange(len(codes))
    for d in depths:
        runs, at = np.unique(codes[live] & np.uint64((1 << 8 * (d + 1)) - 1), return_inverse=True)
        own, above = np.bincount(at, n[live], len(runs)), np.empty(len(runs))
        above[at] = chance[live]
        _, context = np.unique(runs >> np.uint64(8), return_inverse=True)
        total = np.bincount(context, own)[context]
        new = (own + SMOOTHING * above) / (total + SMOOTHING)
        state = np.bincount(context, own * np.log(new / above))[context] >= MIN_GAIN
        reaches = runs >> np.uint64(8 * d) > 0  # others begin at the start of a text
        on = reaches[at]
        chance[live[on]] = new[at[on]]
        on = (reaches & state)[at]
        best[live[on]] = new[at[on]]
        live = live[(total >= least)[at]]
    return chance, best


def text_chunks(docs: DataFrame) -> DataFrame:
    """All texts in chunks of either training texts or others, with how often each has the shortest contexts."""
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk string, held_out boolean, doc_ids array<{key}>, size bigint, tokens bigint, run binary, tops array<struct<key: int, n: bigint>>"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list] = {False: [], True: []}
        size = {False: 0, True: 0}

        def out(held_out: bool) -> pa.RecordBatch:
            ids, runs = zip(*waiting[held_out], strict=True)
            run = np.concatenate([runs[0], *(x[1:] for x in runs[1:])])
            waiting[held_out], size[held_out] = [], 0
            tops = (context_codes(run) & np.uint64((1 << 8 * (TOP + 1)) - 1)).astype(np.int32)
            found, n = np.unique(tops, return_counts=True)
            tops = pa.StructArray.from_arrays([pa.array(found), pa.array(n * (not held_out))], ["key", "n"])
            ids = pa.concat_arrays(ids)
            one = [[uuid.uuid4().hex], [held_out], pa.ListArray.from_arrays([0, len(ids)], ids), [len(run)], [len(token_ends(run))], [packed(run)], pa.ListArray.from_arrays([0, len(tops)], tops)]
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in one], ["chunk", "held_out", "doc_ids", "size", "tokens", "run", "tops"])

        for batch in batches:
            for held_out in (False, True):
                some = batch.filter(batch.column("held_out") if held_out else pc.invert(batch.column("held_out")))
                texts = [x or "" for x in some.column("text").to_pylist()]
                for lo, hi in slices(texts, CHUNK):
                    waiting[held_out].append((some.column("doc_id").slice(lo, hi - lo), symbols(texts[lo:hi])))
                    size[held_out] += len(waiting[held_out][-1][1])
                    if size[held_out] >= CHUNK:
                        yield out(held_out)
        yield from (out(held_out) for held_out in waiting if waiting[held_out])

    return docs.select("doc_id", "text", "held_out").mapInArrow(chunks, schema)


def answers(chunks: DataFrame) -> DataFrame:
    """For each chunk and part of the model: how often training texts have the chunk's words, and the log10 chances of its contexts' next bytes.

    ``distinct`` is the number of different training words that the part knows.
    """
    top = chunks.select(F.inline("tops")).groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toArrow()
    keys, n = top.column("key").to_numpy().astype(np.uint64), top.column("n").to_numpy()
    last = (keys & np.uint64(255)).astype(np.int64)
    root = np.bincount(last, n, 256) + 1.0
    start = (root / root.sum())[last]
    session = chunks.sparkSession.sparkContext
    shared, parts = session.broadcast((keys, *grow(keys, n, start, start, range(1, TOP + 1)))), model_parts(chunks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, held_out, run in zip(*(batch.column(c).to_pylist() for c in ("chunk", "held_out", "run")), strict=True):
                run = unpacked(run, np.uint8)
                rows = [[chunk, p, held_out] for p in np.arange(parts, dtype=np.int32)]
                for keys, mask in ((word_hashes(run), WORD), (spellings(run), BRANCH)):
                    found, n = np.unique(keys, return_counts=True)
                    order, bounds = by_part(found & mask, parts)
                    found, n = found[order], n[order]
                    for row, lo, hi in zip(rows, bounds[:-1], bounds[1:], strict=True):
                        row += [packed(_steps(found[lo:hi])), packed(n[lo:hi].astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["chunk", "part", "held_out", "words", "n_words", "codes", "n_codes"])

    def answer(rows: pa.Table) -> pa.Table:
        training = ~rows.column("held_out").to_numpy()

        def gathered(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            lists = [np.cumsum(unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in rows.column(name)]
            sizes = [len(x) for x in lists]
            found, at = np.unique(np.concatenate(lists), return_inverse=True)
            n = np.concatenate([unpacked(x.as_py(), np.uint32) for x in rows.column(f"n_{name}")]) * np.repeat(training, sizes)
            return found, np.bincount(at, n, len(found)), at, np.cumsum(sizes)[:-1]

        _, n, at, cuts = gathered("words")
        seen = [packed_runs(x) for x in np.split(n.astype(np.int64)[at], cuts)]
        distinct = int(np.count_nonzero(n))
        codes, n, at, cuts = gathered("codes")
        codes, (keys, chance, best) = codes.byteswap(), shared.value
        above = np.searchsorted(keys, codes & np.uint64((1 << 8 * (TOP + 1)) - 1))
        logp = np.log10(grow(codes, n, chance[above], best[above], range(TOP + 1, DEPTH + 1), _least_above_state())[1]).astype(np.float32)
        spelled = [packed_runs(x) for x in np.split(logp[at], cuts)]
        out = [rows.column("chunk"), rows.column("part"), pa.array(seen, pa.binary()), pa.array(spelled, pa.binary()), pa.array(np.full(len(seen), distinct))]
        return pa.table(out, ["chunk", "part", "seen", "spelled", "distinct"])

    questions = chunks.select("chunk", "held_out", "run").mapInArrow(ask, "chunk string, part int, held_out boolean, words binary, n_words binary, codes binary, n_codes binary")
    return questions.groupBy("part").applyInArrow(answer, "chunk string, part int, seen binary, spelled binary, distinct bigint")


def model_parts(chunks: DataFrame) -> int:
    return PARTS + (chunks.agg(F.sum("size")).first()[0] or 0) // PART


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of those that are not ``held_out``.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (unigram model alone) and ``score`` (with the suffix tree), both log10
    probabilities of the whole text.  A null text is an empty one, of one end symbol.  With
    nothing to learn from, all symbols are equally likely.  Other columns are
    not read.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = written(text_chunks(rows), "text-chunks")
    told = written(answers(chunks), "model-answers")
    parts = model_parts(chunks)
    train_tokens = chunks.where("not held_out").agg(F.sum("tokens")).first()[0] or 0
    distinct = told.groupBy("part").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0
    slots = math.log10(train_tokens + distinct + 1.0)
    key = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"

    def scored(ids: pa.Array, held_out: bool, run: np.ndarray, seen: list[bytes], spelled: list[bytes]) -> pa.RecordBatch:
        def told_of(keys: np.ndarray, mask: np.uint64, data: list[bytes], kind: type) -> np.ndarray:
            found, _ = np.unique(keys, return_counts=True)  # sorts, which is faster here than hashing
            value, out = np.empty(len(found), kind), np.empty(len(keys), kind)
            value[by_part(found & mask, parts)[0]] = np.concatenate([unpacked_runs(x, kind) for x in data])
            for lo in range(0, len(keys), SOUGHT):
                place = np.argsort(keys[lo : lo + SOUGHT]) + lo
                out[place] = value[np.searchsorted(found, keys[place])]  # in order, which is fast
            return out

        ends = token_ends(run)
        n, logp = told_of(word_hashes(run), WORD, seen, np.int64), told_of(spellings(run), BRANCH, spelled, np.float32)
        spelling = np.add.reduceat(logp, np.concatenate([[0], ends[:-1]]), dtype=np.float64)
        value = np.log10(n + 1.0)
        # Unknown words share the one place that the word model has for them, by their spelling.
        mean = np.where(n > 0, np.log10((10 ** (value - slots) + 10**spelling) / 2), spelling + math.log10((10**-slots + 1) / 2))
        final = np.flatnonzero(run[ends] == _END)
        first = np.concatenate([[0], final[:-1] + 1])
        sizes = np.diff(final, prepend=-1)
        known, base, score = (np.add.reduceat(x, first) for x in ((n > 0).astype(np.int64), value, mean))
        out = [ids, pa.array(np.full(len(ids), held_out)), pa.array(sizes), pa.array(known), pa.array(np.full(len(ids), train_tokens)), pa.array(base - sizes * slots), pa.array(score)]
        return pa.RecordBatch.from_arrays(out, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, seen, spelled = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("part")[i].as_py() < 0:  # a chunk's texts come before its answers
                    text, seen, spelled = batch.slice(i, 1), [], []
                    continue
                seen.append(batch.column("seen")[i].as_py())
                spelled.append(batch.column("spelled")[i].as_py())
                if len(seen) == parts:
                    run = unpacked(text.column("run")[0].as_py(), np.uint8)
                    yield scored(text.column("doc_ids").flatten(), text.column("held_out")[0].as_py(), run, seen, spelled)

    texts = chunks.select("chunk", F.lit(-1).alias("part"), "doc_ids", "held_out", "run")
    both = texts.unionByName(told.select("chunk", "part", "seen", "spelled"), allowMissingColumns=True)
    return both.repartition("chunk").sortWithinPartitions("chunk", "part").mapInArrow(score, schema)

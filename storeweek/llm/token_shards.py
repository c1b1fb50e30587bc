"""Token ids of a corpus in compressed, searchable shard files.

A shard is a wavelet matrix: one bit-plane per bit of a token id, each plane
ordered by the bits above it.  Ranks over the planes answer three questions
from the compressed shard without decoding it: which token stands at a
position, how often a token occurs before a position, and where its k-th
occurrence is.  Planes are cut into blocks, each compressed on its own, so a
question unpacks a few blocks only.

``write_token_shards`` sorts documents by id, encodes them and writes shards of
bounded size; each shard travels as one binary value of a Parquet table, so
Spark's committer publishes whole shards only and any file system works.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8192
SHARD_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000
END_ID = 0
#: How byte-level vocabularies write a space.
SPACE_BYTE = "Ġ"
#: Words that are encoded as one text.
JOINED = 500

_HEAD = struct.Struct("<4sBQI")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """Rank, select and access over a sequence of token ids in its packed form."""

    def __init__(self, data: bytes):
        magic, self.bits, self.size, self.blocks = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        at = _HEAD.size
        count = self.bits * self.blocks
        self._ends = np.frombuffer(data, "<u4", count, at).astype(np.int64).cumsum()
        at += 4 * count
        self._ones = np.frombuffer(data, "<u4", self.bits * (self.blocks + 1), at).reshape(self.bits, self.blocks + 1).astype(np.int64)
        self._start = at + 4 * self.bits * (self.blocks + 1)
        self._data = data
        self._unpacked: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        """The packed form of ``ids`` (unsigned integers)."""
        size = len(ids)
        bits = max(1, int(ids.max()).bit_length()) if size else 1
        blocks = -(-size // (8 * BLOCK_BYTES))
        press = zstandard.ZstdCompressor(level=1)
        packed, ones = [], np.zeros((bits, blocks + 1), "<u4")
        now = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            bit = (now & now.dtype.type(1 << (bits - 1 - level))) != 0
            plane = np.packbits(bit)
            starts = np.arange(0, len(plane), BLOCK_BYTES)
            packed += [press.compress(plane[i : i + BLOCK_BYTES]) for i in starts]
            if size:
                ones[level, 1:] = np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.int64).cumsum()
            if level < bits - 1:
                now = np.concatenate([now[np.flatnonzero(~bit)], now[np.flatnonzero(bit)]])
        lengths = np.array([len(x) for x in packed], "<u4")
        return b"".join([_HEAD.pack(_MAGIC, bits, size, blocks), lengths.tobytes(), ones.tobytes(), *packed])

    def _block(self, level: int, block: int) -> np.ndarray:
        """The bits of one block, as 0 and 1."""
        key = (level, block)
        if key not in self._unpacked:
            k = level * self.blocks + block
            begin = int(self._ends[k - 1]) if k else 0
            raw = zstandard.ZstdDecompressor().decompress(self._data[self._start + begin : self._start + int(self._ends[k])])
            bits = np.unpackbits(np.frombuffer(raw, np.uint8))
            self._unpacked[key] = bits[: self.size - block * 8 * BLOCK_BYTES]
        return self._unpacked[key]

    def _rank(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        block, rest = divmod(position, 8 * BLOCK_BYTES)
        return int(self._ones[level, block]) + (int(self._block(level, block)[:rest].sum()) if rest else 0)

    def _zeros(self, level: int) -> int:
        return self.size - int(self._ones[level, -1])

    def access(self, position: int) -> int:
        """The token at ``position``."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        token = 0
        for level in range(self.bits):
            block, rest = divmod(position, 8 * BLOCK_BYTES)
            one = int(self._block(level, block)[rest])
            ones = self._rank(level, position)
            position = self._zeros(level) + ones if one else position - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where ``token``'s occurrences before ``end`` stand below the last plane."""
        lo, hi = 0, end
        for level in range(self.bits):
            a, b = self._rank(level, lo), self._rank(level, hi)
            lo, hi = (self._zeros(level) + a, self._zeros(level) + b) if token >> (self.bits - 1 - level) & 1 else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``, by default all."""
        if token < 0 or token >> self.bits:
            return 0
        lo, hi = self._range(token, self.size if end is None else end)
        return hi - lo

    def locate(self, token: int, k: int) -> int:
        """The position of ``token``'s occurrence number ``k``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        position = self._range(token, self.size)[0] + k
        for level in reversed(range(self.bits)):
            one = token >> (self.bits - 1 - level) & 1
            position = self._select(level, one, position - self._zeros(level) if one else position)
        return position

    def _select(self, level: int, one: int, k: int) -> int:
        """The position of a plane's ``k``-th one or zero, from 0."""
        before = self._ones[level] if one else np.minimum(np.arange(self.blocks + 1) * 8 * BLOCK_BYTES, self.size) - self._ones[level]
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * 8 * BLOCK_BYTES + int(np.flatnonzero(self._block(level, block) == one)[k - int(before[block])])

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        now = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            raw = [self._block(level, b) for b in range(self.blocks)]
            bit = np.concatenate(raw).view(bool) if raw else np.zeros(0, bool)
            zeros, above = self._zeros(level), np.empty_like(now)
            above[np.flatnonzero(~bit)] = now[:zeros]
            above[np.flatnonzero(bit)] = now[zeros:] | now.dtype.type(1 << (self.bits - 1 - level))
            now = above
            for b in range(self.blocks):
                del self._unpacked[level, b]
        return now


class TextEncoder:
    """Whole texts to token ids with a byte-level tokenizer file.

    The tokenizer never joins a space to the text before it, nor marks to a
    letter before them.  So a text is cut at its spaces, and each distinct piece
    is put together from its word and its last marks, which are encoded once
    while they stay in memory.
    """

    MARKS = ".,;:!?#$%&*|"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes | None] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._spaced[[i for x, i in vocabulary.items() if x.startswith(SPACE_BYTE)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word after a space: many are encoded as one text, in which only words' first ids begin with a space."""
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        for group, ids in zip(groups, self._ids(["".join(f" {x}" for x in g) for g in groups]), strict=True):
            begins = np.flatnonzero(self._spaced[np.frombuffer(ids, np.uint32)])
            if len(begins) == len(group) and begins[0] == 0:
                cuts = [*(4 * begins).tolist(), len(ids)]
                yield from (ids[a:b] for a, b in pairwise(cuts))
            else:  # a symbol of the tokenizer's own took a space
                yield from self._ids([f" {x}" for x in group])

    def _learn(self, pieces: set[str]) -> None:
        """Note the ids of texts that follow a space; those that start with white space, or are empty, have none of their own."""
        known, marked, words = self._known, [], set()
        for x in pieces:
            word = x.rstrip(self.MARKS)
            if not x or x[0].isspace():
                known[x] = None
            elif word != x and word and word[-1].isalnum():
                marked.append((x, word, x[len(word) :]))
                words.add(word)
            else:
                words.add(x)
        new = list(words.difference(known))
        known.update(zip(new, self._word_ids(new), strict=True))
        ends = list({x for _, _, x in marked})
        end = dict(zip(ends, self._ids(ends), strict=True))
        for x, word, marks in marked:
            known[x] = known[word] + end[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        cut = [x.split(" ") for x in texts]
        first = self._ids([x.pop(0) for x in cut])
        flat = list(chain.from_iterable(cut))
        found = list(map(self._known.get, flat))
        missing = [i for i, x in enumerate(found) if x is None]
        self._learn({flat[i] for i in missing})
        for i in missing:
            found[i] = self._known[flat[i]]
        out = []
        for text, start, (lo, hi) in zip(texts, first, pairwise(accumulate(map(len, cut), initial=0)), strict=True):
            try:
                out.append(start + b"".join(found[lo:hi]))
            except TypeError:  # white space after a space: only cut where there is a single one
                out.append(b"".join(self._ids(re.split(r"(?<=\S)(?= \S)", text))))
        return out


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder of a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


SHARD_SCHEMA = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("data", pa.binary())]
)
_SHARD_DDL = "part int, number int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, data binary"


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``text`` of every document and write the shards to ``path``.

    Documents come in ascending ``doc_id`` order (nulls first, repeated ids by
    text), each followed by the end id 0.  A null text is an empty one.  A
    shard closes once it holds ``shard_tokens`` ids; no document is split.  An
    empty table gives no shards.  Other columns are not read.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, keys, ids, held = TaskContext.get().partitionId(), 0, [], [], 0
        end = np.array([END_ID], "<u4").tobytes()

        def close() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), "<u4")
            row = [[part], [number], [keys], [[len(x) // 4 for x in ids]], [len(tokens)], [WaveletMatrix.pack(tokens)]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, SHARD_SCHEMA, strict=True)], schema=SHARD_SCHEMA)

        encode = encoder(tokenizer).encode
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                some = batch.slice(lo, 256)
                texts = [x or "" for x in some.column(1).to_pylist()]
                for key, found in zip(some.column(0).to_pylist(), encode(texts), strict=True):
                    keys.append(key)
                    ids.append(found + end)
                    held += len(found) // 4 + 1
                    if held >= shard_tokens:
                        yield close()
                        number, keys, ids, held = number + 1, [], [], 0
        if ids:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shards, _SHARD_DDL).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, read from its shard.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (checksum of its ids as little-endian
    unsigned 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                part, number, keys, lengths, data = (batch.column(c)[shard].as_py() for c in ("part", "number", "doc_ids", "lengths", "data"))
                ids = memoryview(WaveletMatrix(data).ids().astype("<u4")).cast("B")
                ends = np.cumsum(np.array(lengths, np.int64))
                starts = ends - lengths
                checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([number] * n, pa.int32()), pa.array(keys, pa.int64()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())],
                    ["part", "number", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    stored = spark.read.schema(_SHARD_DDL).parquet(path)
    found = stored.select("part", "number", "doc_ids", "lengths", "data").mapInArrow(documents, "part int, number int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(shard_starts(stored), ["part", "number"]).select("doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def shard_starts(stored: DataFrame) -> DataFrame:
    """How many ids come before each shard: sums over whole parts, then within the part."""
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    parts = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    return stored.select("part", "number", "n_tokens", within.alias("within")).join(parts, "part").select("part", "number", (F.col("before") + F.col("within")).alias("start"))

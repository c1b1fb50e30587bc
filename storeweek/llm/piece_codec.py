"""SentencePiece encoding and decoding of texts of any length.

Pieces of a BPE model never hold a space after another character, so a text is
encoded word by word, each distinct word once while it stays in memory.

Giant texts are cut into chunks wherever they happen to fall.  What joins two
chunks is the piece that covers the cut.  A row of pieces is the encoding of a
text exactly if each two neighbours are the encoding of their joint text, so
each chunk yields a matrix over the pieces that may cover its two cuts: 0 where
a valid row of pieces leads from one to the other, minus infinity elsewhere.
Max-plus products of the matrices, in any grouping, settle every cut; then each
chunk is traced back on its own.
"""

from __future__ import annotations

import contextlib
import functools
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import slices, written

#: Texts of more characters are encoded in chunks of this size.
CHUNK = 16384
#: No piece is longer.
REACH = 16
CACHED_WORDS = 400_000
SLICE = 1 << 20

State = tuple[int, int]
Matrix = dict[tuple[State, State], float]


class PieceCodec:
    """A SentencePiece BPE model file, for whole texts and for chunks."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._known: dict[str, bytes] = {}
        m = self.model
        self.scores = {m.id_to_piece(i).replace("▁", " "): m.get_score(i) for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        self.fits = functools.lru_cache(200_000)(self._fits)

    def words(self, text: str) -> list[str]:
        """``text`` cut before each run of spaces, without one space at each start."""
        if "  " not in text and not text.startswith(" ") and not text.endswith(" "):
            return text.split(" ") if text else []
        return [x[1:] for x in re.split(r"(?<=[^ ])(?= )", " " + text)] if text else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the model encodes it whole."""
        cut = [self.words(x.replace("▁", " ")) for x in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        flat = list(chain.from_iterable(cut))
        found = list(map(self._known.get, flat))
        missing = [i for i, x in enumerate(found) if x is None]
        new = list({flat[i] for i in missing})
        for x, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            self._known[x] = array("i", ids if x else [self.model.piece_to_id("▁")]).tobytes()  # a last space is a piece of its own
        for i in missing:
            found[i] = self._known[flat[i]]
        ends = list(accumulate(map(len, cut), initial=0))
        return [np.frombuffer(b"".join(found[lo:hi]), np.int32) for lo, hi in pairwise(ends)]

    @functools.cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each piece, then the same without a leading space; null for marks that aren't text."""
        m, out = self.model, []
        for i in range(m.get_piece_size()):
            piece = m.id_to_piece(i)
            out.append(None if m.is_control(i) or m.is_unknown(i) else bytes([int(piece[3:5], 16)]) if m.is_byte(i) else piece.replace("▁", " ").encode())
        bare = [x[1:] if x and x[0] == 32 and not m.is_byte(i) else x for i, x in enumerate(out)]
        return pa.array(out + bare, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; of a null list, an empty text.

        Pieces are looked up and joined as bytes.  Lists with marks, unknown ids
        or bytes that form no character are left to the library.
        """
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
        flat, n = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), self.model.get_piece_size()
        if not flat.size or 0 <= flat.min() and flat.max() < n:
            flat[ends[:-1][np.diff(ends) > 0]] += n
            pieces = self.spellings.take(pa.array(flat))
            if not pieces.null_count:
                with contextlib.suppress(pa.ArrowInvalid):
                    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"").cast(pa.string())
        return pa.array(self.model.decode([x or [] for x in ids.to_pylist()], num_threads=1), pa.string())

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored pair is joined until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1)))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def pieces_at(self, text: str, start: int, end: int) -> Iterator[int]:
        """Ends of the pieces that begin at ``start``; a character of its own is always one."""
        yield start + 1
        for stop in range(start + 2, min(start + REACH, end) + 1):
            if text[start:stop] in self.scores:
                yield stop

    def paths(self, text: str, entries: list[State], start: int, end: int) -> dict[State, dict[int, State | None]]:
        """Pieces (start, end) that valid rows reach, by entry number, with the piece before.

        Rows begin with an entry and go on to the pieces that cover ``end``.
        """
        found: dict[State, dict[int, State | None]] = {x: {i: None} for i, x in enumerate(entries)}
        ending: dict[int, list[State]] = {}
        for x in entries:
            ending.setdefault(x[1], []).append(x)
        for at in range(start, end):
            for stop in self.pieces_at(text, at, len(text)) if at in ending else ():
                came: dict[int, State | None] = {}
                for before in ending[at]:
                    if before[0] < 0 or self.fits(text[before[0] : at], text[at:stop]):
                        for i in found[before]:
                            came.setdefault(i, before)
                if came:
                    found[at, stop] = came
                    ending.setdefault(stop, []).append((at, stop))
        return found


_CODECS: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """This worker's codec of a model file."""
    if path not in _CODECS:
        _CODECS[path] = PieceCodec(path)
    return _CODECS[path]


class Chunk:
    """Characters ``begin`` to ``end`` of a text, with ``REACH`` more on either side where there are any.

    Places are counted from the chunk's begin.  A state is a piece that starts
    before a cut and ends at or beyond it, counted from the cut.
    """

    def __init__(self, owner: PieceCodec, window: str, lead: int, size: int, last: bool):
        self.codec, self.text, self.lead, self.size, self.last = owner, window, lead, size, last
        end = lead + size
        breaks = [i for i in range(max(1, lead), end) if window[i] == " " and window[i - 1] != " "]
        self.first, self.final = (breaks[0], breaks[-1]) if breaks else (None, None)

    def entries(self) -> list[State]:
        if not self.lead:
            return [(-1, 0)]
        return [(s, e) for s in range(max(0, self.lead - REACH), self.lead) for e in self.codec.pieces_at(self.text, s, len(self.text)) if e >= self.lead]

    def _exits(self, found: dict[State, dict[int, State | None]]) -> dict[State, dict[int, State | None]]:
        end = self.lead + self.size
        return {x: via for x, via in found.items() if x[0] < end and (x[1] == end if self.last else x[1] >= end)}

    def _from(self, x: State, cut: int) -> State:
        return x[0] - cut, x[1] - cut

    def matrix(self) -> Matrix:
        """From each piece over the first cut to each over the last: 0 if a valid row joins them."""
        entries, end = self.entries(), self.lead + self.size
        if self.first is None:
            found = self._exits(self.codec.paths(self.text, entries, self.lead, end))
            return {(self._from(entries[i], self.lead), self._from(x, end)): 0.0 for x, via in found.items() for i in via}
        into = self.codec.paths(self.text, entries, self.lead, self.first)
        heads = {i for x, via in into.items() if x[1] == self.first for i in via}
        out = self._exits(self.codec.paths(self.text, [(-1, self.final)], self.final, end))
        return {(self._from(entries[i], self.lead), self._from(x, end)): 0.0 for i in heads for x in out if x[0] >= 0}

    def ids(self, enter: State, leave: State) -> np.ndarray:
        """The ids of the pieces that start in the chunk, given those over its cuts."""
        end = self.lead + self.size
        enter, leave = (enter[0] + self.lead, enter[1] + self.lead) if self.lead else (-1, 0), (leave[0] + end, leave[1] + end)
        if self.first is None:
            return self._spelled(self._back(self.codec.paths(self.text, [enter], self.lead, end), leave))
        into = self.codec.paths(self.text, [enter], self.lead, self.first)
        head = self._back(into, next(x for x in into if x[1] == self.first))
        tail = self._back(self.codec.paths(self.text, [(-1, self.final)], self.final, end), leave)
        middle = self.codec.encode([self.text[self.first + 1 : self.final]]) if self.final > self.first else []
        return np.concatenate([self._spelled(head), *middle, self._spelled(tail)])

    def _back(self, found: dict[State, dict[int, State | None]], x: State) -> list[str]:
        row = []
        while (before := found[x][0]) is not None:
            row.append(self.text[x[0] : x[1]])
            x = before
        return row[::-1]

    def _spelled(self, pieces: list[str]) -> np.ndarray:
        out, model = [], self.codec.model
        for x in pieces:
            out += [model.piece_to_id(x.replace(" ", "▁"))] if x in self.codec.scores else [model.piece_to_id(f"<0x{b:02X}>") for b in x.encode()]
        return np.array(out, np.int32)


def product(a: Matrix, b: Matrix) -> Matrix:
    """The max-plus product of two transfer matrices."""
    by: dict[State, list[tuple[State, float]]] = {}
    for (mid, end), weight in b.items():
        by.setdefault(mid, []).append((end, weight))
    out: Matrix = {}
    for (start, mid), weight in a.items():
        for end, more in by.get(mid, ()):
            out[start, end] = max(out.get((start, end), -np.inf), weight + more)
    return out


def settle(matrices: list[Matrix]) -> list[tuple[State, State]]:
    """The pieces over the two cuts of each chunk on the best row through all.

    Products over halves of halves leave, for each stretch of chunks, which
    cuts it can join; the halves are then settled from the whole down.
    """
    if not matrices:
        return []
    levels = [matrices]
    while len(levels[-1]) > 1:
        now = levels[-1]
        levels.append([product(now[i], now[i + 1]) if i + 1 < len(now) else now[i] for i in range(0, len(now), 2)])
    ends = [max(levels[-1][0], key=levels[-1][0].get)]
    for now in reversed(levels[:-1]):
        below = []
        for i, (start, end) in enumerate(ends):
            if 2 * i + 1 == len(now):
                below.append((start, end))
                continue
            a, b = now[2 * i], now[2 * i + 1]
            mid = max((m for (s, m) in a if s == start and (m, end) in b), key=lambda m: a[start, m] + b[m, end])
            below += [(start, mid), (mid, end)]
        ends = below
    return ends


def _flat(pairs) -> list[int]:
    return [n for a, b in pairs for n in (*a, *b)]


def _pairs(flat) -> list[tuple[State, State]]:
    return [((a, b), (c, d)) for a, b, c, d in np.reshape(flat, (-1, 4)).tolist()]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of every whole text, one row per document.

    They equal those that the library gives for the text at once.  A null or
    empty text has none.  Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts, SLICE):
                yield _with_ids([batch.column(0).slice(lo, hi - lo)], ["doc_id"], codec(model).encode(texts[lo:hi]))

    short = rows.where(F.length("text") <= CHUNK).mapInArrow(whole, f"doc_id {kind}, ids array<int>")
    return short.unionByName(_encode_giants(rows.where(F.length("text") > CHUNK), kind, model))


def _with_ids(columns: list, names: list[str], ids: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], [*names, "ids"])


def _encode_giants(rows: DataFrame, kind: str, model: str) -> DataFrame:
    shape = "size int, lead int, last boolean, part string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = " " + batch.column(2)[row].as_py().replace("▁", " ")
                starts = list(range(0, len(text), CHUNK))
                parts = [(i, min(CHUNK, len(text) - s), min(s, 2 * REACH), s + CHUNK >= len(text), text[max(0, s - 2 * REACH) : s + CHUNK + REACH]) for i, s in enumerate(starts)]
                keys = [batch.column(c).take(pa.array([row] * len(parts))) for c in (0, 1)]
                kinds = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.string())
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(x, k) for x, k in zip(zip(*parts, strict=True), kinds, strict=True))], ["row", "doc_id", "chunk", "size", "lead", "last", "part"])

    def chunks(batch: pa.RecordBatch) -> Iterator[Chunk]:
        for size, lead, last, part in zip(*(batch.column(c).to_pylist() for c in ("size", "lead", "last", "part")), strict=True):
            yield Chunk(codec(model), part, lead, size, last)

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), pa.array([_flat(x.matrix()) for x in chunks(batch)], pa.list_(pa.int32()))], ["row", "chunk", "matrix"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, all_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ends = settle([dict.fromkeys(_pairs(x["matrix"]), 0.0) for x in all_])
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(ends), pa.int64()), pa.array(range(len(ends)), pa.int32()), pa.array([_flat([x]) for x in ends], pa.list_(pa.int32()))], ["row", "chunk", "cuts"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.ids(*_pairs(cuts)[0]) for x, cuts in zip(chunks(batch), batch.column("cuts").to_pylist(), strict=True)]
            if ids:
                yield _with_ids([batch.column(c) for c in ("row", "doc_id", "chunk")], ["row", "doc_id", "chunk"], ids)

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = written(numbered.mapInArrow(cut, f"row bigint, doc_id {kind}, chunk int, {shape}"), "text-chunks")
    matrices = parts.select("row", "chunk", "size", "lead", "last", "part").mapInArrow(transfer, "row bigint, chunk int, matrix array<int>")
    ordered = matrices.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "matrix"))).alias("all"))
    cuts = ordered.mapInArrow(solve, "row bigint, chunk int, cuts array<int>")
    traced = parts.join(cuts, ["row", "chunk"]).mapInArrow(trace, f"row bigint, doc_id {kind}, chunk int, ids array<int>")
    joined = traced.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("all"))
    return joined.select("doc_id", F.flatten("all.ids").alias("ids"))


def decode_documents(encoded: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the text that the ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 100):
                some = batch.slice(lo, 100)
                yield pa.RecordBatch.from_arrays([*some.columns, codec(model).decode(some.column("ids"))], [*some.schema.names, text])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, {text} string")

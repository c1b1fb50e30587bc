"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  Seen as a binary vector with a place for each letter's first, second...
occurrence, a word then differs from a near one in two places at most.  The
places are partitioned, and each way to leave out two partitions gives a
signature: near words agree in one of them.  As anagrams agree in all, each
signature also holds the word's first or second half, one of which a single
edit leaves alone.  Words with an equal signature are joined and compared.

A file of words is many times smaller than the same words in memory, so all joins
are merge joins: a broadcast, chosen by the file's size, would fill the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import written

#: Latin letters, the accented ones of western European languages included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent.
TIMES = 2
PARTITIONS = 4
#: Letters from frequent to rare, dealt out to the partitions in turn.
BY_USE = "etaoinshrdlucmfwypvbgkjqxz"
#: Different words that a task counts before it passes them on.
HELD = 1 << 18


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in all texts: ``word``, ``n``.  Only A to Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(WORD.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > HELD:
                    yield _table(counts)
                    counts = Counter()
        yield _table(counts)

    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _partition(letter: str, occurrence: int) -> int:
    use = BY_USE.find(letter)
    return ((use if use >= 0 else ord(letter)) + occurrence) % PARTITIONS


def signatures(word: str, length: int) -> list[int]:
    """Signatures shared with words near ``word`` if the shorter one of the two has ``length`` letters."""
    parts: list[list[str]] = [[] for _ in range(PARTITIONS)]
    seen: Counter[str] = Counter()
    for letter in word:
        parts[_partition(letter, seen[letter])].append(f"{letter}{seen[letter]}")
        seen[letter] += 1
    held = ["".join(sorted(x)) for x in parts]
    half = length // 2
    out = []
    for stay in combinations(range(PARTITIONS), PARTITIONS - 2):
        places = "|".join(f"{i}{held[i]}" for i in stay)
        for side in (f"<{word[:half]}", f">{word[-half:]}"):
            out.append(xxhash.xxh64_intdigest(f"{length}{side}|{places}") - (1 << 63))
    return out


def _signed(words: DataFrame) -> DataFrame:
    """One row per word and signature; ``longer`` marks those for partners that are a letter shorter."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, longer = [], [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                for less in (0, 1):
                    new = signatures(word, len(word) - less)
                    keys += new
                    at += [i] * len(new)
                    longer += [bool(less)] * len(new)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, pa.int64()), pa.array(longer, pa.bool_())], ["word", "signature", "longer"])

    return words.select("word").mapInArrow(sign, "word string, signature bigint, longer boolean")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of near words among ``word``, each once: ``a``, ``b``."""
    signed = _signed(words)
    short = signed.where(~F.col("longer")).select(F.col("word").alias("a"), "signature")
    other = signed.select(F.col("word").alias("b"), "signature", "longer")
    # Of two words of one length, the lesser one is a; of others, the shorter one.
    once = F.col("longer") | (F.col("a") < F.col("b"))
    near = F.levenshtein("a", "b", 1) == 1
    return short.join(other.hint("merge"), "signature").where(once & near).select("a", "b").distinct()


def group_spellings(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with the spelling that each is a variant of.

    One row per word of five letters or more that stands in the texts
    ``least_count`` times or more: ``word``, ``form`` (its most frequent near
    word, the first in code-point order if several are; null unless it is at
    least twice as frequent), ``root`` (where following the forms ends), ``n``
    (occurrences), ``n_near`` (near words) and ``form_n``.  Null and empty texts
    have no words, repeated rows count each time, texts are read whole, and a
    table without words gives no rows.  No column but ``text`` is read.
    """
    frequent = (F.col("n") >= least_count) & (F.char_length("word") >= LEAST_LETTERS)
    words = written(word_counts(docs).where(frequent), "word-counts")
    pairs = near_pairs(words)
    pairs = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
    counted = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    # The greatest count first; of equal ones the least word, found as a second aggregate below.
    most = counted.groupBy("word", "near_n").agg(F.min("near").alias("near"), F.count("*").alias("some"))
    best = most.groupBy("word").agg(F.sum("some").alias("n_near"), F.max_by("near", "near_n").alias("near"), F.max("near_n").alias("near_n"))
    is_form = F.col("near_n") >= TIMES * F.col("n")
    forms = words.join(best.hint("merge"), "word", "left").select(
        "word",
        F.when(is_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    forms = written(forms, "spelling-forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow links to their ends, twice as far in each round.

    Counts double at least from word to form, so that chains are short and have no circles.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = links.join(onward.hint("merge"), "root", "left")
        links = written(step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")

"""Quality rules learned as an ordered list of threshold conjunctions.

Sequential covering: grow the conjunction that best separates poor documents
from good ones, prune it on documents it wasn't grown on, keep it if it is
still precise there, set aside what it covers, and go on with the rest.  The
counts that each step needs come from one small aggregation; the list becomes
one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text.

    Windows are hashed; a sorted list of hashes, each with its position in the
    low bits, brings equal windows together without comparing all pairs.
    """

    def of(w: Column) -> Column:
        low = F.ceil(F.log2(F.size(w).cast("double"))).cast("int")
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        high = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

        def covered(bits: Column) -> Column:
            hashes = F.sort_array(F.transform(high, lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", h, bits), bits).bitwiseOR(i.cast("bigint"))))
            return _let(hashes, lambda s: _let(repeats(s, bits), spans))

        def repeats(s: Column, bits: Column) -> Column:
            top = lambda x: F.call_function("shiftright", x, bits)
            same = F.filter(s, lambda x, i: F.coalesce(top(x) == top(F.get(s, i - 1)), F.lit(False)) | F.coalesce(top(x) == top(F.get(s, i + 1)), F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1)))

        return _let(low, covered)

    def spans(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW).cast("bigint"), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW).cast("bigint"))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return _let(words, lambda w: F.when(F.size(w) > WINDOW, of(w)).otherwise(F.lit(0).cast("bigint")))


def base_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, repeated lines and words.

    A null text has none of them.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(t, SPACE), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda x: F.regexp_replace(x, SPACE, "") != "")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(t, SPACE, "")),
        "n_symbols": F.length(t) - F.length(F.regexp_replace(t, "[#*$%&|<>]+", "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return docs.select("doc_id", *[c.cast("bigint").alias(n) for n, c in counts.items()])


def ratios() -> dict[str, Column]:
    """The statistics that rules may test, from the base counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines").cast("double"),
        "repeats": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Test:
    """``statistic`` above (or at most) ``threshold``; ``bin`` is the threshold's place in the learner's grid."""

    statistic: str
    above: bool
    threshold: float
    bin: int

    def on_bins(self) -> Column:
        return F.col(self.statistic) > self.bin if self.above else F.col(self.statistic) <= self.bin

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


def _all(tests, column) -> Column:
    out = F.lit(True)
    for x in tests:
        out = out & column(x)
    return out


def verdict(rules: list[list[Test]]) -> Column:
    """False for what a rule rejects, in the list's order, and true for the rest."""
    known, out = ratios(), None
    for tests in rules:
        hit = _all(tests, lambda x: known[x.statistic] > x.threshold if x.above else known[x.statistic] <= x.threshold)
        out = F.when(hit, False) if out is None else out.when(hit, False)
    return F.lit(True) if out is None else out.otherwise(True)


def learn(labelled: DataFrame, max_rules: int = 8, max_tests: int = 4, min_precision: float = 0.8, min_rows: int = 5, bins: int = 40) -> list[list[Test]]:
    """Rules that find label 0 among rows with the base counts, ``doc_id`` and ``label``.

    Thresholds are quantiles of each statistic.  Two thirds of the rows grow a
    rule, the others prune it; a rule stays if at least ``min_precision`` of
    what it covers there is poor.  Too few rows of either label give no rules.
    """
    known = ratios()
    rows = labelled.where(F.col("label").isNotNull()).select("doc_id", "label", *[c.alias(n) for n, c in known.items()])
    cuts = rows.agg(*[F.percentile_approx(n, [i / bins for i in range(bins)], 10_000).alias(n) for n in known]).first().asDict()
    if not all(cuts.values()):
        return []
    grid = {n: sorted(set(v)) for n, v in cuts.items()}
    place = [sum((F.when(F.col(n) > t, 1).otherwise(0) for t in v), F.lit(0)).cast("int").alias(n) for n, v in grid.items()]
    grow = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")
    cells = rows.select("label", grow, *place).groupBy("grow", *known).agg(F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("poor"), F.count("*").alias("all"))
    left = written(cells.coalesce(1), "labelled-cells")

    def counted(frame: DataFrame) -> tuple[int, int]:
        poor, every = frame.agg(F.sum("poor"), F.sum("all")).first()
        return poor or 0, every or 0

    rules: list[list[Test]] = []
    while len(rules) < max_rules:
        tests: list[Test] = []
        now = left.where("grow")
        poor, every = counted(now)
        while len(tests) < max_tests and 0 < poor < every:
            best = _best(now, grid, poor, every, min_rows)
            if best is None:
                break
            test, poor, every = best
            tests.append(test)
            now = now.where(test.on_bins())
        held = left.where(~F.col("grow"))
        options = []
        for n in range(1, len(tests) + 1):
            p, a = counted(held.where(_all(tests[:n], Test.on_bins)))
            if a and p / a >= min_precision and p >= 2:
                options.append(((2 * p - a) / (a + 2), -n))
        if not options:
            break
        rules.append(tests[: -max(options)[1]])
        left = left.where(~_all(rules[-1], Test.on_bins))
    return rules


def _best(rows: DataFrame, grid: dict[str, list[float]], poor: int, every: int, min_rows: int) -> tuple[Test, int, int] | None:
    """The test with the largest information gain on ``rows``, and what it leaves."""
    places = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col(n).alias("bin")) for n in grid])).alias("at")
    counts = {(r["n"], r["bin"]): (r["poor"], r["all"]) for r in rows.select(places, "poor", "all").groupBy("at.n", "at.bin").agg(F.sum("poor").alias("poor"), F.sum("all").alias("all")).collect()}
    before, found = math.log2(poor / every), []
    for name, thresholds in grid.items():
        p = a = 0
        for i, threshold in enumerate(thresholds):
            more = counts.get((name, i), (0, 0))
            p, a = p + more[0], a + more[1]
            for above, x, y in ((False, p, a), (True, poor - p, every - a)):
                if x >= min_rows and y < every and (gain := x * (math.log2(x / y) - before)) > 1e-9:
                    found.append((gain, name, above, i, threshold, x, y))
    if not found:
        return None
    _, name, above, i, threshold, x, y = max(found)
    return Test(name, above, threshold, i), x, y


def judge(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Decide for every document whether to keep it.

    Texts under 20 words, or with over 30 % of their words in repeated windows,
    fail outright; the list learned from the labelled others decides the rest.
    Returns ``doc_id``, the base counts, ``base_failed`` and ``kept``, one row
    for each input row; other input columns are not read.
    """
    counts = written(base_statistics(docs), "base-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    marked = labels.select("doc_id", F.col(label).alias("label"))
    rules = learn(counts.where(~failed).join(marked, "doc_id"))
    return counts.select("*", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))

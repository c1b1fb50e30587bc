"""A quality classifier made of few weighted rules over text statistics.

Trees grown on labelled documents propose rules: every path from a root is a
conjunction of thresholds.  A logistic model with an L1 penalty keeps the few
that matter and weighs them.  The result is one Spark column expression, so
scoring runs inside the scan of the corpus, and each rule can be read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeweek.llm.frames import fresh, written

WORD = r"[^\x20\x09-\x0D]+"


def text_statistics(text: str = "text") -> dict[str, Column]:
    """What the rules may look at, each a number for every text (null: empty)."""
    t = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1))
    words = F.filter(F.split(t, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda x: F.trim(x) != "")

    def share(pattern: str) -> Column:
        return (F.length(t) - F.length(F.regexp_replace(t, pattern, ""))) / chars

    def distinct(items: Column) -> Column:
        return F.transform(F.array(items), lambda x: F.size(F.array_distinct(x)) / F.greatest(F.size(x), F.lit(1)))[0]

    return {
        "n_words": F.size(words).cast("double"),
        "distinct_words": distinct(words),
        "n_lines": F.size(lines).cast("double"),
        "distinct_lines": distinct(lines),
        "symbols": share(r"[#*$%&|<>{}\[\]=~^\\_@+]+"),
        "marks": share(r"[!?]+"),
        "stops": share(r"[.,;:]+"),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "spaces": share(r"[\x20\x09-\x0D]+"),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is above, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, within: str = "") -> Column:
        """True where the rule holds; ``within`` is put before the statistics' names."""
        out = F.lit(True)
        for name, above, threshold in self.conditions:
            value = F.col(within + name)
            out = out & ((value > threshold) if above else (value <= threshold))
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>' if above else '<='} {t:.4g}" for n, above, t in self.conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, within: str = "") -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(within), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(model, names: list[str]) -> list[Rule]:
    """The distinct paths of all trees of an ensemble; bounds on one statistic are merged."""
    found: dict[Rule, None] = {}

    def walk(node, bounds: dict[tuple[str, bool], float]) -> None:
        if bounds:
            found.setdefault(Rule(tuple((n, above, t) for (n, above), t in sorted(bounds.items()))))
        if node.getClass().getSimpleName() != "InternalNode":
            return
        name, at = names[node.split().featureIndex()], float(node.split().threshold())
        low, high = bounds.get((name, False), at), bounds.get((name, True), at)
        walk(node.leftChild(), bounds | {(name, False): min(low, at)})
        walk(node.rightChild(), bounds | {(name, True): max(high, at)})

    for tree in model.trees:
        walk(tree._call_java("rootNode"), {})
    return list(found)


def fit(labelled: DataFrame, names: list[str], label: str = "label", max_rows: int = 50_000, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Learn rules and weights from statistics ``names`` and a 0/1 ``label``.

    At most about ``max_rows`` labelled rows are used, drawn at random.  Rows
    without a label don't count.  With one label only, or none, the ensemble
    has no rules and gives the label's smoothed share.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*names, F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 1) / (total + 2)
        return RuleEnsemble(float(_logit(share)), ())
    if total > max_rows:
        rows = rows.sample(max_rows / total, seed)
    rows = written(rows.select("*", array_to_vector(F.array(*names)).alias("features")).coalesce(8), "labelled-statistics")
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=seed).fit(rows)
    rules = tree_rules(grown, names)
    held = rows.select("label", array_to_vector(F.array(*[F.when(r.column(), 1.0).otherwise(0.0) for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(written(held, "rule-matches"))
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
    return RuleEnsemble(float(model.intercept), tuple(weights))


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


#: Documents from this score on pass as good.
GOOD = 0.3


def drop_poor(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """The rows of ``docs`` that score :data:`GOOD` or more, with all their columns.

    Learns from every labelled document; without labels, all rows stay.
    """
    statistics, within = text_statistics(), fresh("statistics")
    marked = docs.select("doc_id", *[c.cast("double").alias(n) for n, c in statistics.items()])
    model = fit(marked.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id"), list(statistics))
    # a generator, so that the filter can't move below the statistics and compute them once per rule
    found = F.explode(F.array(F.struct(*[c.cast("double").alias(n) for n, c in statistics.items()])))
    return docs.select("*", found.alias(within)).where(model.score(f"{within}.") >= GOOD).drop(within)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", threshold: float = GOOD) -> DataFrame:
    """Score every document for quality.

    ``labels`` has ``doc_id`` and ``label``; documents for which ``held_out``
    (a condition on ``doc_id``) holds are never learned from.  Returns
    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on), one row for each input row, whatever its nulls; other
    input columns are not read.  An empty text is scored like any other.
    """
    statistics = text_statistics()
    names = list(statistics)
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *[c.cast("double").alias(n) for n, c in statistics.items()])
    found = written(found, "text-statistics")
    marked = labels.select("doc_id", F.col(label).alias("label"))
    model = fit(found.where(~F.col("held_out")).join(marked, "doc_id"), names)
    scored = found.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

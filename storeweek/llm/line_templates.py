"""Dropping lines that recur across documents, variable fields included.

Lines are parsed like log messages, down a tree of fixed depth: by their
number of words, then by their leading words, with every word that holds a
digit read as a variable.  Under each leaf, templates are learned: how many of
the leaf's different lines have a word at a position tells constant words from
variable fields.  A line or template is boilerplate once its repeats in other
texts add up to enough words; the first document that has it keeps its lines,
all others lose them.  Neighbouring lines that the same texts share are
weighed together, so a passage counts the same however it is broken into lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeweek.llm.frames import fresh, written

#: What a line must hold to be weighed: three words, or one of letters and without digits, as lone numbers and brackets recur by chance.
WEIGHED = r"[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]++[\x20\x09-\x0D]+[^\x20\x09-\x0D]|(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*\p{L}[^\x20\x09-\x0D0-9]*(?![^\x20\x09-\x0D])"
#: Words of a line that lead down the tree.
LEADING = 2
#: Different lines that a leaf needs before fields can be told from constant words.
MIN_LINES = 3
#: Words that repeats must hold for a line, template or passage to count as boilerplate.
MIN_REPEATED = 40


def weighed_lines(text: Column) -> Column:
    """``at`` (place among all lines) and ``line`` of the lines that count."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("at"), x.alias("line"))), lambda x: x.line.rlike(WEIGHED))


def parsed(line: Column) -> Column:
    """``n`` words of ``line``, its ``leaf`` in the tree, its ``key`` and ``words``, those with digits masked; a list of one."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+", "<*>")).otherwise(line)
    spaced = F.when(masked.rlike(r"[\x09-\x0D]"), F.regexp_replace(masked, r"[\x09-\x0D]", " ")).otherwise(masked)
    words = F.array(F.filter(F.split(spaced, " "), lambda x: x != ""))
    return F.transform(
        words,
        lambda w: F.struct(
            F.size(w).alias("n"), F.xxhash64(F.size(w), F.slice(w, 1, LEADING)).alias("leaf"), F.xxhash64(w).alias("key"), w.alias("words")
        ),
    )


def learned_templates(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines that fit a recurring template: ``key``, and ``model``, the text whose lines of that template stay.

    ``lines`` has each different line once, with its ``leaf``, ``n`` and the
    ``first`` text that holds it; ``texts`` are read for the words of those
    under leaves with several lines.  A line's constant words are those that half
    of the leaf's lines have there; if these are too few for a template, those
    that lines have half as often as the better-known half of the line's words.
    A template needs half of the line's words, one of them not a leading one.
    """
    leaves = lines.where(F.col("n") > LEADING).groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") >= MIN_LINES)
    leaves = written(leaves, "template-leaves")
    words = texts.select(F.explode(weighed_lines(F.col("text"))).alias("x")).select(F.inline(parsed(F.col("x.line"))))
    words = words.join(leaves, "leaf").select("leaf", "size", "key", F.transform(F.slice("words", LEADING + 1, F.col("n")), lambda w: F.hash(w)).alias("words"))
    words = written(words.dropDuplicates(["key"]), "template-words")
    placed = words.select("leaf", "size", "key", F.size("words").alias("free"), F.posexplode("words").alias("at", "word"))
    counts = placed.groupBy("leaf", "at", "word").agg(F.count("*").alias("count")).where("count > 1")
    known = placed.join(counts, ["leaf", "at", "word"])
    known = known.groupBy("key", "leaf", "size", "free").agg(F.sort_array(F.collect_list(F.struct("count", "at", "word")), asc=False).alias("known"))
    half = F.get("known", F.ceil(F.col("free") / 2).cast("int") - 1)["count"]

    def enough(some: Column | str) -> Column:
        return (F.size(some) > 0) & (2 * (F.size(some) + LEADING) >= F.col("free") + LEADING)

    usual = F.filter("known", lambda x: 2 * x["count"] >= F.col("size"))
    constant = F.when(enough(usual), usual).otherwise(F.filter("known", lambda x: 2 * x["count"] >= half))
    fits = known.withColumn("constant", F.array_sort(F.transform(constant, lambda x: F.struct(x.at, x.word)))).where(enough(F.col("constant")))
    fits = fits.withColumn("held", F.size("constant") + LEADING)
    fits = fits.select("key", "held", F.xxhash64("leaf", "constant").alias("template")).join(lines.select("key", "first"), "key")
    fits = written(fits, "template-lines")
    # Only texts that bring a line of their own count, so that one frequent line doesn't make a template.
    recurring = fits.groupBy("template", "held").agg(F.count_distinct("first.same").alias("texts"), F.min("first").alias("model"))
    recurring = recurring.where((F.col("texts") - 1) * F.col("held") >= MIN_REPEATED)
    return fits.join(recurring, "template").select("key", F.col("model.same").alias("model"))


def recurring_lines(texts: DataFrame) -> DataFrame:
    """The lines to drop from each text: ``same`` (a hash of the text) and ``gone``, their sorted places."""
    lines = texts.select(F.xxhash64("text").alias("same"), "doc_id", F.posexplode(weighed_lines(F.col("text"))).alias("rank", "x"))
    lines = lines.select("same", "doc_id", "rank", "x.at", F.inline(parsed(F.col("x.line")))).drop("words")
    lines = written(lines, "parsed-lines")
    first = F.min(F.struct("doc_id", "same")).alias("first")
    different = lines.groupBy("key").agg(F.min("leaf").alias("leaf"), F.min("n").alias("n"), first, (F.min("same") != F.max("same")).alias("recurs"))
    different = written(different, "different-lines")
    wanted = different.join(learned_templates(texts, different), "key", "left").where("recurs or model is not null")
    shared = lines.select("same", "at", "rank", "n", "key").join(wanted.select("key", "first.same", "model").withColumnRenamed("same", "keeper"), "key")
    shared = written(shared.distinct(), "shared-lines")
    holders = shared.select("key", "same").distinct().groupBy("key").agg(F.count("*").alias("texts"), F.bit_xor("same").alias("holders"))
    exact = shared.join(holders.where("texts > 1"), "key")
    run = Window.partitionBy("same", "holders", "texts")
    passages = exact.withColumn("run", F.col("rank") - F.row_number().over(run.orderBy("rank")))  # equal for neighbours
    passages = passages.withColumn("n", F.sum("n").over(Window.partitionBy("same", "holders", "texts", "run")))
    heavy = passages.where(((F.col("texts") - 1) * F.col("n") >= MIN_REPEATED) & (F.col("same") != F.col("keeper")))
    gone = heavy.select("same", "at").unionByName(shared.where(F.col("same") != F.col("model")).select("same", "at"))
    return gone.groupBy("same").agg(F.sort_array(F.collect_set("at")).alias("gone"))


def drop_recurring_lines(docs: DataFrame, dropped: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    All rows and columns stay; a document may end up with an empty text.  Equal
    texts count once and are treated alike, so copies of a document don't make
    its lines boilerplate.  A null text stays null.  ``dropped`` names a column
    to add with the number of lines taken out; an input column of that name is
    replaced.
    """
    same, flags, count = fresh("same"), fresh("flags"), fresh("count")
    text = F.col("text")
    gone = recurring_lines(docs.select("doc_id", "text").where(text.isNotNull()))
    cut = docs.withColumn(same, F.xxhash64(text)).join(gone.select(F.col("same").alias(same), F.col("gone").alias(flags)), same, "left")
    cut = cut.withColumn("text", F.when(F.col(flags).isNull(), text).otherwise(_without(text, F.col(flags))))
    if dropped:
        cut = cut.withColumn(count, F.coalesce(F.size(flags), F.lit(0))).drop(dropped).withColumnRenamed(count, dropped)
    return cut.select(*[c for c in docs.columns if c != dropped], *([dropped] if dropped else []))

def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines at positions ``gone``, which are sorted: what stands between them is kept whole."""

    def between(lines: Column) -> Column:
        ends = F.concat(gone, F.array(F.size(lines)))
        parts = F.transform(ends, lambda end, i: F.slice(lines, F.coalesce(F.get(ends, i - 1) + 2, F.lit(1)), end - F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))))
        return F.array_join(F.flatten(parts), "\n")

    return F.transform(F.array(F.split(text, "\n")), between)[0]

"""Quality rules, decision lists and the language model on held-out or counted cases; page layout."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import pytest
from made_text import prose
from pyspark.sql import functions as F

from storeweek.llm import decision_list, page_text, rule_ensemble, suffix_tree_lm

JUNK = re.compile(" ")


def labelled(docs_of, spark):
    texts = {i: prose(i, 30 + i % 40) for i in range(240)}
    texts |= {i: JUNK.sub("### ", texts[i]) for i in range(0, 240, 4)}  # deliberately spoiled
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in texts], "doc_id long, quality int")
    return docs_of(texts), labels


def test_rule_ensemble_tells_held_out_junk(spark, docs_of):
    docs, labels = labelled(docs_of, spark)
    got = rule_ensemble.score_quality(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == 240 and sum(r.held_out for r in got) == 48
    assert all(r.predicted == int(r.doc_id % 4 > 0) and 0 <= r.score <= 1 for r in got if r.held_out)
    kept = rule_ensemble.drop_poor(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id % 4 for r in kept.collect()} == {1, 2, 3}


def test_rules_without_labels_or_documents(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.predicted for r in rule_ensemble.score_quality(odd, none, F.lit(False)).collect()} == {1}
    assert rule_ensemble.score_quality(odd.limit(0), none, F.lit(False)).count() == 0
    assert decision_list.judge(odd, none).count() == odd.count()
    assert decision_list.judge(odd.limit(0), none).count() == 0


def counted(text: str | None) -> tuple:
    text = text or ""
    words, seen, covered = re.findall(r"[^\x20\x09-\x0D]+", text), Counter(), set()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen.update(windows)
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_base_counts_equal_brute_force(docs_of, odd):
    part = prose(5, 11)
    texts = {1: f"{part} x {part} y {part}", 2: "a " * 30, 3: f"{part}\n{part}\n \n \n# <b> | é", 4: prose(6, 8), 5: " ".join("abcdefghi"), 6: "a b c d e f g h " * 2}
    for docs in (docs_of(texts), odd):
        got = decision_list.base_statistics(docs).collect()
        want = [(r.doc_id, *counted(r.text)) for r in docs.select("doc_id", "text").collect()]
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_decision_list_drops_junk_only(spark, docs_of):
    docs, labels = labelled(docs_of, spark)
    got = decision_list.judge(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in got)


def test_language_model_scores(docs_of, odd):
    texts = {i: prose(i, 80) for i in range(60)} | {70: None, 71: "Unheardof", 72: prose(1, 80), 79: "qjxzv" * 60}
    got = {r.doc_id: r for r in suffix_tree_lm.score_texts(docs_of(texts), F.col("doc_id") % 7 == 2).collect()}
    tokens = {i: [*(x or "").lower().split(), "\n"] for i, x in texts.items()}
    counts = Counter(w for i, x in tokens.items() if i % 7 != 2 for w in x)
    total = sum(counts.values())
    for i, x in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    assert got[79].score < -100 < got[79].base_score  # an unknown word is as unlikely as its letters
    assert suffix_tree_lm.score_texts(odd, F.lit(False)).count() == odd.count()
    assert suffix_tree_lm.score_texts(odd, F.lit(True)).first().train_tokens == 0
    assert suffix_tree_lm.score_texts(odd.limit(0), F.lit(False)).count() == 0


def longest_states(run: bytes) -> dict[bytes, dict[int, float]]:
    """Chances by state, from counts of all contexts of one text's bytes."""
    counts = {}
    for i in range(1, len(run)):
        for d in range(min(i, 7) + 1):
            counts.setdefault(run[i - d : i], Counter())[run[i]] += 1
    chance, states = {b"": {b: (counts[b""][b] + 1) / (len(run) + 255) for b in range(256)}}, {b""}
    for c in sorted(counts, key=len)[1:]:
        own, above = counts[c], chance[c[1:]]
        chance[c] = {b: (own[b] + 20 * above[b]) / (own.total() + 20) for b in above}
        if sum(k * math.log(chance[c][b] / above[b]) for b, k in own.items()) >= 30:
            states.add(c)
    return {c: chance[c] for c in states}


def test_rare_and_long_contexts_are_states(docs_of, monkeypatch):
    text = prose(1, 9000) + " zxqj" * 9 + " amiddleb cmiddled" * 90 + " " + prose(2, 9000)
    run = b"\n" + text.encode() + b" \n"
    states = longest_states(run)
    assert {b"z", b"amiddle"} < set(states) and run.count(b"z") < 1e-4 * len(run)
    words, at, want = Counter([*text.split(), "\n"]), 1, 0.0
    for word in [*text.split(), "\n"]:
        spelled = 0.0
        for i in range(at, at := at + len(word) + (word != "\n")):
            state = next(run[i - d : i] for d in range(min(i, 7), -1, -1) if run[i - d : i] in states)
            spelled += math.log10(states[state][run[i]])
        want += math.log10(((words[word] + 1) / (words.total() + len(words) + 1) + 10**spelled) / 2)
    for parts in (1, 48, 700):  # the whole tree together, some branches, and nearly each by itself
        monkeypatch.setattr(suffix_tree_lm, "PARTS", parts)
        got = suffix_tree_lm.score_texts(docs_of({1: text}), F.lit(False)).first()
        assert math.isclose(got.score, want, rel_tol=1e-5)


def test_texts_ask_for_their_contexts_together(docs_of, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "PARTS", 5)
    docs = docs_of({i: prose(i, 400) for i in range(40)}).coalesce(1).withColumn("held_out", F.col("doc_id") % 2 == 0)
    assert suffix_tree_lm.answers(suffix_tree_lm.text_chunks(docs)).count() == 2 * 5  # not a row for each context


def test_pages_are_laid_out_as_seen():
    html = """<title>t</title><body><h1>Head  line</h1><p>One<br>two<p>Next &amp; last<script>no()</script>
    <ul><li>a<li>b<ol start=3><li>x</ol></ul><div hidden>no</div><div style="display: none">no</div>
    <table><tr><th>Name<th>N<tr><td>longer<td>1</table><pre> a
  b</pre>"""
    assert page_text.render(html) == "Head line\n\nOne\ntwo\n\nNext & last\n\n- a\n- b\n  3. x\n\nName    N\nlonger  1\n\n a\n  b"


def test_a_head_without_an_end_tag_hides_no_text():
    for page in ("<head><title>t</title><p>text", "<html><head><meta charset=utf-8>\n<title>t</title>\ntext", "<head><script>no()</script><img alt=text>", "<head><noscript><img alt=no></noscript><div>text</div>"):
        assert page_text.render(page) == "text"


def test_formulas_and_labels_of_drawings_are_text():
    formula = "<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math> holds"
    assert page_text.render(formula) == "So x=2 holds"
    drawing = """<p>Sales<svg><title>no</title><defs><text>no</text></defs><desc/>no<rect/><g><text x=1>in <tspan>May</tspan><title>no</title></text></g>
    <text display=none>no</text><text>in June</text><foreignObject><div>all</div></foreignObject></svg>rose"""
    assert page_text.render(drawing) == "Sales\nin May\nin June\nall\nrose"
    assert page_text.render("<div hidden><svg><text>no</text></svg><math><mi>no</mi></math></div>") == ""


def test_cells_that_span_rows_keep_their_columns():
    table = "<table><tr><td rowspan=2>both<td>a<td>1<tr><td>bb<td>2<tr><td colspan=2>wide<td>3</table>"
    assert page_text.render(table) == "both  a   1\n      bb  2\nwide      3"


@pytest.mark.parametrize("part", ["<a ", "<!-- ", "<a b='", "</a ", "<!x ", "<script>", "<td rowspan=9 colspan=900>x", "&am", "<p><b>", "< ", "<textarea>"])
def test_long_broken_pages_take_seconds(part):
    """Markup made up for the test, most of which never ends."""
    before = time.process_time()
    assert page_text.render("<p>text" + part * (1_000_000 // len(part))).startswith("text")
    assert time.process_time() - before < 20


def test_tags_are_read_as_browsers_do():
    page = """a<!--> b<!-- > --!> c</> d<br/>e<img alt='x > "y"'>f<i title=">">g</i><textarea><b>&lt;</textarea><?x?>1 < 2 <3 &amp;&eacute;"""
    assert page_text.render(page) == 'a b c d\nex > "y"fg<b><1 < 2 <3 &é'


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "<", 4: "<![if x]>a", 5: "<ul>" * 3000 + "deep", 6: "<td>a<td>b", 7: "</p></table>x"}
    got = dict(page_text.page_texts(spark.createDataFrame(list(pages.items()), "page_id long, html string")).collect())
    assert got == {1: "", 2: "", 3: "<", 4: "a", 5: "deep", 6: "a\nb", 7: "x"}

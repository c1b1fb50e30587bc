"""Near copies, recurring lines, benchmark leaks and shards against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from made_text import prose
from pyspark.sql import functions as F

from storeweek.llm import benchmark_leaks, byte_shards, line_templates, ngram_join


def shingled(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_links_and_groups_equal_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    texts = {i: prose(i, 60) for i in range(12)}
    for i in range(14):  # near copies of each other, more than a block
        words = prose(99, 120).split()
        words[5 * i + 3] = f"edit{i}"
        texts[100 + i] = " ".join(words)
    texts |= {200: texts[0], 201: texts[0], 202: "", 203: None, 204: "two words", 205: " two  words "}
    links, group = dict.fromkeys(texts, 0), {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        x, y = shingled(texts[a]), shingled(texts[b])
        if len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    docs = docs_of(texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (group[i], links[i]) for i in texts}
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_odd_rows_are_grouped_and_one_of_each_stays(odd):
    assert ngram_join.similar_documents(odd).count() == odd.count()
    assert ngram_join.one_of_each(odd).count() == 5  # no words, "lost words here", "a", the long text, "x y z"
    assert ngram_join.one_of_each(odd.limit(0)).count() == 0


def test_recurring_lines_stay_in_their_first_document_only(docs_of):
    notice = "Read on page {} of the printed edition for all terms that apply to this text and more"
    texts = {i: f"{prose(i, 30)}\n{notice.format(i)}\n\n{prose(50 + i, 9)}" for i in range(8)}
    texts |= {20: texts[0], 21: "short line\nshort line", 22: None, 23: ""}
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs_of(texts), "shard").collect()}
    for i, text in texts.items():
        changed = 1 <= i < 8
        assert got[i].text == ("\n".join(x for x in text.split("\n") if not x.startswith("Read")) if changed else text)
        assert got[i].shard == int(changed)


def test_a_stretch_of_words_may_vary(docs_of):
    line = "This offer was brought to you by {} and is open to all readers of these pages today"
    names = ["ann lee", "bo chan", "cy dunn", "di evans", "ed fox"]
    got = line_templates.drop_recurring_lines(docs_of({i: f"{prose(i, 20)}\n{line.format(x)}" for i, x in enumerate(names)})).collect()
    assert ["offer" in r.text for r in sorted(got)] == [True, False, False, False, False]


def test_fields_in_short_lines_are_found(docs_of):
    """Both the names, which are made up, and the sections vary."""
    names = [f"{a} {b}" for a in "ann bo cy di ed fay gus hal".split() for b in "lee chan dunn evans fox gray hill".split()]
    lines = {i: f"Posted by {x} in {['sports', 'travel', 'city'][i % 3]} section" for i, x in enumerate(names)}
    other = {i: f"Posted by {prose(i, 5)}" for i in range(len(names))}
    texts = {i: f"{prose(i, 20)}\n{lines[i]}\n{other[i]}" for i in lines}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs_of(texts)).collect()}
    assert got == {i: x if i == 0 else f"{prose(i, 20)}\n{other[i]}" for i, x in texts.items()}


def templates_of(texts: dict[int, str]) -> dict[str, int]:
    """Lines that fit a recurring template, and the first text with it, by the rules of the operator."""
    first = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            first.setdefault(tuple(line.split()), i)
    leaves = {}
    for line in first:
        if len(line) > 2:
            leaves.setdefault((len(line), line[:2]), []).append(line)
    fits = {}
    for leaf, lines in leaves.items():
        counts = Counter((at, w) for line in lines for at, w in enumerate(line[2:]))
        for line in lines if len(lines) >= 3 else ():
            known = sorted((c for x in enumerate(line[2:]) if (c := counts[x]) > 1), reverse=True)
            middle = (len(line) - 1) // 2
            half = known[middle - 1] if len(known) >= middle else len(lines) * 3
            for least in (len(lines), half):
                held = tuple(x for x in enumerate(line[2:]) if counts[x] > 1 and 2 * counts[x] >= least)
                if held and 2 * (len(held) + 2) >= len(line):
                    fits.setdefault((leaf, held), []).append(line)
                    break
    found = {}
    for (_, held), lines in fits.items():
        holders = {first[x] for x in lines}
        if (len(holders) - 1) * (len(held) + 2) >= 40:
            found |= {" ".join(x): min(holders) for x in lines}
    return found


def test_templates_equal_brute_force(docs_of):
    draw = random.Random(8)
    frames = ["so {} said {} on this day", "so {} went {} of {} day", "so mu {} and {} or {} ever since"]
    texts = {i: "\n".join(draw.choice(frames).format(*draw.choices("ab cd ef gh ij kl mn op".split(), k=3)) for _ in range(3)) for i in range(40)}
    found = templates_of(texts)
    assert 0 < len(found) < len({x for t in texts.values() for x in t.split("\n")})
    lines = Counter(x for t in texts.values() for x in set(t.split("\n")))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs_of(texts)).collect()}
    for i, text in texts.items():
        left = got[i].split("\n")
        for line in set(text.split("\n")):
            if found.get(line, i) != i:
                assert line not in left
            elif lines[line] == 1:
                assert line in left


def test_a_broken_passage_counts_as_a_whole(docs_of):
    words = prose(500, 54).split()
    passage = "\n\n".join(" ".join(words[i : i + 9]) for i in range(0, 54, 9))
    few = "\n".join(" ".join(words[i : i + 9]) for i in range(0, 27, 9))
    texts = {0: f"{prose(1, 20)}\n{passage}\n{prose(2, 20)}", 1: f"{prose(3, 20)}\n{passage}\n{prose(4, 20)}"}
    texts |= {2: texts[1], 3: f"{prose(5, 20)}\n{few.upper()}", 4: f"{prose(6, 20)}\n{few.upper()}"}
    got = {r.doc_id: r.text.split() for r in line_templates.drop_recurring_lines(docs_of(texts)).collect()}
    rest = f"{prose(3, 20)} {prose(4, 20)}".split()
    assert got == {0: texts[0].split(), 1: rest, 2: rest, 3: texts[3].split(), 4: texts[4].split()}


def test_short_lines_are_weighed_too(docs_of):
    texts = {i: f"{prose(i, 20)}\nRead more\n}}\n{i}\nend" for i in range(30)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs_of(texts)).collect()}
    assert got == {i: x if i == 0 else x.replace("\nRead more", "").replace("\nend", "") for i, x in texts.items()}


def test_lines_of_odd_rows(odd):
    assert line_templates.drop_recurring_lines(odd).count() == odd.count()
    assert line_templates.drop_recurring_lines(odd.limit(0)).count() == 0


def test_leaks_are_found_in_spite_of_edits(spark, docs_of, odd):
    items = [(1, prose(1000, 40)), (2, prose(1001, 14)), (3, None), (4, "too short"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[0][1].upper().replace(" ", ", ", 5).replace("NOS", "NO", 2)
    texts = {i: prose(i, 200) for i in range(20)}
    texts[30] = f"{texts[3]} {items[0][1]} {texts[4]}"
    texts[31] = f"{texts[5]} {edited}"
    texts[32] = items[1][1]
    docs = docs_of(texts)
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30, 1), (31, 1), (32, 2)}
    exact = next(r for r in found if r.doc_id == 30)
    assert texts[30][exact.start : exact.end] == items[0][1] and exact.edits == 0
    left = benchmark_leaks.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(20))
    assert benchmark_leaks.without_leaks(odd, benchmark).count() == odd.count()
    assert benchmark_leaks.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_quotes_are_found_from_every_offset():
    item, around = (benchmark_leaks.letters(prose(x, 40))[0] for x in (1000, 7))
    finder = benchmark_leaks.LeakFinder([(1, item)])
    assert not finder.find(around)
    for length in (64, 80):
        for at in range(len(item) - length + 1):
            assert finder.find(np.concatenate([around[:90], item[at : at + length], around[90:]])), (length, at)
    for at in range(len(item) - 74 + 1):
        quote = item[at : at + 74].copy()
        quote[[6, 21, 37, 52, 67]] = ord("x")
        assert finder.find(np.concatenate([around[:90], quote, around[90:]])), at


def test_passages_cut_off_by_the_ends_of_texts(spark, docs_of):
    passage = prose(1000, 40)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    # Text 1 has no letters, text 2 begins within the passage, and text 3 ends before a window of it does.
    docs = docs_of({1: "...", 2: f"{passage[1:]} {prose(1, 30)}", 3: f"{prose(2, 30)} {passage[:40]}"}).coalesce(1)
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start, r.end) for r in found] == [(2, 1, 0, len(passage) - 1)]


def test_shards_keep_to_their_limit(spark, docs_of, tmp_path):
    rows = [(i, prose(i, 20)) for i in range(300)] + [(7, "same text " * 5)] * 200 + [(999, prose(3, 900)), (None, None)]
    docs = docs_of(rows)
    docs.write.parquet(str(tmp_path / "in"))
    byte_shards.write_shards(spark.read.parquet(str(tmp_path / "in")), str(tmp_path / "out"), 4000)
    stored = spark.read.schema(docs.schema).parquet(str(tmp_path / "out"))
    assert stored.count() == len(rows)
    sizes = stored.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n")).collect()
    assert all(r.n == 1 or r.bytes <= 4000 for r in sizes)
    names = sorted(r.shard for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_no_documents_need_no_shards(odd):
    assert byte_shards.assign_shards(odd.limit(0), 100).count() == 0

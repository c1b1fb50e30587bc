"""Repeated stretches, license notices and spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storeweek.llm import license_marks, queries, spelling_forms, word_repeats


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying all periods, the smallest first."""
    found, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and (length := j - i + q) >= 2 * q:
                smaller = any(all(words[t] == words[t + p] for t in range(i, i + length - p)) for p in range(1, q))
                if not smaller and length >= max(6, 4 * q) and (i, length) not in seen:
                    seen.add((i, length))
                    found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def repeating_texts() -> dict[int, str | None]:
    draw = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a", 4: "a a a a a a", 5: "a a a a a", 6: "a b a b " * 4}
    for i in range(10, 150):
        words: list[str] = []
        while len(words) < draw.randrange(5, 120):
            some = draw.choices("ab" if i % 2 else "abcdefgh", k=draw.randrange(1, 9))
            words += some * draw.choice([1, 1, 4, 5, 9]) + some[: draw.randrange(len(some))]
        texts[i] = draw.choice([" ", "\t ", "\n"]).join(words)
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(docs_of, monkeypatch):
    monkeypatch.setattr(word_repeats, "SLICE", 500)
    texts = repeating_texts()
    docs = docs_of(texts)
    got = word_repeats.collapse_repeats(docs, "shard")
    assert got.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    for row in got.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = runs_of(words)
        assert [tuple(x) for x in row.shard] == runs, texts[row.doc_id]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_digests_name_the_run_that_repeats_most(docs_of):
    texts = {1: "x " * 6 + "y z " * 4, 2: "p q r s t", 3: "a b " * 4 + "c " + "d e " * 4}
    got = {r.doc_id: r for r in queries.repeat_digests(docs_of(texts)).collect()}
    assert got[1][1:6] == (2, 0, 6, 1, 6000)
    assert got[2][1:6] == (0, None, None, None, None)
    assert got[3][1:6] == (2, 0, 8, 2, 4000)


def test_odd_rows_keep_their_number_and_order_of_columns(odd):
    assert word_repeats.collapse_repeats(odd).count() == odd.count()
    assert word_repeats.collapse_repeats(odd.limit(0)).count() == 0
    found = license_marks.find_notices(odd)
    assert found.count() == odd.count()
    assert found.where("size(marks) > 0").count() == 0
    assert license_marks.find_notices(odd.limit(0)).count() == 0
    assert spelling_forms.group_spellings(odd.limit(0)).count() == 0


def test_short_notices_are_found_wherever_their_words_stand_together(docs_of, tmp_path):
    draw = random.Random(5)
    pieces = ["MIT", "License", "license,", "apache", "General", "public", "GENERAL PUBLIC LICENSE", "é", "42", "\n", "mit-license", "Åmit"]
    texts = {i: " ".join(draw.choices(pieces, k=draw.randrange(0, 60))) for i in range(80)} | {99: None}
    docs_of(texts).write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for row in queries.document_licenses(docs_of(texts).sparkSession, str(tmp_path)).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert row.base_labels == ",".join(sorted({x for _, x in found}))
        assert set(row.labels.split(",")) >= set(row.base_labels.split(","))


@pytest.mark.parametrize("change", ["none", "inserted", "missing", "replaced"])
def test_edited_notices_are_found_by_their_words_in_order(docs_of, change):
    notice = next(x for x in license_marks.NOTICES if x.startswith("redistribution"))
    words = notice.split()
    if change == "inserted":
        words[9:9] = ["quite", "freely"]
    elif change == "missing":
        del words[12]
    elif change == "replaced":
        words[10] = "other"
    text = "Some words before. " + " ".join(words).capitalize() + ". And some after."
    half = " ".join(notice.split()[: len(notice.split()) // 2])
    got = {r.doc_id: r.marks for r in license_marks.find_notices(docs_of({1: text, 2: half, 3: text + text})).collect()}
    assert [x.label for x in got[1]] == ["bsd"]
    assert got[1][0].start in range(1, 4)
    assert got[2] == []
    assert [x.label for x in got[3]] == ["bsd", "bsd"]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(docs_of):
    draw = random.Random(11)
    words = ["".join(draw.choices("abé×", k=draw.randrange(4, 7))) for _ in range(250)]
    texts = {i: "; ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(250)], k=99)).title() for i in range(60)} | {99: None, 98: ""}
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    form = {w: min(x, key=lambda v: (-counts[v], v)) if (x := others[w]) else None for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    assert sum(f is not None for f in form.values()) > 20

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling_forms.group_spellings(docs_of(texts)).collect()}
    assert got == {(w, form[w], root(w), n, len(others[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_words_are_not_joined_through_the_driver(docs_of):
    docs = docs_of({i: "colour color colours harbor harbour" for i in range(4)})
    for found in (spelling_forms.near_pairs(spelling_forms.word_counts(docs)), spelling_forms.group_spellings(docs)):
        found.collect()
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()

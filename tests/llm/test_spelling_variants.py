"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from notesift.llm import spelling_variants
from notesift.llm.common import Scratch


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(texts: list[str | None]) -> dict[str, tuple]:
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), r) for r in runs)
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    close = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: c[0] if c and n[c[0]] >= 5 * n[w] else None for w, c in close.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def texts() -> list[str | None]:
    rng = random.Random(3)
    # Each form is about six times as frequent as the next, one letter away.
    chain = ["lantern", "lanterm", "lantem", "lantems", "lintems"]
    words = [w for k, w in enumerate(chain) for _ in range(5 * 6 ** (len(chain) - 1 - k))]
    words += ["".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(4_000)]
    words += ["LANTERN", "Éééééé", "ééééééé", "a" * 3_000, "a" * 2_999 + "b"] * 30 + ["rarely"] * 4
    rng.shuffle(words)
    return [None, "", "ß1", "…” 漢字", *(" ".join(words[i:i + 500]) for i in range(0, len(words), 500)), "same words again " * 5, "same words again " * 5]


def test_variants_equal_a_comparison_of_all_words(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, word string, n long")
    found = spelling_variants.group_variants(docs).collect()
    assert len(found) == len({r.word for r in found})
    want = by_comparing_all(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert want["lintems"][:2] == ("lantems", "lantern")


def test_full_filters_change_nothing_but_the_work(spark):
    docs = spark.createDataFrame([(t,) for t in texts()], "text string")
    vocabulary = Scratch(spark, "test").table(spelling_variants.count_words(docs), "vocabulary")
    few = spelling_variants.near_words(vocabulary, most_filter_bytes=64)
    assert sorted(few.collect()) == sorted(spelling_variants.near_words(vocabulary).collect())


def test_without_words_there_are_no_rows(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants.group_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants.group_variants(spark.createDataFrame([], "text string"), ratio=1)

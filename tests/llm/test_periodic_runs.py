"""Periodic runs against a search of every period, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from notesift.llm import periodic_runs


def all_runs(words: list, min_periods: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            smaller = any(words[start + d:start + length] == words[start:start + length - d] for d in range(1, q))
            if length >= max(min_words, min_periods * q) and not smaller:
                found.append((start, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(0, 6)):
        words += [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 7))] * rng.randint(1, 7)
    return words


def test_runs_of_many_texts_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(500):
        texts = [repetitive(rng) for _ in range(rng.randint(0, 4))]
        at = np.cumsum([0, *map(len, texts)])
        want = [(s + at[i], n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t)]
        found = periodic_runs.periodic_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), np.diff(at)))
        assert [tuple(r) for r in found] == want


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(np.zeros(4, np.int64), np.zeros(4, np.int64), min_periods=2)


def test_texts_with_odd_values(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BYTES_AT_ONCE", 2_000)
    many = " ".join(str(i) for i in range(30_000))
    rows = {1: None, 2: "", 3: " \t\n", 4: "no no no no no no", 5: "a b " * 9 + "c", 6: f"{many} x y x y x y x y {many}",
            7: " ".join(["é\u00a0é"] * 6), 8: "no no no no no"}
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in [*rows.items(), (4, rows[4])]],
                                 "doc_id long, text string, _TEXT2 string, Runs long")
    found = periodic_runs.find_runs(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r._TEXT2) for r in found] == sorted((i, "kept") for i in [*rows, 4])
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in found}
    assert runs == {1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(0, 18, 2)], 6: [(30_000, 8, 2)], 7: [(0, 6, 1)], 8: []}
    collapsed = {r.doc_id: r.collapsed for r in found}
    assert collapsed == {1: "", 2: "", 3: "", 4: "no", 5: "a b c", 6: f"{many} x y {many}", 7: "é\u00a0é", 8: "no no no no no"}
    assert {r.doc_id: r.n_words for r in found}[6] == 60_008
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0

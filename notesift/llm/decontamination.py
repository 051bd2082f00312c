"""Finds benchmark items that leaked into training documents.

Every passage of every document queries a BM25 index of the items.  Scores are
shares of an item's own score, so one threshold fits short and long items.
Block-max WAND skips all items that cannot reach it: the best score of a block
of items bounds what a passage can get there.  Items retrieved are verified by
the word shingles of their question and answer that the document holds.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage must reach to be verified.
RETRIEVED_FROM = 0.6
SHINGLE_WORDS = 5
#: Shares of word shingles found: of the whole item, and of question and answer each.
ITEM_OVERLAP, PART_OVERLAP = 0.8, 0.5
BLOCK_ITEMS = 4
ITEMS_PER_INDEX = 500
WORDS_AT_ONCE = 50_000

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+")

MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(n)), strict=False)) if n else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words up to the last sentence and those of the last one; an item
    that is one sentence is both."""
    parts = [w for s in SENTENCE_END.split(text.lower()) if (w := WORD.findall(s))]
    if len(parts) < 2:
        return (parts or [[]])[0], (parts or [[]])[0]
    return [w for p in parts[:-1] for w in p], parts[-1]


class ItemIndex:
    """An inverted index over benchmark items, in blocks with their best scores."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [WORD.findall(text.lower()) for _, text in items]
        known = sorted((k for k, w in enumerate(words) if w), key=lambda k: sorted(words[k]))
        self.ids = [items[k][0] for k in known]
        words = [words[k] for k in known]
        parts = [question_and_answer(items[k][1]) for k in known]
        self.whole = [shingles(w) for w in words]
        self.parts = [(shingles(q), shingles(a)) for q, a in parts]
        counts = [Counter(w) for w in words]
        found = Counter(w for c in counts for w in c)
        mean = sum(map(len, words)) / max(1, len(words))
        self.terms = {w: i for i, w in enumerate(found)}
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        self.blocks = -(-len(words) // BLOCK_ITEMS)
        self.best = np.zeros((len(self.terms), self.blocks), np.float32)
        for i, c in enumerate(counts):
            score = {w: math.log(1 + (len(words) - found[w] + 0.5) / (found[w] + 0.5)) * n * (K1 + 1)
                     / (n + K1 * (1 - B + B * len(words[i]) / mean)) for w, n in c.items()}
            own = sum(score.values())
            for w, s in score.items():
                t, b = self.terms[w], i // BLOCK_ITEMS
                self.postings[t, b].append((i, s / own))
                self.best[t, b] = max(self.best[t, b], s / own)
        self.step = max(16, max(map(len, words), default=0) * 5 // 4)

    def retrieve(self, terms: set[int], block: int, least: float) -> dict[int, float]:
        """WAND within one block: items that reach ``least``, with their scores."""
        cursors = [[0, self.postings[t, block], self.best[t, block]] for t in terms if (t, block) in self.postings]
        out = {}
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]][0])
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c[2]
                if bound >= least - 1e-6:
                    pivot = c[1][c[0]][0]
                    break
            if pivot is None:
                break
            score = 0.0
            for c in cursors:
                while c[0] < len(c[1]) and c[1][c[0]][0] < pivot:
                    c[0] += 1
                if c[0] < len(c[1]) and c[1][c[0]][0] == pivot:
                    score += c[1][c[0]][1]
                    c[0] += 1
            if score >= least:
                out[pivot] = score
            cursors = [c for c in cursors if c[0] < len(c[1])]
        return out

    def search(self, words: list[str]) -> dict[int, float]:
        """The best score of each item that any passage of the text retrieves.

        Passages overlap by half, so an item's copy lies whole in one of them.
        """
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int32, len(words))
        at = np.flatnonzero(terms >= 0)
        terms = terms[at]
        bounds = np.zeros((len(at) + 1, self.blocks), np.float32)
        np.cumsum(self.best[terms], axis=0, out=bounds[1:])
        starts = np.arange(0, max(1, len(words) - self.step), self.step)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, starts + 2 * self.step)
        out: dict[int, float] = {}
        # Repeated words count each time in these bounds, which are cheap; then once.
        for p in np.flatnonzero((bounds[last] - bounds[first]).max(axis=1, initial=0) >= RETRIEVED_FROM - 1e-3):
            passage = np.unique(terms[first[p]:last[p]])
            for block in np.flatnonzero(self.best[passage].sum(axis=0) >= RETRIEVED_FROM - 1e-3):
                for item, score in self.retrieve(set(passage.tolist()), block, RETRIEVED_FROM).items():
                    out[item] = max(score, out.get(item, 0.0))
        return out

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """(item_id, score, question overlap, answer overlap) of verified items."""
        words = WORD.findall((text or "").lower())
        if not words or not self.ids:
            return []
        found: dict[int, float] = {}
        for at in range(0, len(words), WORDS_AT_ONCE):
            for item, score in self.search(words[at:at + WORDS_AT_ONCE + 2 * self.step]).items():
                found[item] = max(score, found.get(item, 0.0))
        if not found:
            return []
        held, out = shingles(words), []
        for item, score in found.items():
            share = [sum(s in held or len(s) < SHINGLE_WORDS and _within(s, words) for s in part) / len(part)
                     for part in (self.whole[item], *self.parts[item])]
            if share[0] >= ITEM_OVERLAP and min(share[1:]) >= PART_OVERLAP:
                out.append((self.ids[item], min(1.0, score), share[1], share[2]))
        return out


def _within(short: tuple[str, ...], words: list[str]) -> bool:
    return any(tuple(words[i:i + len(short)]) == short for i, w in enumerate(words) if w == short[0])


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of a bounded number of them."""
    part: list[tuple[int, str]] = []
    for r in items.select("item_id", "text").where("text is not null").orderBy("item_id", "text").toLocalIterator():
        part.append((r[0], r[1]))
        if len(part) == ITEMS_PER_INDEX:
            yield ItemIndex(part)
            part = []
    yield ItemIndex(part)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and item of ``items``
    (item_id, text) found in it: doc_id, item_id, score, question_overlap and
    answer_overlap.  Other columns are ignored; null or empty texts match
    nothing, and repeated rows each give theirs."""
    def finder(index: ItemIndex):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), *leak) for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                        for leak in index.leaks(text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")])
                                                     .astype({"doc_id": "Int64", "item_id": "Int64"}), preserve_index=False)

        return run

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = [docs.mapInArrow(finder(index), MATCHES) for index in _indexes(items)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which any item is found."""
    def holds(index: ItemIndex):
        @F.pandas_udf("boolean")
        def leaks(text: pd.Series) -> pd.Series:
            return pd.Series([bool(index.leaks(t)) for t in text], dtype=bool)

        return leaks(F.col("text").cast("string"))

    for index in _indexes(items):
        docs = docs.where(~holds(index))
    return docs

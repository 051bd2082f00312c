"""Language identification in two steps: the family, then the language in it.

Linear support vector machines over character trigrams separate the families
one against the rest.  Within a family, a machine for every pair of languages
votes; these see only what tells close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import class_sample

#: Families by language code; a language in none of them is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNKNOWN = "und"
BUCKETS = 2048
PER_LANGUAGE = 1_000
STEPS = 300
CHARS_AT_ONCE = 1_000_000


def family(lang: str) -> str:
    return next((f for f, members in FAMILIES.items() if lang in members), lang)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray | None:
    """Shares of hashed letter trigrams, of length 1; None without letters."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text or ""), CHARS_AT_ONCE):
        codes = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, 32)
        codes = np.concatenate([[32], codes[(codes != 32) | (np.roll(codes, 1) != 32)], [32]]).astype(np.uint64)
        if (codes != 32).any():
            hashed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
            counts += np.bincount((hashed >> np.uint64(13)) % np.uint64(BUCKETS), minlength=BUCKETS)
    size = np.sqrt(counts @ counts)
    return counts / size if size else None


def fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear machine for labels -1 and 1 by accelerated descent on the
    squared hinge; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = weight / np.array([weight[y == s].sum() for s in (-1, 1)])[(y > 0).astype(int)] / 2
    w = v = np.zeros(x.shape[1])
    for step in range(STEPS):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - 0.2 * (penalty * v - 2 * x.T @ (share * y * slack))
        w, v = new, new + step / (step + 3) * (new - w)
    return w


class Model:
    """Machines for families and for pairs of languages within each."""

    def __init__(self, x: np.ndarray, lang: np.ndarray, weight: np.ndarray):
        self.languages = sorted(set(lang))
        self.members: dict[str, list[str]] = {}
        for code in self.languages:
            self.members.setdefault(family(code), []).append(code)
        families = np.array([family(code) for code in lang])
        self.families = sorted(self.members)
        self.of_family = [fit_machine(x, np.where(families == f, 1, -1), weight) for f in self.families] if len(self.families) > 1 else []
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (lang == a) | (lang == b)
                self.pairs[a, b] = fit_machine(x[rows], np.where(lang[rows] == a, 1, -1), weight[rows])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1 that grows with the margins."""
        x = trigrams(text)
        if x is None or not self.languages:
            return UNKNOWN, 0.0
        x, best, margins = np.append(x, 1.0), self.families[0], []
        if self.of_family:
            found = [w @ x for w in self.of_family]
            best = self.families[int(np.argmax(found))]
            margins.append(max(found))
        members = self.members[best]
        votes = {code: [0, 0.0] for code in members}
        for a, b in combinations(members, 2):
            margin = float(self.pairs[a, b] @ x)
            for code, m in ((a, margin), (b, -margin)):
                votes[code][0] += m > 0
                votes[code][1] += m
        lang = max(members, key=lambda code: (*votes[code], code))
        if len(members) > 1:
            margins.append(votes[lang][1] / (len(members) - 1))
        return lang, float(1 / (1 + np.exp(-3 * min(margins, default=1.0))))


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang): about ``per_language``
    documents of each language, all where there are fewer."""
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x.astype(np.float32).tobytes(), lang.as_py(), weight.as_py())
                    for text, lang, weight in zip(*batch.columns, strict=True) if (x := trigrams(text.as_py())) is not None]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["x", "lang", "weight"])

    rows = (class_sample(labelled, "lang", per_language).select(F.col("text").cast("string"), "lang", "weight")
            .mapInArrow(features, "x binary, lang string, weight double").collect())
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows], float).reshape(-1, BUCKETS)
    return Model(x, np.array([r.lang for r in rows]), np.array([r.weight for r in rows]))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score added from the whole ``text``.

    A text that is null or has no letters gets ``und`` and score 0.  Columns
    of these names in ``docs`` are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def of(text):
        import pandas as pd

        return pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_p", of(F.col("text").cast("string"))).select(*docs.columns, "_p.lang_pred", "_p.score")

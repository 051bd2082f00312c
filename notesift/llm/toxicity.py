"""Toxicity of texts whose insults may be disguised.

Writers swap letters for look-alikes, space words out or stretch them.  Such
spans are read as the output of a noisy channel: a lattice of what each
character may stand for, through which Viterbi decoding finds the likeliest
reading under a character language model of the corpus.  The restored words
are then scored by a sparse linear model of words and their beginnings.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import class_sample

#: Letters a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
SEPARATORS = " .-_*·"
#: Log costs of the channel: a swapped letter, a dropped repeat, a dropped separator.
SWAP, REPEAT, SEPARATOR = 1.0, 0.5, 0.7
SYMBOLS = "abcdefghijklmnopqrstuvwxyz^?"
_CODE = {c: i for i, c in enumerate(SYMBOLS)}
_N = len(SYMBOLS)

#: Letters standing alone in a row, with a separator between each two.
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+€])(?:[ .\-_*·](?:[^\W_]|[@$!|+€])){3,}(?![^\W_])")
#: Every such run holds this, which is found sooner.
MAYBE_SPACED = re.compile(r"[ .\-_*·]\S[ .\-_*·]\S[ .\-_*·]")
EDGE = ".,;:?\"'#%&*()[]{}<>"
DISGUISED = re.compile(r"[^\W\d_].*[0-9@$!|+€(.\-_*·].*[^\W\d_]|[0-9@$!|+€].*[^\W\d_]{2}|[^\W\d_]{2,}[0-9@$!|+€]|([^\W\d_])\1\1")
BEGINNINGS = (4, 5, 6, 7)
BUCKETS = 1 << 18
PER_CLASS = 4_000
STEPS = 400
KEPT_WORDS = 500_000


class LanguageModel:
    """Character trigram log probabilities with back-off to uniform."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(_N, _N, _N) + 0.05
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()

    def decode(self, span: str) -> str:
        """The likeliest reading of a span, by Viterbi over its lattice."""
        best = {(26, 26): (0.0, "")}  # by the last two symbols; 26 is a word's edge
        before = ""
        for c in span:
            readings = [(c, 0.0)] if c.isalpha() else [(x, SWAP) for x in LOOKALIKES.get(c, "")]
            drop = REPEAT if c == before else SEPARATOR if c in SEPARATORS else None
            if c in SEPARATORS or not readings:
                readings = [(c, 0.0), *readings]
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, out) in best.items():
                for x, cost in readings:
                    code = _CODE.get(x, 27) if x.isalpha() else 26
                    s = score - cost + (self.log[a][b][code] if (b, code) != (26, 26) else 0.0)
                    state = (26, 26) if code == 26 else (b, code)
                    if state not in new or s > new[state][0]:
                        new[state] = (s, out + x)
                if drop is not None and ((a, b) not in new or score - drop > new[a, b][0]):
                    new[a, b] = (score - drop, out)
            best, before = new, c
        return max((s + self.log[a][b][26], out) for (a, b), (s, out) in best.items())[1]


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the character trigrams of the words of all ``docs``."""
    table = np.full(256, 27, np.uint16)
    table[[ord(c) for c in SYMBOLS[:26]]] = range(26)
    table[[ord(c) for c in SYMBOLS[:26].upper()]] = range(26)
    table[:65] = 26

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(b" " + (text.as_py() or "").encode() + b" ", np.uint8)
                for at in range(0, len(data) - 2, 1 << 20):
                    c = table[data[at:at + (1 << 20) + 2]]
                    total += np.bincount(c[:-2] * np.uint16(_N * _N) + c[1:-1] * np.uint16(_N) + c[2:], minlength=_N ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(_N ** 3)
    for r in docs.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[r[0]] = r[1]
    return LanguageModel(counts)


def features(word: str) -> list[int]:
    return [zlib.crc32(f"{n}{word[:n]}".encode()) % BUCKETS for n in BEGINNINGS if len(word) > n] + [zlib.crc32(word.encode()) % BUCKETS]


class Restorer:
    """Splits a text into words, disguised ones restored."""

    def __init__(self, lm: LanguageModel):
        self.lm, self.known = lm, {}

    def word(self, raw: str) -> list[str]:
        if raw.isalpha() and not re.search(r"(.)\1\1", raw):
            return [raw]
        core = raw.strip(EDGE)
        if not DISGUISED.search(core):
            core = core.rstrip("!")
            return [core] if core.isalpha() else re.findall(r"[^\W\d_]+", core)
        return re.findall(r"[^\W\d_]+", self.lm.decode(core))

    def spaced_words(self, text: str) -> list[str]:
        """The words that are spelled out letter by letter in a lower-case text."""
        if not MAYBE_SPACED.search(text):
            return []
        return [w for span in SPACED.finditer(text) for w in re.findall(r"[^\W\d_]+", self.lm.decode(span.group()))]

    def words(self, text: str | None) -> set[str]:
        """The distinct words of the text in lower case, in their restored form."""
        text = (text or "").lower()
        out = set(self.spaced_words(text))
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for raw in set(text.split()):
            found = self.known.get(raw)
            if found is None:
                found = self.known[raw] = self.word(raw)
            out.update(found)
        return out


class Model:
    """A logistic model with few non-zero weights over word features."""

    def __init__(self, lm: LanguageModel, weights: dict[int, float], bias: float):
        self.lm, self.weights, self.bias = lm, weights, bias

    def scorer(self):
        """A function from a text to its score; made inside a task.

        Few words have any weight, so those known to have none are left out of
        a text's words at once.
        """
        restorer, weighty, neutral = Restorer(self.lm), {}, set()

        def weights_of(words: Iterable[str]) -> dict[str, float]:
            weights = {w: sum(self.weights.get(f, 0.0) for f in features(w)) for w in words}
            return {w: x for w, x in weights.items() if x}

        def score(text: str | None) -> float:
            text = (text or "").lower()
            found = weights_of(restorer.spaced_words(text))
            if len(neutral) + len(weighty) > KEPT_WORDS:
                neutral.clear()
                weighty.clear()
            for raw in set(text.split()) - neutral:
                known = weighty.get(raw)
                if known is None:
                    known = weights_of(restorer.word(raw))
                    if known:
                        weighty[raw] = known
                    else:
                        neutral.add(raw)
                found.update(known)
            total = self.bias + math.fsum(found.values())
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

        return score


def fit_weights(docs: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, penalty: float = 2e-3) -> tuple[dict[int, float], float]:
    """Logistic regression on feature counts with an absolute penalty, by
    accelerated proximal descent."""
    if len(set(toxic.tolist())) < 2:
        return {}, 20.0 * (bool(len(toxic)) and bool(toxic[0])) - 10.0
    seen, column = np.unique(np.concatenate(docs), return_inverse=True)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    often = np.bincount(column, minlength=len(seen))
    keep = (often >= 3)[column]
    seen, (row, column) = seen[often >= 3], (row[keep], (np.cumsum(often >= 3) - 1)[column[keep]])
    scale = 1 / np.sqrt(np.bincount(column, minlength=len(seen)) / len(docs) + 0.01)
    share = weight / weight.sum()
    w = v = np.zeros(len(seen))
    bias = math.log((share[toxic == 1].sum() + 1e-9) / (share[toxic == 0].sum() + 1e-9))
    rate = 0.02
    for step in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, (v * scale)[column], len(docs)), -30, 30)))
        error = share * (p - toxic)
        slope = np.bincount(column, error[row], len(seen)) * scale
        new = v - rate * 10 * slope
        new = np.sign(new) * np.maximum(0, np.abs(new) - rate * 10 * penalty)
        bias -= rate * 100 * error.sum()
        w, v = new, new + step / (step + 3) * (new - w)
    return {int(f): float(x) for f, x in zip(seen, w * scale, strict=True) if x}, float(bias)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Learn the language model from all ``docs`` (doc_id, text) and the weights
    from those that ``labels`` (doc_id, toxic) marks: about ``per_class`` of each
    label.

    Labels are chosen before they meet the texts, so their number is bounded,
    they can be broadcast, and no text is shuffled.  Null labels and ids are
    left out; repeated ones count once.
    """
    lm = fit_language_model(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(lm)
        for batch in batches:
            found = [np.array([f for w in restorer.words(t.as_py()) for f in features(w)], np.int32).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1), batch.column(2)], ["x", "toxic", "weight"])

    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").distinct()
    chosen = F.broadcast(class_sample(labels, "toxic", per_class))
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("text").cast("string"), F.col("toxic").cast("int"), "weight")
            .mapInArrow(run, "x binary, toxic int, weight double").collect())
    weights = fit_weights([np.frombuffer(r.x, np.int32) for r in rows] or [np.zeros(0, np.int32)],
                          np.array([r.toxic for r in rows], int), np.array([r.weight for r in rows]))
    return Model(lm, *weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 for the whole ``text``;
    null and empty texts get that of a text without known words.  A column
    named score in ``docs`` is replaced."""
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for text in texts:
            yield text.map(one)

    return docs.withColumn("score", of(F.col("text").cast("string")))

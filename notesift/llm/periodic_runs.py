"""Finds stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that spans several periods and that no neighbouring word extends.

Each word looks back at earlier occurrences.  One at distance q lengthens the
match on the diagonal q that the word before was on, and where a match ends it
is a run if it is long enough.  Comparing with every earlier occurrence would
take time with the square of a long text, so the diagonals are sparse: lags are
handled in bands that double, and for lags below g only sequences of g words
that occur again take part.  The latest earlier occurrence of such a sequence
is then the only lag that can be its smallest period, so a word is on at most
one diagonal per band, and most texts are done after a few bands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notesift.llm.common import text_slices

MIN_PERIODS = 4
MIN_WORDS = 6
#: Texts are handled together up to this many bytes, a longer one by itself.
BYTES_AT_ONCE = 8 << 20

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
                      T.StructField("collapsed", T.StringType())])


def _repeated(at: np.ndarray, key: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in ``at`` whose key occurs at least ``least`` times, with a
    number for each different key and the distance to its last place (0: none)."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    number, lag, keep = np.empty(len(key), np.int64), np.zeros(len(key), np.int64), np.empty(len(key), bool)
    ranked = np.cumsum(new) - 1
    number[order] = ranked
    keep[order] = np.bincount(ranked)[ranked] >= least
    later = np.flatnonzero(~new)
    lag[order[later]] = at[order[later]] - at[order[later - 1]]
    return at[keep], number[keep], lag[keep]


def periodic_runs(words: np.ndarray, text: np.ndarray, min_periods: int = MIN_PERIODS,
                  min_words: int = MIN_WORDS) -> np.ndarray:
    """The runs of texts laid end to end, as rows (start, length, period) in
    order of start, then period.

    ``words`` numbers the words and ``text`` the texts they belong to.  A run
    has at least ``min_words`` words and ``min_periods`` (3 or more) periods.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")
    found = [np.empty((0, 3), np.int64)]
    # Every word of a run occurs once in each period.
    at, number, _ = _repeated(np.arange(len(words)), text.astype(np.int64) * (words.max(initial=0) + 1) + words, min_periods)
    span, numbers = 1, np.empty(len(words) + 1, np.int64)
    while len(at):
        numbers.fill(-1)
        numbers[at] = number
        at = at[numbers[np.minimum(at + span, len(words))] >= 0]
        at, number, lag = _repeated(at, numbers[at] * (number.max() + 1) + numbers[at + span], 2)
        span *= 2
        band = (lag >= span // 2) & (lag < span)
        place, period = at[band], lag[band]
        ends = np.flatnonzero(np.diff(place, append=-2) != 1 | (np.diff(period, append=-1) != 0))
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
        q = period[starts]
        length = place[ends] - place[starts] + span + q
        runs = np.stack([place[starts] - q, length, q], axis=1)
        found.append(runs[length >= np.maximum(min_words, min_periods * q)])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _lists(text: np.ndarray, texts: int, values: pa.Array) -> pa.ListArray:
    """``values`` as one list for each text; ``text`` tells where each belongs."""
    ends = np.cumsum(np.bincount(text, minlength=texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _find_in(texts: pa.Array, min_periods: int, min_words: int) -> pa.StructArray:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = split.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(full), text[full.to_numpy(zero_copy_only=False)]
    n_words = np.bincount(text, minlength=len(texts))
    runs = periodic_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text, min_periods, min_words)
    start, length, period = runs.T
    owner = text[start]
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    kept = np.cumsum(change)[:len(words)] == 0
    first = np.cumsum(n_words) - n_words
    parts = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - first[owner], length, period)],
                                       names=RUN.names)
    collapsed = pc.binary_join(_lists(text[kept], len(texts), words.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), _lists(owner, len(texts), parts), collapsed],
                                      names=FOUND.names)


def find_runs(docs: DataFrame, text_col: str = "text", min_periods: int = MIN_PERIODS,
              min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of each text and the text without them.

    Words are what ASCII white space separates.  Adds n_words, runs (start:
    number of the first word from 0, length and period in words; by start, then
    period) and collapsed: the words joined by one space, without those that
    follow the first period of a run.  A null or empty text has no words, no
    runs and an empty collapsed text.  Rows are handled one by one, so repeated
    rows give repeated results; earlier columns of the added names are replaced.
    """
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_find_in(texts.slice(*part), min_periods, min_words) for part in text_slices(texts, BYTES_AT_ONCE)])

    found = F.arrow_udf(find, FOUND)
    plain = docs.select(F.col(text_col).cast("string").alias("_text"), "*").drop(*FOUND.names, "_found")
    return plain.withColumn("_found", found("_text")).select("*", "_found.*").drop("_text", "_found")

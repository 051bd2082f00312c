"""Groups the spelling variants of a corpus: rare words next to frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word of the vocabulary generates the words one deletion or one
replacement away and looks them up in Bloom filters, one for each word length,
that all tasks hold.  Only the few edits that may be words go on to an exact
join with the vocabulary, which removes the false positives.  A pair needs to be
found from one side only: the longer word deletes, and of two words of equal
length the one with the lower letter replaces it.

The filters have a fixed greatest size.  A vocabulary that outgrows it sends
more false positives to the join, and the result stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch, text_slices

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form must be this many times as frequent as the word.
RATIO = 5
BITS_PER_WORD = 16
MOST_FILTER_BYTES = 64 << 20
#: Letters of the words of one length that are handled together.
LETTERS_AT_ONCE = 1 << 16

# Every letter that a word can have is one byte in this encoding.
ENCODING = "latin-1"
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_BACK = pow(_STEP, -1, 1 << 64)
_LETTER = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


def latin_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Finds the runs of Latin letters (A to Z, a to z, U+00C0 to U+00FF).

    Returns the UTF-8 bytes of all texts with A to Z lower-cased, where each
    text starts (and the last one ends), and where each run starts and ends.
    """
    size = np.concatenate([[0], pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)]).cumsum()
    data = np.frombuffer(b"".join(s.as_buffer() for s in pc.fill_null(pc.ascii_lower(texts), "").cast("binary")), np.uint8)
    # These letters are one byte from a to z, or 0xC3 and one more byte.
    wide = data == 0xC3
    letter = (data >= 97) & (data <= 122) | wide
    letter[1:] |= wide[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[size] = True
    edge[1:-1] |= letter[1:] != letter[:-1]
    edge = np.flatnonzero(edge)
    inside = letter[edge[:-1]]
    return data, size, edge[:-1][inside], edge[1:][inside]


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all runs of Latin letters, A to Z lower-cased, that have
    ``min_letters`` and occur ``min_count`` times.  Null texts have none."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.column(0).slice(*rows) for batch in batches for rows in text_slices(batch.column(0))):
            data, _, start, end = latin_words(part)
            long = end - start >= min_letters
            start, end = start[long], end[long]
            change = np.zeros(len(data) + 1, np.int8)
            change[start] += 1
            change[end] -= 1
            ends = np.concatenate([[0], (end - start).cumsum()]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(data[change[:-1].cumsum(dtype=np.int8) > 0]))
            yield pa.RecordBatch.from_struct_array(words.value_counts()).rename_columns(["word", "n"])

    words = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(n: int, step: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [step] * n, np.uint64))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, letters as a matrix) of the words of each length."""
    coded = [w.encode(ENCODING) for w in words.to_pylist()]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        at_once = max(1, LETTERS_AT_ONCE // int(length))
        for i in range(0, len(rows), at_once):
            some = rows[i:i + at_once]
            yield some, np.frombuffer(b"".join([coded[r] for r in some]), np.uint8).reshape(len(some), length)


class EditFilters:
    """Blocked Bloom filters, one for each word length, of 64-bit blocks."""

    def __init__(self, lengths: dict[int, int], most_bytes: int = MOST_FILTER_BYTES):
        share = min(1.0, most_bytes * 8 / max(1, BITS_PER_WORD * sum(lengths.values())))
        self.size = {n: max(1, math.ceil(count * BITS_PER_WORD * share / 64)) for n, count in lengths.items()}
        self.first = dict(zip(self.size, np.cumsum([0, *self.size.values()]).tolist(), strict=False))
        self.blocks = np.zeros(sum(self.size.values()), np.uint64)

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, given by the sum of its letters, and its bits there."""
        h = sums ^ (sums >> np.uint64(32))
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        bits = np.zeros(len(h), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
        return ((h >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)).astype(np.int64) + self.first[length], bits

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        block, bits = self.place(sums, length)
        return (self.blocks[block] & bits) == bits

    def of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(block, bits) of each word."""
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                sums = (_LETTER[letters] * _powers(letters.shape[1] - 1, _STEP)).sum(axis=1, dtype=np.uint64)
                block, bits = self.place(sums, letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: EditFilters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, letters of an edit of that row's word) that may be words."""
    n, length = letters.shape
    power, back = _powers(length, _STEP), np.uint64(_BACK)
    parts = _LETTER[letters] * power[:length]
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    whole = before[:, -1]
    for i in range(length):
        if length - 1 in filters.size:
            # Deleting any letter of "ee" gives the same word; delete the last.
            rows = np.flatnonzero(letters[:, i] != letters[:, i + 1]) if i + 1 < length else np.arange(n)
            sums = before[rows, i] - parts[rows, i] + (whole[rows] - before[rows, i]) * back
            rows = rows[filters.may_hold(sums, length - 1)]
            yield rows, np.delete(letters[rows], i, axis=1)
        row, letter = np.nonzero(letters[:, i, None] < alphabet)
        held = filters.may_hold((whole - parts[:, i])[row] + (_LETTER[alphabet] * power[i])[letter], length)
        row, letter = row[held], letter[held]
        edited = letters[row]
        edited[:, i] = alphabet[letter]
        yield row, edited


def near_words(vocabulary: DataFrame, most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """(word, n, near, near_n) for each pair of near words, once, from the
    distinct words of ``vocabulary`` (word, n)."""
    spark = vocabulary.sparkSession
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.char_length("word")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect()
    alphabet = np.frombuffer("".join(sorted(r[0] for r in letters)).encode(ENCODING), np.uint8)
    filters = EditFilters(lengths, most_filter_bytes)
    filled = vocabulary.select("word").mapInArrow(filters.of, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(filters)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in _by_length(batch.column(0)):
                near: list[str] = []
                of: list[np.ndarray] = []
                for rows, edited in _edits(words, alphabet, shared.value):
                    found, size = edited.tobytes().decode(ENCODING), edited.shape[1]
                    near += [found[i:i + size] for i in range(0, len(found), size)]
                    of.append(at[rows])
                taken = pa.array(np.concatenate(of))
                yield pa.RecordBatch.from_arrays([*(c.take(taken) for c in batch.columns), pa.array(near, pa.string())],
                                                 ["word", "n", "near"])

    maybe = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    return maybe.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n")


def _roots(forms: DataFrame, longest: int, scratch: Scratch) -> DataFrame:
    """(word, root) from (word, form), following at most ``longest`` forms;
    every round doubles how far a root lies from its word."""
    roots = forms.select("word", F.col("form").alias("root"))
    for step in range(max(0, longest - 1).bit_length()):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.table(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
    return roots


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """Each word of the texts with the more frequent word it may be a variant of.

    Words are as in ``count_words``.  Returns word, form (its near word that
    occurs most often, the first in code-point order of equal ones, if ``ratio``
    times as often as the word; else null), root (the last form when forms are
    followed from word to word; the word itself without a form), n (how often
    the word occurs), n_near (how many near words it has) and form_n.  Other
    columns are ignored; repeated rows count each time; a table without words
    gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be greater than 1")
    scratch = Scratch(docs.sparkSession, "spelling-variants")
    vocabulary = scratch.table(count_words(docs, text_col, min_letters, min_count), "vocabulary")
    pairs = scratch.table(near_words(vocabulary), "pairs")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    close = -F.col("best.less") >= ratio * F.col("n")
    words = scratch.table(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(close, F.col("best.near")).alias("form"), F.when(close, -F.col("best.less")).alias("form_n")), "words")
    most = vocabulary.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    roots = _roots(words.where("form is not null"), math.ceil(math.log(max(most / min_count, 1), ratio)) + 1, scratch)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

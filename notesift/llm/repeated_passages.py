"""Removes every passage of a given length that occurs elsewhere in the corpus.

Equal strings of ``LENGTH`` bytes hold the same anchor: the 32 bytes in them
with the smallest hash.  Neighbouring strings with one anchor, on one side of
it, form a run; all of them hold the same 116 bytes.  Runs for which these
occur once are unique.  Whole runs that occur again are repeated as they are; only runs that differ at their ends, at the borders of a copy, are
compared string by string.  So few strings are ever shuffled, though each one
in the corpus is judged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch

LENGTH = 200
ANCHOR = 32
#: Strings that start at least so many bytes before their anchor are on its
#: left; SHARED bytes around the anchor are common to all on one side.
SIDE = (LENGTH - ANCHOR) // 2
SHARED = LENGTH - SIDE
#: Bytes of a text looked at together; positions must fit in 24 bits.
PART = 4_000_000
#: Rows found in many short texts leave a task together.
ROWS_AT_ONCE = 100_000

_RANDOM = np.random.default_rng(7).integers(1, 1 << 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _RANDOM[290]
    return h ^ (h >> np.uint64(29))


def string_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of so many bytes from every position."""
    size, by_size = 1, {1: _RANDOM[data]}
    while size * 2 <= LENGTH:
        h = by_size[size]
        by_size[size * 2] = _mixed(h[:len(h) - size] * _RANDOM[260 + size.bit_length()] + h[size:])
        size *= 2
    out = []
    for length in lengths:
        whole, at = None, 0
        for size in sorted(by_size, reverse=True):
            if length & size:
                part = by_size[size][at:at + len(data) - length + 1]
                whole = part if whole is None else whole * _RANDOM[280] + part
                at += size
        out.append(_mixed(whole))
    return out


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first, last, shared, run): first and last start of the strings of each
    run, the hash of the bytes they all hold and that of the whole run."""
    grams, shared, whole = string_hashes(data, ANCHOR, SHARED, LENGTH)
    n, width = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
    least = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:len(least) - size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size:width - size + n])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    left = anchor - np.arange(n) >= SIDE
    cut = np.flatnonzero((np.diff(anchor) != 0) | (left[1:] != left[:-1])) + 1
    first, last = np.r_[0, cut], np.r_[cut, n] - 1
    at = anchor[first]
    shape = ((last - first) * 256 + at - first).astype(np.uint64)
    run = _mixed(_mixed(whole[first] * _RANDOM[281] + whole[last]) + shape * _RANDOM[282])
    return first, last, shared[at - np.where(left[first], SIDE, 0)].view(np.int64), run.view(np.int64)


def _spans(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The (first, last) pairs of each row as an array."""
    ends, pairs = lists.offsets.to_numpy(), lists.values
    both = np.stack([pairs.field(0).to_numpy(zero_copy_only=False), pairs.field(1).to_numpy(zero_copy_only=False)], axis=1)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield both[a:b].astype(np.int64)


def _parts(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, max(0, len(data) - LENGTH + 1), PART):
        yield at, data[at:at + PART + LENGTH - 1]


def _together(found: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of the rows found in several texts, each (key, column, ...)."""
    texts, rows = [], 0

    def batch() -> pa.RecordBatch:
        keys, *columns = zip(*texts, strict=True)
        of = np.repeat(np.arange(len(keys)), [len(c) for c in columns[0]])
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(of)),
                                           *(pa.array(np.concatenate(c)) for c in columns)], names)

    for text in found:
        texts.append(text)
        rows += len(text[1])
        if rows >= ROWS_AT_ONCE:
            yield batch()
            texts, rows = [], 0
    if texts:
        yield batch()


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for at, part in _parts(data):
                    first, last, shared, run = runs(part)
                    yield key.as_py(), first + at, last + at, shared, run

    return _together(found(), ["key", "first", "last", "shared", "run"])


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each string in the runs listed with a text."""
    return _together(_listed_strings(batches), ["key", "first", "string"])


def _listed_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, text, listed in zip(batch.column(0), batch.column(1), _spans(batch.column(2)), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            wanted = np.zeros(len(data) + 1, np.int64)
            np.add.at(wanted, listed[:, 0], 1)
            np.add.at(wanted, listed[:, 1] + 1, -1)
            wanted = np.cumsum(wanted) > 0
            for at, part in _parts(data):
                (whole,) = string_hashes(part, LENGTH)
                here = np.flatnonzero(wanted[at:at + len(whole)])
                yield key.as_py(), here + at, whole[here].view(np.int64)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, removed = [], [np.zeros((0, 2), np.int64)]
        for text, spans in zip(batch.column(1), _spans(batch.column(2)), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, spans[:, 0], 1)
            np.add.at(depth, spans[:, 1] + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            kept = data[~gone].tobytes()
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
            rows.append((len(data), int(gone.sum()), len(edges), hashlib.sha256(kept).hexdigest(), kept))
            removed.append(edges)
        if rows:
            edges = np.concatenate(removed)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([len(e) for e in removed]), pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["start", "end"]))
            counted = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CUT_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counted, lists], names=_CUT_NAMES)


_CUT_NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"]
_CUT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each byte of the UTF-8 text that is
    covered by a string of 200 bytes which also starts anywhere else.

    Strings are judged on the texts as they come and never cross documents.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 (hex), kept (the remaining bytes) and spans (start, end of
    each removed run).  A null text is empty; repeated rows are copies of each
    other; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(data)).alias("key"), data.alias("data"))
    found = scratch.table(docs.where(F.length("data") >= LENGTH).select("key", "data").mapInArrow(
        _runs, "key binary, first long, last long, shared long, run long"), "runs")
    repeated = scratch.table(found.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared"), "shared")
    some = scratch.table(found.join(repeated, "shared", "left_semi"), "candidates")
    scratch.drop("runs")
    runs_of = scratch.table(some.groupBy("shared", "run").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("one")), "kinds")
    kinds = runs_of.groupBy("shared").agg(F.count("*").alias("kinds"))
    again = scratch.table(some.join(runs_of.join(kinds, "shared"), ["shared", "run"]), "again")
    for name in ("candidates", "kinds", "shared"):
        scratch.drop(name)
    # A run that occurs again may still be where another run's strings recur;
    # one copy of it stands for all.
    unclear = again.where((F.col("n") == 1) | ((F.col("kinds") > 1) & (F.col("one") == F.struct("key", "first"))))
    listed = unclear.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("listed"))
    texts = docs.select("key", "data").join(listed, "key").dropDuplicates(["key"])
    strings = scratch.table(texts.select("key", "data", "listed").mapInArrow(_strings, "key binary, first long, string long"), "strings")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = scratch.table(strings.join(twice, "string").select("key", "first", F.col("first").alias("last")), "single")
    scratch.drop("strings")
    spans = again.where("n > 1").select("key", "first", "last").union(single)
    spans = scratch.table(spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "spans")
    scratch.drop("again")
    return docs.join(spans, "key", "left").select("doc_id", "data", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, "
              "spans array<struct<start: long, end: long>>")

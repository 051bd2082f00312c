"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

Two 64-bit fingerprints with at most ``max_bits`` differing bits agree, but for
half as many, in one of two 31-bit halves.  The words of the Hamming code of
length 31 serve as anchors: every half lies within one bit of exactly one of
them, its home.  A fingerprint goes to its home and to every anchor that may be
the home of a half within the threshold, so each such pair meets at an anchor,
where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch, components, forest

HALF = 31
HASH_SEED = 42
CHUNK_WORDS = 50_000
COMPARED_AT_ONCE = 2_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles; 0 if it has no words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k, digest = min(shingle_words, len(words)), xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, total, CHUNK_WORDS):
        part = words[at:at + CHUNK_WORDS + k - 1]
        hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(k)), strict=False)],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist()))


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp): fp is the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def nearest_anchor(half: np.ndarray) -> np.ndarray:
    """The code word within one bit of each 31-bit value."""
    syndrome = np.zeros(half.shape, np.int64)
    for bit in range(HALF):
        syndrome ^= ((half >> bit) & 1) * (bit + 1)
    return half ^ np.where(syndrome > 0, np.int64(1) << np.maximum(syndrome - 1, 0), 0)


def _at_anchors(max_bits: int):
    """Rows (anchor, home, fp): once at home, and at each anchor within reach."""
    errors = np.array([sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(HALF), n)],
                      np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            for at in range(0, len(fp), 20_000):
                part = fp[at:at + 20_000]
                for which in (0, 1):
                    half = (part >> (HALF * which)) & ((1 << HALF) - 1)
                    near = np.sort(nearest_anchor(half[:, None] ^ errors), axis=1)
                    first = np.ones(near.shape, bool)
                    first[:, 1:] = near[:, 1:] != near[:, :-1]
                    row, _ = np.nonzero(first)
                    anchor = near[first]
                    home = anchor == nearest_anchor(half)[row]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor << 1 | which), pa.array(home), pa.array(part[row])], ["anchor", "home", "fp"])

    return run


def _close(home: np.ndarray, other: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between fingerprints at one anchor."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(home), COMPARED_AT_ONCE):
        for j in range(0, len(other), COMPARED_AT_ONCE):
            x, y = home[i:i + COMPARED_AT_ONCE], other[j:j + COMPARED_AT_ONCE]
            p, q = np.nonzero(np.bitwise_count((x[:, None] ^ y).view(np.uint64)) <= max_bits)
            if len(p):
                node, root = forest(x[p], y[q])
                a.append(node[node != root])
                b.append(root[node != root])
    return np.concatenate(a), np.concatenate(b)


def _compare(max_bits: int):
    """Links among rows sorted by anchor; an anchor may go on in the next batch."""
    def links(anchor, home, fp):
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(anchor)]
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            if home[s:e].any():
                yield _close(fp[s:e][home[s:e]], fp[s:e], max_bits)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is None:
                ready, held = held, None
            else:
                now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                now = now if held is None else [np.concatenate(x) for x in zip(held, now, strict=True)]
                if not len(now[0]):
                    continue
                cut = np.searchsorted(now[0], now[0][-1])
                ready, held = [x[:cut] for x in now], [x[cut:] for x in now]
            if ready is not None and len(ready[0]):
                found = list(links(*ready))
                if found:
                    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer bits.

    Takes ``docs`` (doc_id, text; other columns are ignored) and returns one
    row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id reachable by links, itself included.  Texts that are
    null, empty or white space have fingerprint zero and link like any other;
    a text shorter than a shingle is one shingle.  Equal fingerprints are
    compared once, however many documents share them.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.table(with_fingerprints(docs, shingle_words), "prints")
    classes = scratch.table(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "classes")
    edges = (classes.select("fp").mapInArrow(_at_anchors(max_bits), "anchor long, home boolean, fp long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(max_bits), "a long, b long"))
    linked = components(edges, scratch).withColumnsRenamed({"node": "fp", "component": "root"})
    linked = linked.join(classes, "fp")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    linked = linked.join(least, "root").select("fp", "least")
    of_class = classes.join(linked, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return prints.join(of_class, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""A file format for token ids with fast access to single documents.

A store is a folder of two Parquet tables, so it lies wherever Spark can write:

* ``blocks``: runs of documents in ascending order.  ``frames`` holds one
  zstandard frame per document; ``ends`` is the index of where each frame ends.
* ``dictionary``: the zstandard dictionary all frames share, with its hash.
  Short documents compress well only with it; each block names it by its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notesift.llm.common import bounded_sample
from notesift.llm.tokens import ID_BYTES, read_tokenizer, word_encoder

END_ID = 1
LEVEL = 3
DICTIONARY_BYTES = 64 * 1024
#: The dictionary learns from at most so many documents and ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2_000, 2_048
BLOCK_BYTES = 1 << 20
CHARS_PER_TASK = 48_000_000

BLOCKS = ("shard long, block long, before long, dictionary_hash string, doc_ids array<long>, n_tokens array<long>, "
          "ends array<long>, frames binary")
_BLOCKS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("before", pa.int64()), ("dictionary_hash", pa.string()),
                     ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                     ("ends", pa.list_(pa.int64())), ("frames", pa.binary())])


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary from serialized id arrays; from too few of them
    for training, their own bytes serve as one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def _write(tokenizer_json: str, dictionary: bytes, end_id: int):
    import zstandard

    digest = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json), end_id.to_bytes(ID_BYTES, "little")
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        docs, counts, ends, frames, size = [], [], [], [], 0

        def full() -> pa.RecordBatch:
            row = [shard, block, before, digest, docs, counts, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], t.type) for x, t in zip(row, _BLOCKS, strict=True)], schema=_BLOCKS)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                frames.append(pack.compress(ids))
                size += len(frames[-1])
                docs.append(doc.as_py())
                counts.append(len(ids) // ID_BYTES)
                ends.append(size)
                if size >= BLOCK_BYTES:
                    yield full()
                    block, before = block + 1, before + sum(counts)
                    docs, counts, ends, frames, size = [], [], [], [], 0
        if docs:
            yield full()

    return run


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` (doc_id, text; other columns are ignored) into a new
    store at ``path``, in ascending doc_id order, nulls first; null texts are
    empty, each document gets ``end_id``, and repeated rows are kept."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokenizer_json = read_tokenizer(tokenizer)

    def serialized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([encode(t.as_py())[:SAMPLE_IDS * ID_BYTES] for t in batch.column(1)], pa.binary())], ["ids"])

    sample = bounded_sample(docs, SAMPLE_DOCUMENTS).mapInArrow(serialized, "ids binary").where("length(ids) > 0")
    dictionary = train_dictionary([bytes(r.ids) for r in sample.collect()])
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "hash string, content binary").write.parquet(
        f"{path}/dictionary")
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    (docs.repartitionByRange(1 + chars // CHARS_PER_TASK, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(tokenizer_json, dictionary, end_id), BLOCKS).write.option("compression", "none")
     .parquet(f"{path}/blocks"))


def frame(block, at: int) -> bytes:
    """The compressed frame of the document at an index of a block row."""
    return block["frames"][block["ends"][at - 1] if at else 0:block["ends"][at]]


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before
    it in the store), n_tokens and ids (little-endian 32-bit)."""
    import zstandard

    dictionaries = {r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for h, d in dictionaries.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                reader = readers[block["dictionary_hash"]]
                starts = block["before"] + block["shard_start"] + np.cumsum([0, *block["n_tokens"][:-1]])
                ids = [reader.decompress(frame(block, k)) for k in range(len(block["ends"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(block["n_tokens"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")

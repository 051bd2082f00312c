"""Helpers shared by the corpus operators: scratch tables, folds, components."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notesift.session import shared_dir

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS) == 0


class Scratch:
    """Intermediate tables of one job, in a new folder under the shared folder.

    A written table survives the loss of any executor and cuts the lineage, so
    a later failure never repeats the work before it or gives other rows.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/notesift/scratch/{job}-{uuid.uuid4().hex}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        schema = df.schema
        del df
        self._release()
        return self.spark.read.schema(schema).parquet(path)

    def _release(self) -> None:
        """Let Spark delete the shuffle files of work that is written now.

        It does so when the driver's garbage collection finds them unused,
        which otherwise may be long after the disks are full.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> list[tuple[int, int]]:
    """(first row, number of rows) of slices of about ``most_bytes`` each; a
    longer text has one of its own.  Without rows there is one empty slice."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    cuts = np.flatnonzero(np.diff(size // most_bytes, prepend=0)).tolist()
    edges = sorted({0, *cuts, len(texts)})
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)] or [(0, 0)]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) for the edges ``a[i] - b[i]``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a star per component."""
    for batch in batches:
        if batch.num_rows:
            node, root = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            keep = node != root
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(root[keep])], ["u", "v"])


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long), where
    component is the smallest node reachable.

    Alternates large-star and small-star steps until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph.  Each
    task first contracts its own edges.  The minimum of a node's neighbours is
    pre-aggregated and joined back, so a hub's neighbours never have to meet
    in one task.
    """
    def contracted(df: DataFrame) -> DataFrame:
        return df.mapInArrow(_contract, "u long, v long").distinct()

    current = scratch.table(contracted(edges.select("a", "b").where("a <> b")), "edges-0")
    before = None
    for step in range(1, 200):
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u <> v"))
        current = scratch.table(contracted(small), f"edges-{step}")
        scratch.drop(f"edges-{step - 1}")
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.union(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).groupBy(
        "node").agg(F.min("component").alias("component"))


def bounded_sample(docs: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``docs``, spread evenly and the same in every run.

    Finds the bound on the hashed key first, so only chosen rows' other
    columns are read.
    """
    order = F.xxhash64(key)
    last = docs.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return docs.where(order <= F.lit(last))


def class_sample(docs: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each value of ``label`` (all, where there are
    fewer), chosen by the hashed key, with the ``weight`` each row stands for."""
    counts = {r[0]: r[1] for r in docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return docs.where("false").withColumn("weight", F.lit(1.0))
    shares = F.create_map(*(F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_class / n))))
    share = shares[F.col(label)]
    return docs.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).withColumn(
        "weight", 1 / share)

"""Near-duplicate embeddings by search in robust-pruned neighbour graphs.

Vectors go to the cells of their nearest centroids, several each, so that close
ones meet.  A task builds flat graphs on overlapping clusters of its cell,
unites their adjacency lists and searches them from the clusters' medoids: a
greedy walk to the query's surroundings, then outwards while vectors in range
turn up.  Links found are verified in double precision, and a brute-force audit
of some vectors widens the overlap where recall is short.  Where the widest is
still short, as in a dense group that scatters over many cells, every vector is
compared with every other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notesift.llm.common import Scratch, bounded_sample, components, forest

#: Vectors per cell aimed at, and the most that one task holds of one side.
CELL, BLOCK = 700, 1_000
SAMPLE, MOST_CELLS = 20_000, 4_000
OVERLAPS = (3, 6, 12)
CLUSTER, NEIGHBOURS, SLACK = 250, 12, 1.2
BEAM = 8
AUDITED, RECALL = 200, 0.95
PAIRS_AT_ONCE = 1_000_000
#: Numbers in a packed block of vectors, and the most files of such blocks.
PACKED_VALUES, PACKED_FILES = 400_000, 64


def centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly spread starts."""
    c = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(x @ c.T, axis=1)
        total = np.zeros_like(c)
        np.add.at(total, nearest, x)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        c = np.where(size > 0, total / np.maximum(size, 1e-12), c)
    return c


def pruned(near: np.ndarray, order: np.ndarray) -> list[int]:
    """Robust pruning of candidates in order of nearness to a point: one goes if
    a kept one is clearly closer to it than the point is.  ``near[i, j]`` is the
    distance between candidates; the last row is that to the point."""
    kept: list[int] = []
    alive = np.ones(len(order), bool)
    for i in range(len(order)):
        if alive[i]:
            kept.append(int(order[i]))
            if len(kept) == NEIGHBOURS:
                break
            alive &= SLACK * near[i] > near[-1]
    return kept


def build(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adjacency lists (padded with the node itself), the medoids of the
    clusters, and for each node the medoid to start from."""
    c = centroids(x, -(-len(x) // CLUSTER))
    to_center = x @ c.T
    member = np.argsort(-to_center, axis=1)[:, :2]
    lists: list[set[int]] = [set() for _ in x]
    medoids = np.zeros(len(c), int)
    for k in range(len(c)):
        nodes = np.flatnonzero((member == k).any(axis=1))
        if not len(nodes):
            continue
        medoids[k] = nodes[np.argmax(to_center[nodes, k])]
        distance = np.maximum(0, 1 - x[nodes] @ x[nodes].T)
        order = np.argsort(distance, axis=1)[:, :4 * NEIGHBOURS]
        for i, row in enumerate(order):
            row = row[row != i]
            for j in pruned(distance[np.ix_(np.append(row, i), row)], row):
                lists[nodes[i]].add(nodes[j])
                lists[nodes[j]].add(nodes[i])
    width = max(1, *map(len, lists))
    graph = np.array([[*sorted(near), *[i] * (width - len(near))] for i, near in enumerate(lists)], int).reshape(len(x), width)
    return graph, medoids, medoids[member[:, 0]]


def search(x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of unit vectors found with a cosine of at least ``least``."""
    graph, medoids, start = build(x)
    n = len(x)
    near = np.full((n, n), -2, np.float32)
    open_ = np.zeros((n, n), bool)

    def visit(q: np.ndarray, node: np.ndarray) -> None:
        new = near[q, node] == -2
        q, node = q[new], node[new]
        near[q, node] = np.einsum("ij,ij->i", x[q], x[node])
        open_[q, node] = True

    visit(np.arange(n), start)
    for m in medoids[:BEAM]:
        visit(np.arange(n), np.full(n, m))
    while True:
        beam = np.partition(near, max(0, n - BEAM), axis=1)[:, max(0, n - BEAM)]
        q, node = np.nonzero(open_ & (near >= np.minimum(beam, np.float32(least - 1e-5))[:, None]))
        if not len(q):
            break
        open_[q, node] = False
        step = max(1, PAIRS_AT_ONCE // graph.shape[1])
        for at in range(0, len(q), step):
            part = slice(at, at + step)
            visit(np.repeat(q[part], graph.shape[1]), graph[node[part]].ravel())
    found = near >= least - 1e-5
    q, node = np.nonzero(np.triu(found | found.T, 1))
    exact = np.concatenate([np.einsum("ij,ij->i", x[q[at:at + PAIRS_AT_ONCE]], x[node[at:at + PAIRS_AT_ONCE]])
                            for at in range(0, len(q), PAIRS_AT_ONCE)] or [np.zeros(0)])
    return q[exact >= least], node[exact >= least]


def _unit(column: pa.Array | pd.Series, size: int) -> np.ndarray:
    x = np.array([np.pad(np.asarray(v, float), (0, size - len(v))) for v in column]).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(classes: DataFrame, centers: np.ndarray, size: int, overlap: int) -> DataFrame:
    """Each vector with its nearest cells."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(batch.column(2).to_pandas(), size) @ centers.T
                cells = np.sort(np.argsort(-x, axis=1)[:, :overlap], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))],
                                                 ["id", "n", "embedding", "cells"])

    return classes.select("id", "n", "embedding").mapInArrow(run, "id long, n long, embedding array<double>, cells array<long>")


def _links(classes: DataFrame, centers: np.ndarray, size: int, overlap: int, least: float) -> DataFrame:
    """Rows (a, links) with numbers of linked vectors, and (a, b) of a forest."""
    rows = _cells(classes, centers, size, overlap).withColumn("cell", F.explode("cells"))
    blocks = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = rows.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # Two blocks of a cell meet in one task, so no task holds a whole large cell.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        cell, i, j = key
        pdf = pdf.sort_values("id")
        x, ids, n, block = _unit(pdf.embedding, size), pdf.id.to_numpy(), pdf.n.to_numpy(), pdf.block.to_numpy()
        p, q = search(x, least)
        # A pair that meets in several cells or tasks counts in the first only.
        cells = np.array(pdf.cells.tolist())
        keep = (_first_shared(cells, p, q) == cell) & ((block[p] != block[q]) | (i == j))
        p, q = p[keep], q[keep]
        links = np.bincount(p, n[q], len(ids)) + np.bincount(q, n[p], len(ids))
        node, root = forest(ids[p], ids[q])
        some = links > 0
        return pd.DataFrame({"a": np.concatenate([ids[some], node]), "b": np.concatenate([ids[some], root]),
                             "links": np.concatenate([links[some], np.zeros(len(node))]).astype(np.int64)})

    return rows.select("cell", "i", "j", "id", "n", "block", "cells", "embedding").groupBy("cell", "i", "j").applyInPandas(
        run, "a long, b long, links long")


def _first_shared(cells: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The smallest cell that both rows of each pair are in."""
    out = np.full(len(p), np.iinfo(np.int64).max)
    for a in range(cells.shape[1]):
        shared = (cells[p, a][:, None] == cells[q]).any(axis=1)
        out = np.minimum(out, np.where(shared, cells[p, a], out))
    return out


def _merged(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node of the edges ``a[i] - b[i]`` once: node, component, links of ``a``."""
    node, root = forest(a, b)
    return node, root, np.bincount(np.searchsorted(node, a), links, len(node)).astype(np.int64)


def _compared(x: np.ndarray, y: np.ndarray, ids: np.ndarray, others: np.ndarray, n: np.ndarray, m: np.ndarray,
              least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links between the rows of ``x`` and ``y``, as ``_merged`` gives them;
    those within one block where ``ids`` and ``others`` are the same."""
    same = np.array_equal(ids, others)
    links, back = np.zeros(len(x)), np.zeros(len(y))
    node = np.concatenate([ids, others])
    label = np.arange(len(node))
    step = max(1, PAIRS_AT_ONCE // len(y))
    for at in range(0, len(x), step):
        p, q = np.nonzero(x[at:at + step] @ y.T >= least)
        p += at
        if same:
            p, q = p[p < q], q[p < q]
        links += np.bincount(p, m[q], len(x))
        back += np.bincount(q, n[p], len(y))
        u, v = label[p], label[len(x) + q]
        ends, root = forest(u[u != v], v[u != v])
        to = np.arange(len(node))
        to[ends] = root
        label = to[label]
    links = np.concatenate([links, back])
    some = links > 0
    return _merged(node[some], node[label[some]], links[some])


def _all_links(classes: DataFrame, scratch: Scratch, count: int, size: int, least: float) -> DataFrame:
    """What ``_links`` gives, from comparing all pairs of vectors.

    Packed blocks meet in a Cartesian product, which shuffles no copies.
    """
    blocks = -(-count * size // PACKED_VALUES)

    def pack(key, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": [key[0]], "ids": [pdf.id.to_numpy().tobytes()], "n": [pdf.n.to_numpy().tobytes()],
                             "x": [_unit(pdf.embedding, size).tobytes()]})

    packed = scratch.table(
        classes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition(min(blocks, PACKED_FILES), "block")
        .groupBy("block").applyInPandas(pack, "i long, ids binary, n binary, x binary"), "packed")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for _, ids, n, x, _, others, m, y in zip(*batch.columns, strict=True):
                ids, n, others, m = (np.frombuffer(c.as_buffer(), np.int64) for c in (ids, n, others, m))
                x, y = (np.frombuffer(c.as_buffer()).reshape(-1, size) for c in (x, y))
                found = _compared(x, y, ids, others, n, m, least)
                held = _merged(*(np.concatenate(c) for c in zip(held, found, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], ["a", "b", "links"])

    other = packed.toDF("j", "others", "m", "y")
    return packed.crossJoin(other).where("i <= j").mapInArrow(run, "a long, b long, links long")


def audit(classes: DataFrame, links: DataFrame, size: int, least: float) -> float:
    """The share of the links of some vectors, found by brute force, that
    ``links`` has."""
    some = bounded_sample(classes, AUDITED, "id").select("id", "embedding").toPandas()
    if not len(some):
        return 1.0
    queries, ids = _unit(some.embedding, size), some.id.to_numpy()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                hit = _unit(batch.column(2).to_pandas(), size) @ queries.T >= least
                hit &= batch.column(0).to_numpy()[:, None] != ids
                total += hit.T @ batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["a", "true"])

    true = classes.select("id", "n", "embedding").mapInArrow(run, "a long, true long").groupBy("a").agg(F.sum("true").alias("true"))
    found = links.groupBy("a").agg(F.sum("links").alias("links"))
    both = true.join(found, "a", "left").agg(F.sum("true"), F.sum(F.coalesce("links", F.lit(0)))).first()
    return both[1] / both[0] if both[0] else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) with a cosine of ``least`` or more.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable by links, itself
    included) and kept (whether that is the vector itself).  Null and zero
    vectors and those with null or non-finite components link with nothing;
    shorter vectors are padded with zeros.  Equal vectors are compared once.
    Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    e = F.col("embedding")
    usable = (F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(e, lambda v: v != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), e.cast("array<double>").alias("embedding"))
    rows = rows.withColumn("class", F.when(usable, F.sha2(F.to_json(F.struct("embedding")), 256)))
    classes = scratch.table(rows.where("class is not null and vec_id is not null").groupBy("class").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("embedding").alias("embedding")), "classes")
    count, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    result = None
    if count:
        sample = _unit(bounded_sample(classes, SAMPLE, "id").select("embedding").toPandas().embedding, size)
        centers = centroids(sample, min(MOST_CELLS, -(-count // CELL)))
        for overlap in OVERLAPS:
            result = scratch.table(_links(classes, centers, size, overlap, least), f"links-{overlap}")
            if audit(classes, result, size, least) >= RECALL:
                break
        else:
            result = scratch.table(_all_links(classes, scratch, count, size, least), "links-all")
        found = result.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        reached = components(result.where("a <> b").select("a", "b"), scratch).withColumnRenamed("node", "id")
        classes = classes.join(found, "id", "left").join(reached, "id", "left").select(
            "class", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    else:
        classes = classes.select("class", F.col("n").alias("n_links"), F.col("id").alias("component_id"))
    return rows.select("vec_id", "class").join(classes, "class", "left").select(
        "vec_id", F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

"""Training: split, class weights, folds, logistic regression and the search.

The classifier minimises ``0.5 * |w|^2 + C * sum(weight * logloss)`` with an
unpenalised intercept (see ``linear_fits``).

The vocabulary is a table that numbers its terms, and notes get their sparse
vectors by joining it.  Most n-grams only ever occur together with a longer or
shorter one; such terms share a number and are fitted as one.  The driver holds
the fitted coefficients only, one for each number.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.text import md5_bucket
from . import linear_fits as fits
from .features import term_counts
from .sizing import broadcast_if_small

SPLIT_SEED = 4
TEST_SIZE = 0.3
N_FOLDS = 5
GRID_C = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
GRID_WEIGHTS = ("none", "balanced")
ROWS_PER_FIT_PARTITION = 500


# -- splitting and weighting -----------------------------------------------

def with_split_hash(df: DataFrame, seed: int = SPLIT_SEED, key_cols=("pt_id", "text"),
                    out_col: str = "h") -> DataFrame:
    """h = first eight hex digits of md5('<seed>:<key parts>') as an integer."""
    return df.withColumn(out_col, md5_bucket(F.lit(str(seed)), *key_cols))


def split_train_test(df: DataFrame, seed: int = SPLIT_SEED, test_size: float = TEST_SIZE,
                     key_cols=("pt_id", "text"), keep_hash: bool = False) -> DataFrame:
    """Adds ``split`` = 'test' when the row's hash falls under test_size of
    the hash range, else 'train'.  Identical rows fall on the same side."""
    out = with_split_hash(df, seed, key_cols, "_h")
    out = out.withColumn("split", F.when(F.col("_h") < F.lit(test_size * 2.0 ** 32), "test").otherwise("train"))
    return out.withColumnRenamed("_h", "h") if keep_hash else out.drop("_h")


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """``(mode, label, n_rows, weight)``: 'none' weighs every row 1, and
    'balanced' weighs class c by n / (2 * n_c)."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"),
                       F.count(F.lit(1)).alias("n"))
    rows = []
    for mode in GRID_WEIGHTS:
        for c in (0, 1):
            n_c = F.col(f"n{c}")
            weight = F.lit(1.0) if mode == "none" else F.try_divide(F.col("n").cast("double"), n_c * 2.0)
            rows.append(F.struct(F.lit(mode).alias("mode"), F.lit(c).cast("int").alias("label"),
                                 n_c.cast("long").alias("n_rows"), weight.cast("double").alias("weight")))
    return counts.select(F.inline(F.array(*rows)))


# -- folds -----------------------------------------------------------------

def grouped_row_number(df: DataFrame, group_cols, order_cols, out_col: str = "row_index",
                       partitions: int | None = None) -> DataFrame:
    """0-based row number within each group in ``order_cols`` order, without
    sending a whole group to one task.

    Rows are range-partitioned on (group, order); each task numbers its own
    rows, and a small table of per-task counts (groups x tasks rows) gives
    every task its offset.  Exact for any group size."""
    groups, order = list(group_cols), list(order_cols)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *groups, *order)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", *groups).orderBy(*order)) - 1)
    counts = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        before.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Bounded by (number of groups) x (number of range partitions).
    offsets = F.broadcast(offsets.select(*groups, "_part", "_offset"))
    joined = local.join(offsets, [*groups, "_part"])
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_part", "_local", "_offset")


def assign_folds(train: DataFrame, k: int = N_FOLDS, label: str = "label", hash_col: str = "h") -> DataFrame:
    """fold = (row number within the label, ordered by hash) mod k."""
    numbered = grouped_row_number(train, [label], [hash_col], "_rn")
    return numbered.withColumn("fold", (F.col("_rn") % k).cast("int")).drop("_rn")


# -- vectors -----------------------------------------------------------------

def number_terms(vocab: DataFrame) -> DataFrame:
    """Adds ``term_id``, from 0 in the terms' code-point order."""
    return grouped_row_number(vocab, [], ["term"], "term_id").withColumn("term_id", F.col("term_id").cast("int"))


def group_terms(docs: DataFrame, vocab: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Adds ``term_id``, which terms share that occur in the same notes, equally
    often in each, ``first_term`` of these and their number ``n_together``.

    Such terms have equal weights in every note, so the minimum gives them equal
    coefficients.  One column with ``sqrt(n_together)`` times their weight stands
    for them all: lengths, penalty and margins stay the same, and each of the terms
    has the column's coefficient divided by that root."""
    lists = docs.filter(F.size(terms_col) > 0).withColumn("_digest", F.sha2(F.to_json(terms_col), 256))
    lists = lists.select("_digest", terms_col).dropDuplicates(["_digest"])
    where = term_counts(lists, ["_digest"], terms_col).groupBy("term").agg(
        F.bit_xor(F.xxhash64("_digest", "tf")).alias("_a"), F.bit_xor(F.xxhash64("tf", "_digest")).alias("_b"))
    groups = vocab.join(where, "term").groupBy("_a", "_b").agg(
        F.array_sort(F.collect_list(F.struct("term", "doc_freq", "idf"))).alias("_terms"))
    numbered = number_terms(groups.select(F.col("_terms")[0]["term"].alias("term"), "_terms"))
    return numbered.select(F.col("term").alias("first_term"), "term_id", F.size("_terms").alias("n_together"), F.inline("_terms"))


def columns_of(grouped: DataFrame) -> DataFrame:
    """The vocabulary to ``vectorize`` with: a term for each group."""
    weight = F.col("idf") * F.sqrt("n_together")
    return grouped.filter("term = first_term").select("term", "term_id", weight.alias("idf"))


def vectorize(df: DataFrame, vocab: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Adds ``term_ids`` (ascending) and ``weights``: tf * idf over the numbered
    vocabulary, L2-normalised; both are empty for a note without its terms.

    Each distinct list of terms is joined to the vocabulary once, and comes back
    to its notes by a digest."""
    keyed = df.withColumn("_digest", F.when(F.size(terms_col) > 0, F.sha2(F.to_json(terms_col), 256)))
    distinct = keyed.filter(F.col("_digest").isNotNull()).select("_digest", terms_col).dropDuplicates(["_digest"])
    found = term_counts(distinct, ["_digest"], terms_col).join(
        broadcast_if_small(vocab.select("term", "term_id", "idf")), "term")
    entries = found.groupBy("_digest").agg(F.array_sort(F.collect_list(
        F.struct("term_id", (F.col("tf") * F.col("idf")).alias("weight")))).alias("_entries"))
    norm = F.sqrt(F.aggregate("_entries", F.lit(0.0), lambda total, e: total + e["weight"] * e["weight"]))
    vectors = entries.withColumn("_norm", norm).select(
        "_digest", F.col("_entries.term_id").alias("term_ids"),
        F.transform("_entries", lambda e: e["weight"] / F.col("_norm")).alias("weights"))
    joined = keyed.join(vectors, "_digest", "left").drop("_digest")
    return (joined.withColumn("term_ids", F.coalesce("term_ids", F.array().cast("array<int>")))
            .withColumn("weights", F.coalesce("weights", F.array().cast("array<double>"))))


# -- fitting -----------------------------------------------------------------

def sized_for_fitting(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Repartition training vectors to about ``rows_per_partition`` rows each, but
    at most one partition per core, as each adds up a gradient of its own."""
    wanted = -(-df.count() // rows_per_partition)
    return df.repartition(max(1, min(wanted, df.sparkSession.sparkContext.defaultParallelism)))


@dataclass
class FittedLinear:
    coefficients: np.ndarray
    intercept: float
    C: float
    class_weight: str


def weights_from_counts(counts: dict[int, int], mode: str) -> tuple[float, float]:
    """Weights of classes 0 and 1 from their sizes: 1, or n / (2 * n_c) when balanced."""
    if mode == "none":
        return 1.0, 1.0
    n = sum(counts.values())
    return tuple(n / (2.0 * counts[c]) if counts.get(c) else 0.0 for c in (0, 1))


def fit_classifier(train: DataFrame, n_terms: int, C: float = 1.0, class_weight: str = "none",
                   class_counts: dict[int, int] | None = None, start: np.ndarray | None = None) -> FittedLinear:
    """Binary L2 logistic regression with an intercept (see module docstring).

    ``class_counts`` (rows per label of ``train``), when known, saves a job,
    and coefficients to ``start`` from save steps."""
    if class_counts is None:
        class_counts = {r[0]: r[1] for r in train.groupBy("label").count().collect()}
    if not sum(class_counts.values()):
        raise ValueError("no training rows")
    fit = fits.Fit(C, weights_from_counts(class_counts, class_weight))
    with fits.Rows(train.withColumn("fold", F.lit(0))) as rows:
        fitted = fits.fit_all(rows, [fit], n_terms, start=start)[:, 0]
    return FittedLinear(fitted[:-1], float(fitted[-1]), C, class_weight)


def grid_candidates(Cs=GRID_C, weights=GRID_WEIGHTS):
    return list(itertools.product(Cs, weights))

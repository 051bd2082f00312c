"""Term counts, vocabulary, TF-IDF weights and linear scores.

Features exist in two forms that agree: a long table ``(key..., term,
weight)``, which has no size limit and joins the vocabulary like any other
table, and numbered sparse vectors for fitting (see ``model``).

Term frequencies are counted inside each row (sort the note's terms, then
measure runs of equal terms), so counting needs no shuffle at all: a note's
terms never leave its task.  The vocabulary join is a broadcast when the
vocabulary is proven small, and per-note sums then reuse the input's
partitioning.

IDF is the smoothed form ``ln((1 + n) / (1 + df)) + 1``, where ``n`` counts
every document, those without terms included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.text import explode_values
from .sizing import broadcast_if_small


def term_frequencies(terms_sorted: str) -> Column:
    """Array of ``struct(term, tf)`` from a column holding a sorted term array."""
    s = F.col(terms_sorted)
    n = F.size(s)
    starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                      lambda i: (i <= n) & ((i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1))))))
    return starts


def with_term_counts(df: DataFrame, terms_col: str = "terms", out_col: str = "term_counts") -> DataFrame:
    """Adds ``array<struct<term string, tf bigint>>`` (distinct terms, sorted),
    computed within the row.  NULL terms give NULL."""
    sorted_col, starts_col = "_terms_sorted", "_run_starts"
    out = df.withColumn(sorted_col, F.array_sort(terms_col))
    out = out.withColumn(starts_col, term_frequencies(sorted_col))
    s, st = F.col(sorted_col), F.col(starts_col)
    n_st, n = F.size(st), F.size(s)
    counts = F.transform(st, lambda start, j: F.struct(
        F.element_at(s, start).alias("term"),
        (F.when(j + 1 < n_st, F.element_at(st, F.least(j + 2, n_st))).otherwise(n + 1) - start)
        .cast("long").alias("tf")))
    counts = F.when(s.isNull(), F.lit(None)).otherwise(counts)
    return out.withColumn(out_col, counts).drop(sorted_col, starts_col)


def term_counts(df: DataFrame, key_cols, terms_col: str = "terms") -> DataFrame:
    """Long table ``(key..., term, tf)``: one row per note and distinct term.
    Notes without terms give no rows."""
    keys = list(key_cols)
    counted = with_term_counts(df.select(*keys, terms_col), terms_col, "_tc")
    # inline_outer: an inner generator would push an inferred filter on the
    # array below its definition (see functions.text.explode_values).
    return counted.select(*keys, F.inline_outer("_tc")).filter(F.col("term").isNotNull())


def fit_vocabulary(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``(term, doc_freq, idf)`` for every term of every document.

    Document frequency is a map-side-combined count of distinct terms per
    document, so a term found in every note costs one row per task, not one
    per note."""
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    exploded = explode_values(docs, [], F.array_distinct(terms_col), "term")
    vocab = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return vocab.withColumn("idf", idf)


# Above this many kept terms the top-k is not held in per-task buffers.
TOP_K_IN_MEMORY = 1_000_000


def prune_vocabulary(vocab: DataFrame, min_df: int = 2, max_terms: int | None = 50000) -> DataFrame:
    """Keep terms with ``doc_freq >= min_df``; of those, the ``max_terms`` with
    the highest document frequency, ties by term (code-point order).  ``rank``
    numbers the kept terms from 1; idf keeps its unpruned value.

    The top-k is a global sort with a limit, which Spark runs as a per-task
    top-k followed by one merge of ``max_terms`` rows per task."""
    kept = vocab.filter(F.col("doc_freq") >= min_df)
    if max_terms is None or max_terms > TOP_K_IN_MEMORY:
        # No cap, or one too large for a per-task top-k buffer: an exact rank
        # from range partitions, without a single-task window.
        from .model import grouped_row_number
        keyed = kept.withColumn("_neg_df", -F.col("doc_freq"))
        ranked = grouped_row_number(keyed, [], ["_neg_df", "term"], "_rn")
        ranked = ranked.select("term", "doc_freq", "idf", (F.col("_rn") + 1).cast("int").alias("rank"))
        return ranked if max_terms is None else ranked.filter(F.col("rank") <= max_terms)
    ordered = kept.orderBy(F.col("doc_freq").desc(), F.col("term").asc()).limit(max_terms)
    ranked = ordered.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("doc_freq").desc(), F.col("term").asc())).cast("int"))
    return ranked.select("term", "doc_freq", "idf", "rank")


def _vocab_lookup(vocab: DataFrame, with_coef: bool) -> DataFrame:
    cols = [F.col("term"), F.col("idf").cast("double").alias("idf")]
    if with_coef:
        cols.append(F.col("coef").cast("double").alias("coef"))
    return vocab.select(*cols)


def tfidf(df: DataFrame, key_cols, vocab: DataFrame, terms_col: str = "terms",
          max_broadcast_rows: int | None = None) -> DataFrame:
    """Long table ``(key..., term, weight)``: tf * idf over vocabulary terms,
    L2-normalised per note.  Terms outside the vocabulary are ignored and do
    not enter the norm; a note with none gives no rows."""
    keys = list(key_cols)
    counts = term_counts(df, keys, terms_col)
    lookup = _vocab_lookup(vocab, with_coef=False)
    lookup = broadcast_if_small(lookup, **({"max_rows": max_broadcast_rows} if max_broadcast_rows else {}))
    raw = counts.join(lookup, "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", (F.col("_w") / norm).alias("weight"))


def linear_margin(df: DataFrame, key_cols, model_terms: DataFrame, intercept,
                  terms_col: str = "terms") -> DataFrame:
    """``(key..., margin)`` with margin = intercept + sum(weight * coef) over
    the note's vocabulary terms, weights as in ``tfidf``.  Notes without a
    vocabulary term, or with NULL terms, score the intercept."""
    keys = list(key_cols)
    counted = with_term_counts(df.select(*keys, terms_col), terms_col, "_tc")
    exploded = counted.select(*keys, F.explode_outer("_tc").alias("_t"))
    exploded = exploded.select(*keys, F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf"))
    lookup = broadcast_if_small(_vocab_lookup(model_terms, with_coef=True))
    joined = exploded.join(lookup, "term", "left")
    w = F.col("tf") * F.col("idf")
    sums = joined.groupBy(*keys).agg(F.sum(w * F.col("coef")).alias("_dot"),
                                     F.sum(w * w).alias("_sq"))
    dot = F.when(F.col("_sq") > 0, F.col("_dot") / F.sqrt("_sq")).otherwise(F.lit(0.0))
    intercept_col = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    return sums.select(*keys, (intercept_col + dot).alias("margin"))


def with_prediction(df: DataFrame, margin_col: str = "margin") -> DataFrame:
    """Probability and label from a margin; label 1 only when margin > 0."""
    m = F.col(margin_col)
    return (df.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-m)))
            .withColumn("predicted_label", F.when(m > 0, 1).otherwise(0).cast("int")))

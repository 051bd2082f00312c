"""Classifier metrics from (label, prediction) pairs.

All metrics come from one aggregation of the four confusion cells, so a
report over any number of rows is a single pass with map-side partial sums;
the per-class rows are then built from that one row.  Any 0/0 is taken as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """One row: n_rows, n_correct and accuracy (NULL without rows)."""
    out = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.count_if(F.col(label) == F.col(prediction)).cast("long").alias("n_correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"),
                                                   F.col("n_rows").cast("double")))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """``(label, prediction, n)`` for all four cells over 0 and 1, zeros included."""
    cells = _cells(df, label, prediction)
    grid = F.array(*[F.struct(F.lit(a).cast("int").alias("label"), F.lit(b).cast("int").alias("prediction"),
                              F.col(name).alias("n"))
                     for a, b, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return cells.select(F.inline(grid))


def _class_metrics(tp: Column, fp: Column, fn: Column):
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    f1 = _safe_div(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def report_columns(cells: DataFrame) -> DataFrame:
    """Adds p0, r0, f0, s0, p1, r1, f1, s1 and acc to the one-row cell counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f1 = _class_metrics(tp, fp, fn)
    p0, r0, f0 = _class_metrics(tn, fn, fp)
    return cells.select("*", p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), (tn + fp).alias("s0"),
                        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), (tp + fn).alias("s1"),
                        _safe_div(tp + tn, F.col("n_rows")).alias("acc"))


def classification_report(df: DataFrame, label: str = "label",
                          prediction: str = "predicted_label") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision,
    recall, f1 and support."""
    r = report_columns(_cells(df, label, prediction))
    n = F.col("n_rows")

    def row(name, p, rc, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return r.select(F.inline(rows))


def summary_metrics(df: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """One row: n_rows, accuracy, f1_class_1, macro_f1, weighted_f1."""
    r = report_columns(_cells(df, label, prediction))
    n = F.col("n_rows")
    return r.select(
        n.alias("n_rows"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n.cast("double")).alias("accuracy"),
        F.col("f1").alias("f1_class_1"),
        ((F.col("f0") + F.col("f1")) / 2).alias("macro_f1"),
        _safe_div(F.col("f0") * F.col("s0") + F.col("f1") * F.col("s1"), n).alias("weighted_f1"))


def top_features(coefs: DataFrame, n: int = 10, group_cols=(), term_col: str = "term",
                 coef_col: str = "coef") -> DataFrame:
    """The n terms with the largest |coef| per group, ties by term.

    ``row_number() <= n`` over the window lets Spark keep only the top n per
    group in each task before the shuffle (a window group limit), so no task
    ever sorts a whole vocabulary."""
    groups = list(group_cols)
    order = [F.abs(F.col(coef_col)).desc(), F.col(term_col).asc()]
    terms = coefs.filter(F.col(term_col).isNotNull())
    if groups:
        w = Window.partitionBy(*groups).orderBy(*order)
        ranked = terms.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    else:
        # A global top-n: each task keeps its n best, one merge orders n x tasks rows.
        top = terms.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        *groups, "rank", F.col(term_col).alias("feature"),
        F.abs(F.col(coef_col)).cast("double").alias("importance"), F.col(coef_col).cast("double").alias("coef"))

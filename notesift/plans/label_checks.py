"""Labelled notes whose label a model trained without them contradicts.

Wrong labels teach the classifier wrong things, and a model that has seen a note
tends to agree with its label.  So the notes are dealt into folds, and each fold
is judged by a model that learned its terms, weights and coefficients from the
other folds only.  Copies of a note share a fold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import linear_fits as lf
from ..operators import model as md
from ..operators.features import fit_vocabulary
from ..session import job_dir, prepare_session
from ..sources import tables as tb
from .training import labelled_terms

DEFAULT_C = 10.0
SUSPECT_ABOVE = 0.5
FOLDS_AT_ONCE = 5


def margins_from_others(labelled: DataFrame, C: float, k: int, caches: list[DataFrame]) -> DataFrame:
    """``(pt_id, text, label, margin)`` of each row under the model of the other
    folds.  Rows without terms, NULL texts included, score its intercept; if there
    are no other rows, the margin is 0.

    Adds to ``caches`` what may be released once the result has been used."""
    def cached(df):
        caches.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    docs = labelled_terms(md.with_split_hash(labelled)).withColumn("fold", (F.col("h") % k).cast("int"))
    docs = cached(md.sized_for_fitting(docs.select("pt_id", "text", "label", "fold", "terms")))

    def judged(fold: int) -> DataFrame:
        vocab = cached(md.columns_of(md.group_terms(docs, fit_vocabulary(docs.filter(F.col("fold") != fold)))))
        vectors = cached(md.sized_for_fitting(md.vectorize(docs, vocab).drop("terms")))
        with lf.Rows(vectors) as rows:
            fitted = lf.fit_all(rows, [lf.Fit(C, left_out=fold)], vocab.count())[:, 0]
        return lf.with_margin(vectors.filter(F.col("fold") == fold), fitted[:-1], float(fitted[-1]))

    # The steps of one fit leave most cores waiting, so the folds are judged side by side.
    with ThreadPoolExecutor(FOLDS_AT_ONCE) as pool:
        scored = list(pool.map(judged, range(k)))
    return reduce(DataFrame.unionByName, scored).select("pt_id", "text", "label", "margin")


def label_doubts(margins: DataFrame) -> DataFrame:
    """One row per distinct note and label with its copies and ``doubt``, the
    probability of the other label."""
    against = F.when(F.col("label") == 1, F.col("margin")).otherwise(-F.col("margin"))
    notes = margins.withColumn("doubt", 1.0 / (1.0 + F.exp(against)))
    return notes.groupBy("pt_id", "text", "label").agg(F.count("*").alias("n_rows"), F.max("doubt").alias("doubt"))


def suspect_labels(spark: SparkSession, data_dir: str, C: float = DEFAULT_C, k: int = md.N_FOLDS,
                   out_dir: str | None = None) -> DataFrame:
    """Every labelled note with the doubt about its label.

    Those doubted by more than half are also written as a list for experts, the
    most doubtful first, under ``suspects`` in the job's folder."""
    prepare_session(spark)
    root = out_dir or job_dir(spark, "suspect_labels", data_dir)
    caches: list[DataFrame] = []
    doubts = label_doubts(margins_from_others(tb.labelled_notes(spark, data_dir), C, k, caches))
    doubts.write.mode("overwrite").parquet(f"{root}/doubts")
    for df in caches:
        df.unpersist()
    result = spark.read.parquet(f"{root}/doubts")
    (result.filter(F.col("doubt") > SUSPECT_ABOVE).orderBy(F.desc("doubt"), "pt_id", "text", "label")
     .write.mode("overwrite").parquet(f"{root}/suspects"))
    return result

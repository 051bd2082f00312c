"""Retraining on reviewers' decisions, judged on notes the model has not seen.

A new model is only worth deploying if it does better on the notes to come.  So
the decisions are parted by time: notes created before a cutoff train it, and
the deployed model and the new one are compared on the notes created since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..operators import model as md
from ..session import job_dir, prepare_session
from ..sources import tables as tb
from . import deployed, training
from .reviews import latest_labels

DEFAULT_CUTOFF = "2024-01-01"


def reviewed_notes(notes: DataFrame, decisions: DataFrame) -> DataFrame:
    """``pt_id, text, label, doc_date`` of each decided document's highest version,
    with its latest decision as label.

    ``notes`` holds the staging columns and ``doc_version``.  Notes nobody has
    decided on drop out before any text is shuffled."""
    decided = notes.join(latest_labels(decisions), "doc_id")
    newest = decided.groupBy("doc_id").agg(F.max_by(
        F.struct("pt_id", "text", F.col("reviewed_label").alias("label"), "doc_date"), "doc_version").alias("_note"))
    return newest.select("_note.*")


def compare_on_newer(notes: DataFrame, deployed_model, cutoff: str, model_path: str) -> DataFrame:
    """Train on the notes created before ``cutoff``, save that model, and score
    the later notes with it and with ``deployed_model``.

    Terms, their weights, the regularisation and the class weighting are all
    learned from the older notes.  Notes without a creation date are on neither
    side.  Without newer notes the scores are NULL; without older ones there is
    nothing to train on, which is an error."""
    dated = md.with_split_hash(notes.filter(F.col("doc_date").isNotNull()))
    dated = dated.withColumn("split", F.when(F.col("doc_date") < F.lit(cutoff).cast("timestamp"), "train").otherwise("test"))
    dated = dated.persist(StorageLevel.MEMORY_AND_DISK)
    prepared = training.prepare_split(training.labelled_terms(dated), "split = 'train'")
    best = training.grid_search_prepared(prepared).best
    training.to_term_model(prepared, best).save(model_path)
    newer = dated.filter(F.col("split") == "test").select("pt_id", "text", "label")
    rows = []
    for name, n_train, scored in (("retrained", prepared.train.count(), training.test_predictions(prepared, best)),
                                  ("deployed", None, deployed.score_labelled(newer, deployed_model))):
        scores = ev.summary_metrics(scored).first()
        rows.append((name, n_train, scores["n_rows"], scores["accuracy"], scores["f1_class_1"]))
    for cached in (dated, prepared.rows, prepared.vocab, prepared.train):
        cached.unpersist()
    return notes.sparkSession.createDataFrame(
        rows, "model string, n_train bigint, n_test bigint, accuracy double, f1_class_1 double")


def retrain_on_reviews(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                       model_version: int = deployed.DEFAULT_MODEL_VERSION, out_dir: str | None = None) -> DataFrame:
    """Would a model trained on reviewers' decisions beat the deployed one?

    The new model is saved under the job's folder; the deployed one stays."""
    prepare_session(spark)
    notes = tb.project_documents(tb.raw_notes(spark, data_dir), keep=["doc_version"])
    reviewed = reviewed_notes(notes, tb.read_table(spark, data_dir, "review_decisions"))
    root = out_dir or job_dir(spark, "retrain_on_reviews", data_dir)
    current = deployed.deployed_model(tb.model_terms(spark, data_dir), model_version)
    return compare_on_newer(reviewed, current, cutoff, f"{root}/model")

"""How often reviewers agree with the model and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.deployed import deployed_model
from ..session import prepare_session
from ..sources import tables as tb
from . import daily


def agreement(decisions: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per reviewer of ``decisions`` (doc_id, reviewer, prior_rt: 0 or 1).

    Counts the decisions on documents of ``predictions`` (doc_id,
    predicted_label), how many agree with the prediction, and the pairs with
    other named reviewers' decisions on the same document.  Pairs are counted
    from the number of decisions of each kind, so decisions never meet each
    other, however many one document has."""
    def count(label: int, name: str):
        return F.count_if(F.col("prior_rt") == label).alias(name)

    own = decisions.groupBy("doc_id", "reviewer").agg(count(1, "yes"), count(0, "no"))
    named = own.where("reviewer is not null").groupBy("doc_id").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    both = own.join(predictions, "doc_id").join(named, "doc_id", "left")
    peers_yes, peers_no = F.col("all_yes") - F.col("yes"), F.col("all_no") - F.col("no")
    is_named = F.col("reviewer").isNotNull()

    def total(value, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)

    predicted = F.col("predicted_label") == 1
    out = both.groupBy("reviewer").agg(
        total(F.col("yes") + F.col("no"), "n_decisions"),
        total(F.when(predicted, F.col("yes")).otherwise(F.col("no")), "n_agree"),
        total(F.when(~predicted, F.col("yes")), "n_only_reviewer"), total(F.when(predicted, F.col("no")), "n_only_model"),
        total(F.when(is_named, (F.col("yes") + F.col("no")) * (peers_yes + peers_no)), "n_peer_pairs"),
        total(F.when(is_named, F.col("yes") * peers_yes + F.col("no") * peers_no), "n_peer_agree"))
    return out.select("reviewer", "n_decisions", "n_agree", (F.col("n_agree") / F.col("n_decisions")).alias("agreement"),
                      "n_only_reviewer", "n_only_model", "n_peer_pairs", "n_peer_agree")


def latest_notes(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Staging rows of the latest version of each document of ``ids`` (doc_id)."""
    latest = raw.groupBy("doc_uid").agg(F.max("doc_version").alias("doc_version"))
    latest = latest.join(ids.select(F.col("doc_id").alias("doc_uid")), "doc_uid", "left_semi")
    return tb.project_documents(raw.join(latest, ["doc_uid", "doc_version"], "left_semi").dropDuplicates(["doc_uid"]))


def reviewer_agreement(spark: SparkSession, data_dir: str, model_version: int = daily.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Each reviewer's agreement with the deployed model and with the others,
    over all documents decided on, with or without a keyword."""
    prepare_session(spark)
    made = tb.read_table(spark, data_dir, "review_decisions").where("prior_rt is not null").distinct()
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    notes = latest_notes(tb.raw_notes(spark, data_dir), made)
    _, classified = daily.classify(notes, model, tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir))
    return agreement(made, classified.select("doc_id", "predicted_label"))

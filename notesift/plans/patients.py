"""Patients: whether any of their notes shows prior radiation therapy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import selection as sel
from ..operators.deployed import deployed_model
from ..session import prepare_session
from ..sources import tables as tb
from . import daily
from .reviews import PROBABILITY_DECIMALS


def latest_keyword_notes(raw: DataFrame) -> DataFrame:
    """Staging rows of the notes whose latest version mentions a keyword and
    names a patient, one per document.

    The latest versions are found without reading text, and only keyword notes
    are shuffled to meet them."""
    latest = raw.groupBy("doc_uid").agg(F.max("doc_version").alias("doc_version"))
    notes = sel.filter_ingest_keywords(raw.filter("pat_clin_num is not null"), "doc_full_text")
    notes = notes.join(latest, ["doc_uid", "doc_version"], "left_semi").dropDuplicates(["doc_uid"])
    return tb.project_documents(notes)


def strongest_notes(classified: DataFrame) -> DataFrame:
    """One row per patient of ``classified`` notes: whether any is positive, how
    many are, and the likeliest note as evidence (of equal ones the smallest id).

    Tasks keep one candidate per patient before the shuffle, so a patient
    number shared by many notes gathers nowhere."""
    probability = F.round(1 / (1 + F.exp(-F.col("margin"))), PROBABILITY_DECIMALS)
    best = F.max(F.struct(probability.alias("probability"), (-F.col("doc_id")).alias("minus_id"), "doc_date", "text"))
    found = classified.groupBy("pt_id").agg(
        F.count("*").alias("n_notes"), F.count_if(F.col("predicted_label") == 1).alias("n_positive"), best.alias("best"))
    return found.select(
        "pt_id", (F.col("n_positive") > 0).cast("int").alias("prior_rt"), "n_notes", "n_positive", "best.probability",
        (-F.col("best.minus_id")).alias("evidence_doc_id"), F.col("best.doc_date").alias("evidence_date"),
        F.col("best.text").alias("evidence_text"))


def patient_prior_rt(spark: SparkSession, data_dir: str, model_version: int = daily.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Every patient with keyword notes, and whether any of these shows prior
    radiation therapy according to the deployed model."""
    prepare_session(spark)
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    notes = latest_keyword_notes(tb.raw_notes(spark, data_dir))
    _, classified = daily.classify(notes, model, tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir))
    return strongest_notes(classified)

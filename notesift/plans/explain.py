"""Why a note was classified as it was: the terms that weigh most."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.deployed import TermModel, deployed_model
from ..operators.dictionaries import TEXT_KEY, with_text_key
from ..operators.sizing import broadcast_if_small
from ..session import prepare_session
from ..sources import tables as tb
from . import daily

#: Contributions that agree to this many decimals are equal, and the term decides.
DECIMALS = 9


def contributions(texts: DataFrame, key_cols, model: TermModel, clean_col: str = "text") -> DataFrame:
    """``(key..., term, contribution)`` for every vocabulary term of a cleaned
    text.  A text's contributions and the model's intercept add up to its margin."""
    weights = model.weights(texts, key_cols, clean_col)
    coefficients = broadcast_if_small(model.terms.select("term", F.col("coef").cast("double").alias("coef")))
    return weights.join(coefficients, "term").select(*key_cols, "term", (F.col("weight") * F.col("coef")).alias("contribution"))


def strongest_terms(classified: DataFrame, model: TermModel, n: int = 10) -> DataFrame:
    """The ``n`` terms that move the margin of each note of ``classified``
    (doc_id, cleaned text, margin) most, either way, ranked from 1.

    Each distinct text is explained once.  Notes without a vocabulary term give
    no rows.  The notes are cached, as classifying them again for every use costs
    more than all the rest."""
    notes = with_text_key(classified.select("doc_id", "text", "margin").where(F.length("text") > 0), "text")
    notes = notes.dropDuplicates(["doc_id", TEXT_KEY]).persist(StorageLevel.MEMORY_AND_DISK)
    texts = notes.select(TEXT_KEY, "text").dropDuplicates([TEXT_KEY])
    strength = F.abs(F.round("contribution", DECIMALS))
    rank = F.row_number().over(Window.partitionBy(TEXT_KEY).orderBy(strength.desc(), "term"))
    top = contributions(texts, [TEXT_KEY], model).withColumn("rank", rank).where(F.col("rank") <= n)
    return notes.join(top, TEXT_KEY).select("doc_id", "text", "margin", "rank", "term", "contribution")


def explain_predictions(spark: SparkSession, data_dir: str, first_as_of=daily.FIRST_AS_OF, last_as_of=daily.LAST_AS_OF,
                        model_version: int = daily.DEFAULT_MODEL_VERSION, n: int = 10) -> DataFrame:
    """The strongest terms of every note that the daily runs of a range classify."""
    prepare_session(spark)
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    new = daily.new_in_range(daily.flag_range(tb.raw_notes(spark, data_dir), first_as_of, last_as_of), tb.registry(spark, data_dir))
    _, classified = daily.classify(new, model, tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir))
    return strongest_terms(classified, model, n)

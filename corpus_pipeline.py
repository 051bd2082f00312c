"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes each result to the shared folder and hands what it reads back to the
next stage, so a lost executor repeats nothing before its stage.  A new run
starts from the beginning.  All stages but the last return the columns of
their input, and other columns than those they name pass through.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesift.llm import decontamination, language_id, packing, pseudonyms, simhash_anchors
from notesift.llm.common import Scratch

#: Session setting with the secret key of the pseudonyms.
KEY_SETTING = "spark.notesift.pseudonymKey"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in some language, with that language in ``lang``.

    Learns from the documents whose ``lang`` is given and then decides for all
    of them by their text, also where ``lang`` is missing; documents without
    letters go.  Where none is given, any letter will do and ``lang`` stays null.
    """
    model = language_id.fit(docs.where("lang is not null"))
    lettered = docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    found = language_id.predict(lettered.select("text", F.struct("*").alias("doc")), model)
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document.

    Rows are known by id and text, so repeated ids are no matter, and exact
    repeats of a row go.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash_anchors.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pseudonymous(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by linked pseudonyms.  Without a
    key in the session they link within this run only; null texts stay null."""
    return pseudonyms.pseudonymize(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training windows with their token ids; a null or empty
    text is its end id alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_per_group),
    ("decontamination", without_benchmarks),
    ("personal_data", pseudonymous),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir), name)
    return docs

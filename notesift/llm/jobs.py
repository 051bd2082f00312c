"""Corpus jobs over the tables of a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesift.llm import (chat_snapshots, decontamination, language_id, packing, page_text, pseudonyms,
                          repeated_passages, simhash_anchors, token_store, toxicity, vector_graph)
from notesift.llm.common import Scratch, held_out


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_anchors.near_duplicates(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    pieces = packing.pack_documents(documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and list its documents."""
    path = Scratch(spark, "token-store").root
    token_store.write_store(documents(spark, data_dir), path)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms; without a
    key, a random one makes them link within this run only."""
    return pseudonyms.pseudonymize(documents(spark, data_dir), key or secrets.token_hex(32), count="n_replaced")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as chat-formatted text."""
    return chat_snapshots.render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group."""
    return vector_graph.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed of every document because it occurs elsewhere."""
    return repeated_passages.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))

"""Table access: the raw note table, the registry and the fixed dictionaries.

Tables are Parquet folders or files under a data folder, or catalog tables.
Projections are applied right after the scan so that Parquet reads only the
columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..presets import RAW_NOTE_MAPPING, STAGING_COLUMNS

STAGING_SCHEMA = T.StructType([
    T.StructField("pt_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_date", T.TimestampType()),
    T.StructField("revision_date", T.TimestampType()),
    T.StructField("text", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def project_documents(df: DataFrame, mapping: dict | None = None, keep=()) -> DataFrame:
    """The five staging columns under their staging names, then those of ``keep``.

    ``mapping`` maps each staging name to the source column; values, NULLs
    and types pass through unchanged."""
    mapping = mapping or RAW_NOTE_MAPPING
    return df.select(*[F.col(mapping[name]).alias(name) for name in STAGING_COLUMNS], *keep)


def raw_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_notes")


def staged_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw note table under staging column names."""
    return project_documents(raw_notes(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "known_docs")


def labelled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_notes")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abbreviations")


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")


def daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_files")


def distinct_note_versions(spark: SparkSession, data_dir: str,
                           columns=("doc_full_text",)) -> DataFrame:
    """One row per (doc_uid, doc_version) of the raw table.

    Rows equal in those two columns are copies of each other, so any one
    stands for the version.  The shuffle this needs partitions the result by
    the version key, which later per-note aggregations reuse."""
    cols = ["doc_uid", "doc_version", *columns]
    return raw_notes(spark, data_dir).select(*cols).dropDuplicates(["doc_uid", "doc_version"])

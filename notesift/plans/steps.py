"""Single-step jobs over the raw tables: each runs one operator of the daily
run on whole tables, for checking and auditing the steps one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import sql as sq
from ..operators import selection as sel
from ..operators.profile import profile_table
from ..presets import INGEST_SUBSTRINGS
from ..session import prepare_session
from ..sources import tables as tb
from .daily import DEFAULT_AS_OF, REVISION_WINDOW_DAYS


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw note table under the five staging column names."""
    prepare_session(spark)
    return tb.staged_notes(spark, data_dir)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes whose lower-cased text contains an ingest substring."""
    prepare_session(spark)
    return sel.filter_keywords(tb.staged_notes(spark, data_dir))


def whole_word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes containing 'rt' bounded by spaces or the text's ends."""
    prepare_session(spark)
    return sel.filter_whole_word(tb.staged_notes(spark, data_dir))


def created_on_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notes created on the UTC day before ``as_of``."""
    prepare_session(spark)
    return sel.filter_created_on(tb.staged_notes(spark, data_dir), as_of, 1)


def recent_revisions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Notes revised on or after ``as_of`` minus seven days."""
    prepare_session(spark)
    return sel.filter_recent_revisions(tb.staged_notes(spark, data_dir), as_of, REVISION_WINDOW_DAYS)


def exclude_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes whose id the registry does not hold (null-safe)."""
    prepare_session(spark)
    return sel.exclude_known(tb.staged_notes(spark, data_dir), tb.registry(spark, data_dir))


def distinct_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct document ids of the registry."""
    prepare_session(spark)
    return sel.distinct_keys(tb.registry(spark, data_dir), "doc_id")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, null count and null percentage of every column of the
    raw notes and the training corpus."""
    prepare_session(spark)
    raw = profile_table(tb.raw_notes(spark, data_dir), "clinical_notes")
    labelled = profile_table(tb.labelled_notes(spark, data_dir), "labelled_notes")
    return raw.unionByName(labelled)


# -- the same results in DuckDB SQL, as an independent statement for tests ----

PROJECT_DOCUMENTS_SQL = f"SELECT {sq.STAGING_SELECT} FROM clinical_notes"

KEYWORD_FILTER_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes WHERE doc_full_text IS NOT NULL "
                      f"AND {sq.contains_any('lower(doc_full_text)', INGEST_SUBSTRINGS)}")

WHOLE_WORD_FILTER_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes WHERE doc_full_text IS NOT NULL "
                         f"AND {sq.whole_word('lower(doc_full_text)', 'rt')}")

CREATED_ON_DAY_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes "
                      f"WHERE {sq.utc_date('doc_created_ts')} = DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY")

RECENT_REVISIONS_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes "
                        f"WHERE {sq.utc_date('doc_revised_ts')} >= DATE '{DEFAULT_AS_OF}' - INTERVAL 7 DAY")

EXCLUDE_KNOWN_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes n WHERE NOT EXISTS "
                     "(SELECT 1 FROM known_docs k WHERE k.doc_id IS NOT DISTINCT FROM n.doc_uid)")

DISTINCT_REGISTRY_KEYS_SQL = "SELECT DISTINCT doc_id FROM known_docs"

_PROFILED = {
    "clinical_notes": [("doc_uid", "bigint"), ("doc_version", "int"), ("pat_clin_num", "bigint"),
                       ("encounter_num", "bigint"), ("doc_created_ts", "timestamp"),
                       ("doc_revised_ts", "timestamp"), ("loaded_ts", "timestamp"), ("doc_type", "string"),
                       ("author_service", "string"), ("doc_status", "string"), ("doc_full_text", "string")],
    "labelled_notes": [("pt_id", "bigint"), ("text", "string"), ("label", "int")],
}

PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS dtype, "
    f"count(*) AS n_rows, count(*) - count({column}) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * (count(*) - count({column})) / count(*) END AS null_pct "
    f"FROM {table}"
    for table, cols in _PROFILED.items() for column, dtype in cols)

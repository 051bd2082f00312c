"""Text jobs over every note version of the raw table.

Each job works per distinct ``(doc_uid, doc_version)`` (rows equal in those
columns are copies), so the one shuffle is the de-duplication; the text
steps after it are narrow and keep that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sql as sq
from ..functions import text as tx
from ..operators import cleaning as cl
from ..operators import dictionaries as dic
from ..operators.features import term_counts as long_term_counts
from ..presets import KEYWORD_PRESETS, default_stop_words, stop_words_from
from ..session import prepare_session
from ..sources import tables as tb

VERSION_KEY = ["doc_uid", "doc_version"]


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return tb.distinct_note_versions(spark, data_dir)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence of every note version."""
    return cl.split_sentences(_versions(spark, data_dir), "doc_full_text", keep=VERSION_KEY)


def key_sentences(spark: SparkSession, data_dir: str, presets=("scoring", "training")) -> DataFrame:
    """The keyword sentences of every note version under each preset."""
    versions = _versions(spark, data_dir)
    parts = [versions.select(*VERSION_KEY, F.lit(p).alias("preset"),
                             tx.key_sentences("doc_full_text", KEYWORD_PRESETS[p]).alias("key_text"))
             for p in presets]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _versions(spark, data_dir).select(*VERSION_KEY, tx.normalize("doc_full_text").alias("normalized_text"))


def mask_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _versions(spark, data_dir).select(*VERSION_KEY, tx.mask_numbers("doc_full_text").alias("masked_text"))


def correct_spelling(spark: SparkSession, data_dir: str, max_distance: int = 1) -> DataFrame:
    """Every note version with misspelt words corrected against the lexicon."""
    versions = _versions(spark, data_dir)
    out = dic.correct_spelling(versions, tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir),
                               text_col="doc_full_text", key_cols=VERSION_KEY,
                               out_col="corrected_text", max_distance=max_distance)
    return out.select(*VERSION_KEY, "corrected_text")


def spelling_corrections(spark: SparkSession, data_dir: str, max_distance: int = 1) -> DataFrame:
    """Each distinct misspelt token with its correction, distance and number
    of occurrences over all note versions."""
    versions = _versions(spark, data_dir)
    occurrences = (tx.explode_values(versions, [], tx.alpha_tokens("doc_full_text", dic.MIN_CORRECTED_LENGTH),
                                     "token")
                   .groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences")))
    corrections = dic.spelling_corrections(occurrences.select("token"), tb.lexicon(spark, data_dir),
                                           tb.abbreviations(spark, data_dir), max_distance)
    return corrections.join(occurrences, "token").select("token", "correction", "distance", "n_occurrences")


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = _versions(spark, data_dir)
    out = dic.expand_abbreviations(versions, tb.abbreviations(spark, data_dir), text_col="doc_full_text",
                                   key_cols=VERSION_KEY, out_col="expanded_text")
    return out.select(*VERSION_KEY, "expanded_text")


def clean_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus with its training text preparation."""
    prepare_session(spark)
    labelled = tb.labelled_notes(spark, data_dir)
    return cl.clean_for_training(labelled, "text", "parsed_text").select("pt_id", "text", "label", "parsed_text")


def clean_for_scoring(spark: SparkSession, data_dir: str, with_dictionaries: bool = True) -> DataFrame:
    """Every note version with its scoring text preparation and status."""
    versions = _versions(spark, data_dir)
    lexicon = tb.lexicon(spark, data_dir) if with_dictionaries else None
    abbreviations = tb.abbreviations(spark, data_dir) if with_dictionaries else None
    out = cl.clean_for_scoring(versions, text_col="doc_full_text", key_cols=VERSION_KEY,
                               lexicon=lexicon, abbreviations=abbreviations)
    return out.select(*VERSION_KEY, F.col("doc_full_text").alias("original_text"), "clean_text", "clean_status")


def _plain_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_scoring(spark, data_dir, with_dictionaries=False)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every note version's cleaned text."""
    return _plain_clean(spark, data_dir).select(*VERSION_KEY, tx.tokenize("clean_text").alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str, base_stop_words=None) -> DataFrame:
    """Tokens without stop words.  ``base_stop_words`` replaces Spark's
    English list; 'patient' is still added and the negations still kept."""
    tokens = tokenize_words(spark, data_dir)
    words = None if base_stop_words is None else stop_words_from(base_stop_words)
    return cl.remove_stopwords(tokens, "tokens", words)


def ngrams(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 5) -> DataFrame:
    tokens = remove_stopwords(spark, data_dir)
    return cl.ngrams(tokens, "tokens", "terms", lo, hi).select(*VERSION_KEY, "terms")


def note_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_uid, doc_version, terms)`` for every note version."""
    clean = _plain_clean(spark, data_dir)
    return cl.text_to_terms(clean, "clean_text", "terms").select(*VERSION_KEY, "terms")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_uid, doc_version, term, tf)`` for every note version."""
    return long_term_counts(note_terms(spark, data_dir), VERSION_KEY, "terms")


# -- the same results in DuckDB SQL, as an independent statement for tests ----

SPLIT_SENTENCES_SQL = (f"SELECT doc_uid, doc_version, CAST(unnest(generate_series(0, len(s) - 1)) AS INTEGER) "
                       f"AS sentence_index, unnest(s) AS sentence "
                       f"FROM (SELECT doc_uid, doc_version, {sq.sentences('doc_full_text')} AS s "
                       f"FROM {sq.NOTE_VERSIONS})")

KEY_SENTENCES_SQL = " UNION ALL ".join(
    f"SELECT doc_uid, doc_version, '{p}' AS preset, {sq.key_sentences('doc_full_text', KEYWORD_PRESETS[p])} "
    f"AS key_text FROM {sq.NOTE_VERSIONS}" for p in ("scoring", "training"))

NORMALIZE_TEXT_SQL = (f"SELECT doc_uid, doc_version, {sq.normalize('doc_full_text')} AS normalized_text "
                      f"FROM {sq.NOTE_VERSIONS}")

MASK_NUMBERS_SQL = (f"SELECT doc_uid, doc_version, {sq.mask_numbers('doc_full_text')} AS masked_text "
                    f"FROM {sq.NOTE_VERSIONS}")

CLEAN_FOR_TRAINING_SQL = (f"SELECT pt_id, text, label, {sq.clean_text('text', KEYWORD_PRESETS['training'])} "
                          "AS parsed_text FROM labelled_notes")

_SCORING_CLEAN = sq.clean_text("doc_full_text", KEYWORD_PRESETS["scoring"])

TOKENIZE_WORDS_SQL = (f"SELECT doc_uid, doc_version, {sq.tokens(_SCORING_CLEAN)} AS tokens "
                      f"FROM {sq.NOTE_VERSIONS}")

REMOVE_STOPWORDS_SQL = (f"SELECT doc_uid, doc_version, "
                        f"{sq.remove_stop_words(sq.tokens(_SCORING_CLEAN), default_stop_words())} AS tokens "
                        f"FROM {sq.NOTE_VERSIONS}")

NGRAMS_SQL = ("SELECT doc_uid, doc_version, terms FROM "
              + sq.terms_of(sq.NOTE_VERSIONS, "doc_uid, doc_version", "doc_full_text",
                            KEYWORD_PRESETS["scoring"], default_stop_words()))

TERM_COUNTS_SQL = (f"SELECT doc_uid, doc_version, term, count(*) AS tf FROM "
                   f"(SELECT doc_uid, doc_version, unnest(terms) AS term FROM ({NGRAMS_SQL})) GROUP BY ALL")

CORRECT_SPELLING_SQL = ("SELECT doc_uid, doc_version, corrected_text FROM "
                        + sq.replaced(sq.NOTE_VERSIONS, "doc_uid, doc_version", "doc_full_text",
                                      sq.corrections(sq.NOTE_VERSIONS, "doc_full_text"), "corrected_text"))

EXPAND_ABBREVIATIONS_SQL = ("SELECT doc_uid, doc_version, expanded_text FROM "
                            + sq.replaced(sq.NOTE_VERSIONS, "doc_uid, doc_version", "doc_full_text",
                                          sq.EXPANSIONS, "expanded_text"))

SPELLING_CORRECTIONS_SQL = f"""
SELECT c.token, c.replacement AS correction, CAST(c.distance AS INTEGER) AS distance, o.n AS n_occurrences
FROM {sq.corrections(sq.NOTE_VERSIONS, "doc_full_text")} c
JOIN (SELECT token, count(*) AS n FROM (SELECT unnest(regexp_extract_all(doc_full_text, '[A-Za-z]{{4,}}')) AS token
      FROM {sq.NOTE_VERSIONS}) GROUP BY token) o USING (token)
"""

CLEAN_FOR_SCORING_SQL = ("SELECT v.doc_uid, v.doc_version, v.doc_full_text AS original_text, c.clean_text, "
                         f"c.clean_status FROM {sq.NOTE_VERSIONS} v JOIN "
                         + sq.scoring_clean(sq.NOTE_VERSIONS, "doc_uid, doc_version", "doc_full_text",
                                            KEYWORD_PRESETS["scoring"])
                         + " c USING (doc_uid, doc_version)")

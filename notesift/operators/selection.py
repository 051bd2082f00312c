"""Selecting candidate notes: keywords, creation day, revision window and the
registry of notes already known.

Date filters are written as half-open ranges on the timestamp column rather
than ``to_date(ts) = day``, so that Parquet min/max statistics (and partition
pruning on a date-partitioned table) can skip data before anything is decoded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import contains_any, has_whole_word
from ..presets import INGEST_SUBSTRINGS, INGEST_WORDS


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _day_start(df: DataFrame, col: str, day: dt.date) -> Column:
    """Midnight UTC of ``day`` as a literal of the column's own type."""
    dtype = df.schema[col].dataType
    literal = F.lit(day.isoformat())
    if isinstance(dtype, T.DateType):
        return literal.cast("date")
    if isinstance(dtype, T.TimestampNTZType):
        return literal.cast("timestamp_ntz")
    return literal.cast("timestamp")


def keyword_match(text: Column, keywords=INGEST_SUBSTRINGS, words=()) -> Column:
    """Any keyword as a substring, or any whole word, in the lower-cased text."""
    lowered = F.lower(text)
    cond = contains_any(lowered, keywords) if keywords else F.lit(False)
    for word in words:
        cond = cond | has_whole_word(lowered, word)
    return text.isNotNull() & cond


def filter_keywords(df: DataFrame, keywords=INGEST_SUBSTRINGS, words=(),
                    text_col: str = "text") -> DataFrame:
    """Notes whose lower-cased text contains a keyword, or one of ``words``
    bounded by spaces or the text's ends.  NULL text is dropped."""
    return df.filter(keyword_match(F.col(text_col), keywords, words))


def filter_whole_word(df: DataFrame, words=INGEST_WORDS, text_col: str = "text") -> DataFrame:
    """Notes containing one of the words bounded by a space or an end."""
    return df.filter(keyword_match(F.col(text_col), (), words))


def filter_ingest_keywords(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The ingest test: any ingest substring, or the word 'rt'."""
    return filter_keywords(df, INGEST_SUBSTRINGS, INGEST_WORDS, text_col)


def created_on_condition(df: DataFrame, as_of, days_ago: int = 1,
                         date_col: str = "doc_date") -> Column:
    day = as_date(as_of) - dt.timedelta(days=days_ago)
    start = _day_start(df, date_col, day)
    end = _day_start(df, date_col, day + dt.timedelta(days=1))
    return (F.col(date_col) >= start) & (F.col(date_col) < end)


def filter_created_on(df: DataFrame, as_of, days_ago: int = 1,
                      date_col: str = "doc_date") -> DataFrame:
    """Notes created on the UTC calendar day ``days_ago`` days before the run
    date.  NULL is dropped."""
    return df.filter(created_on_condition(df, as_of, days_ago, date_col))


def recent_revision_condition(df: DataFrame, as_of, days: int = 7,
                              date_col: str = "revision_date") -> Column:
    start = _day_start(df, date_col, as_date(as_of) - dt.timedelta(days=days))
    return F.col(date_col) >= start


def filter_recent_revisions(df: DataFrame, as_of, days: int = 7,
                            date_col: str = "revision_date") -> DataFrame:
    """Notes revised on or after the run date minus ``days``, with no upper
    bound.  NULL is dropped."""
    return df.filter(recent_revision_condition(df, as_of, days, date_col))


def exclude_known(df: DataFrame, registry: DataFrame, key: str = "doc_id",
                  registry_key: str = "doc_id", prefilter_rows: int | None = None) -> DataFrame:
    """Drop notes whose key the registry holds, under null-safe equality.

    Repeated registry keys and the registry's other columns play no part,
    and rows of ``df`` that survive keep their multiplicity.  The registry
    only grows, so it is never broadcast as a whole.  With
    ``prefilter_rows``, when the batch has at most that many distinct keys,
    the registry is first reduced to those keys by a broadcast semi-join (a
    scan with no shuffle of the registry), and the de-duplicated result -- at
    most the batch's own key count -- is broadcast into the anti-join."""
    known = registry.select(F.col(registry_key).alias("_known_key"))
    if prefilter_rows:
        keys = df.select(F.col(key).alias("_batch_key")).distinct().persist()
        if keys.count() <= prefilter_rows:
            matched = known.join(F.broadcast(keys), known["_known_key"].eqNullSafe(keys["_batch_key"]),
                                 "left_semi").distinct()
            known = F.broadcast(matched)
    return df.join(known, df[key].eqNullSafe(known["_known_key"]), "left_anti")


def distinct_keys(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """The distinct values of one column; NULL counts as one value."""
    return df.select(key).distinct()

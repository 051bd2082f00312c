"""Text preparation over whole tables: sentences, key sentences, normalisation,
tokens, stop words and n-grams.

All steps are narrow: they run inside the scan's stage with no shuffle.  The
training preparation keeps keyword sentences, lower-cases, strips and masks
digits; the scoring preparation also corrects spelling and expands
abbreviations, which need small lookup joins (see ``dictionaries``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..presets import NGRAM_RANGE, keywords as resolve_keywords
from .dictionaries import TEXT_KEY, correct_spelling, expand_abbreviations, with_text_key


def split_sentences(df: DataFrame, text_col: str = "text", abbreviations=(),
                    keep=("doc_uid", "doc_version")) -> DataFrame:
    """One row per sentence: ``keep`` columns, ``sentence_index`` from 0 and
    ``sentence``.  NULL, empty or blank text gives no rows."""
    keep = [c for c in keep if c in df.columns]
    exploded = df.select(*keep, F.posexplode_outer(tx.split_sentences(text_col, abbreviations))
                         .alias("sentence_index", "sentence"))
    return exploded.filter(F.col("sentence").isNotNull())


def with_key_sentences(df: DataFrame, preset="scoring", text_col: str = "text",
                       out_col: str = "key_text", abbreviations=()) -> DataFrame:
    return df.withColumn(out_col, tx.key_sentences(text_col, resolve_keywords(preset), abbreviations))


def clean_for_training(df: DataFrame, text_col: str = "text", out_col: str = "parsed_text",
                       preset="training", abbreviations=()) -> DataFrame:
    """Key sentences of the training preset, normalised and digit-masked,
    into ``out_col`` beside the original text.  NULL text gives NULL."""
    return df.withColumn(out_col, tx.clean_text(text_col, resolve_keywords(preset), abbreviations))


def clean_for_scoring(df: DataFrame, text_col: str = "text", key_cols=None,
                      lexicon: DataFrame | None = None, abbreviations: DataFrame | None = None,
                      preset="scoring", max_distance: int = 1, sentence_guard=(),
                      out_col: str = "clean_text", status_col: str = "clean_status") -> DataFrame:
    """The scoring preparation, never dropping or failing a row.

    ``clean_text`` = mask(normalize(expand(correct(key sentences)))); the
    dictionary steps are skipped when their table is not given.  ``key_cols``
    identify rows uniquely; without them each distinct key-sentence text is
    corrected once and joined back by its digest.  ``clean_status`` is
    'null_text', 'no_key_sentence' or 'ok'.  The input text column is kept."""
    key_text, work = "_key_text", "_work_text"
    out = df.withColumn(key_text, tx.key_sentences(text_col, resolve_keywords(preset), sentence_guard))

    def with_dictionaries(texts: DataFrame, keys) -> DataFrame:
        # Both steps join on the same key, so the second reuses the first one's partitioning.
        texts = texts.withColumn(work, F.col(key_text))
        if lexicon is not None:
            texts = correct_spelling(texts, lexicon, abbreviations, text_col=work, key_cols=keys,
                                     out_col=work, max_distance=max_distance)
        if abbreviations is not None:
            texts = expand_abbreviations(texts, abbreviations, text_col=work, key_cols=keys, out_col=work)
        return texts

    if key_cols or (lexicon is None and abbreviations is None):
        out = with_dictionaries(out, list(key_cols or ()))
    else:
        out = with_text_key(out, key_text)
        texts = out.filter(F.length(key_text) > 0).select(TEXT_KEY, key_text).dropDuplicates([TEXT_KEY])
        # The dictionary steps read the texts many times, and finding key sentences takes longest.
        texts = texts.persist(StorageLevel.MEMORY_AND_DISK)
        corrected = with_dictionaries(texts, [TEXT_KEY]).select(TEXT_KEY, work)
        out = out.join(corrected, TEXT_KEY, "left").withColumn(work, F.coalesce(work, key_text)).drop(TEXT_KEY)
    out = out.withColumn(out_col, tx.mask_numbers(tx.normalize(work))).drop(key_text, work)
    status = (F.when(F.col(text_col).isNull(), F.lit("null_text"))
              .when(F.col(out_col) == "", F.lit("no_key_sentence"))
              .otherwise(F.lit("ok")))
    return out.withColumn(status_col, status)


def tokenize_words(df: DataFrame, text_col: str, out_col: str = "tokens") -> DataFrame:
    return df.withColumn(out_col, tx.tokenize(text_col))


def remove_stopwords(df: DataFrame, tokens_col: str = "tokens", stop_words=None,
                     out_col: str | None = None) -> DataFrame:
    """Drop stop words (default: Spark's English list plus 'patient', minus
    no, not, without, never, denies); an explicit list replaces it."""
    from ..presets import default_stop_words
    words = default_stop_words() if stop_words is None else list(stop_words)
    return df.withColumn(out_col or tokens_col, tx.remove_stop_words(tokens_col, words))


def ngrams(df: DataFrame, tokens_col: str = "tokens", out_col: str = "terms",
           lo: int = NGRAM_RANGE[0], hi: int = NGRAM_RANGE[1]) -> DataFrame:
    return df.withColumn(out_col, tx.ngrams(tokens_col, lo, hi))


def text_to_terms(df: DataFrame, text_col: str, out_col: str = "terms", stop_words=None,
                  ngram_range=NGRAM_RANGE) -> DataFrame:
    """Cleaned text to model terms: tokens, stop words out, 1..5-grams.

    The token array gets a column of its own before the n-gram lambdas read
    it, so it is computed once per note."""
    from ..presets import default_stop_words
    words = default_stop_words() if stop_words is None else list(stop_words)
    tok = "_tokens"
    out = df.withColumn(tok, tx.remove_stop_words(tx.tokenize(text_col), words))
    return out.withColumn(out_col, tx.ngrams(tok, *ngram_range)).drop(tok)

"""Spelling correction and abbreviation expansion against caller tables.

Both work on whole alphabetic tokens (maximal runs of ASCII letters) and keep
the text between tokens exactly.  The plan for either is the same:

1. explode each row's distinct candidate tokens,
2. join them to a token -> replacement table (broadcast when it is proven
   small, a shuffle join otherwise),
3. collect each row's few hits into a map and join it back by the row key,
4. rebuild the text from its pieces, replacing tokens found in the map.

Rows without a hit keep their text untouched, and no step gathers more than
one row's tokens in one place.

Spelling candidates come from a symmetric deletion index (Bocek et al.,
2007): two words within edit distance d share a string obtained by at most d
deletions from each, so an equi-join on those strings finds every candidate
pair without comparing every token with every word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from .sizing import broadcast_if_small

MIN_CORRECTED_LENGTH = 4
TEXT_KEY = "_text_key"


def with_text_key(df: DataFrame, text_col: str) -> DataFrame:
    """Adds a fixed-width join key, equal for rows with equal text.

    NULL and '' have nothing to look up, so those rows get keys that no text
    has, spread by their other values: however many there are, no join gathers
    them in one task."""
    others = [f.name for f in df.schema if f.name != text_col and isinstance(f.dataType, T.AtomicType)]
    spread = F.xxhash64(*others).cast("string") if others else F.lit("")
    return df.withColumn(TEXT_KEY, F.when(F.length(text_col) > 0, F.sha2(text_col, 256)).otherwise(spread))


def deletion_variants(word: Column, max_deletions: int) -> Column:
    """The word and every string made from it by up to ``max_deletions``
    single-character deletions (duplicates removed)."""
    level = F.array(word)
    everything = level
    for _ in range(max_deletions):
        level = F.array_distinct(F.flatten(F.transform(level, lambda v: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
            lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.lit(1 << 30)))))))
        everything = F.array_distinct(F.concat(everything, level))
    return everything


def spelling_corrections(tokens: DataFrame, lexicon: DataFrame,
                         abbreviations: DataFrame | None = None,
                         max_distance: int = 1, token_col: str = "token") -> DataFrame:
    """The correction of each distinct token that needs one.

    Input: a column of alphabetic tokens (case kept).  A token is left alone
    when it has fewer than four letters, its lower-case form is a lexicon
    word, or it equals an abbreviation exactly.  Otherwise it maps to the
    lexicon word at the smallest Levenshtein distance from its lower-case
    form, if at most ``max_distance``; ties go to the higher ``freq``, then to
    the word first in code-point order.  Output: ``(token, correction,
    distance)``."""
    words = lexicon.select(F.lower("word").alias("word"), F.col("freq").cast("long").alias("freq"))
    words = words.groupBy("word").agg(F.max("freq").alias("freq"))
    toks = (tokens.select(F.col(token_col).alias("token")).distinct()
            .filter(F.length("token") >= MIN_CORRECTED_LENGTH)
            .withColumn("lower", F.lower("token")))
    toks = toks.join(broadcast_if_small(words.select(F.col("word").alias("lower"))), "lower", "left_anti")
    if abbreviations is not None:
        abbr = abbreviations.select(F.col("abbreviation").alias("token"))
        toks = toks.join(broadcast_if_small(abbr), "token", "left_anti")

    unknown = toks.select("lower").distinct()
    token_variants = tx.explode_values(unknown, ["lower"], deletion_variants(F.col("lower"), max_distance),
                                       "variant")
    word_variants = tx.explode_values(words, ["word", "freq"], deletion_variants(F.col("word"), max_distance),
                                      "variant")
    pairs = (token_variants.join(broadcast_if_small(word_variants), "variant")
             .select("lower", "word", "freq").distinct())
    pairs = pairs.withColumn("distance", F.levenshtein("lower", "word", max_distance))
    pairs = pairs.filter((F.col("distance") >= 0) & (F.col("distance") <= max_distance))
    best = pairs.groupBy("lower").agg(
        F.min(F.struct("distance", (-F.col("freq")).alias("neg_freq"), "word")).alias("best"))
    return toks.join(best, "lower").select(
        "token", F.col("best.word").alias("correction"), F.col("best.distance").cast("int").alias("distance"))


def replace_tokens(df: DataFrame, mapping: DataFrame, text_col: str, key_cols,
                   out_col: str | None = None, min_length: int = 1) -> DataFrame:
    """Replace whole alphabetic tokens found in ``mapping(token, replacement)``.

    ``key_cols`` must identify a text; without them a digest of the text does.
    One pass: replacements are not looked up again."""
    out_col = out_col or text_col
    if not key_cols:
        return replace_tokens(with_text_key(df, text_col), mapping, text_col, [TEXT_KEY], out_col, min_length).drop(TEXT_KEY)
    keys = list(key_cols)
    hits_col, map_col = "_token", "_token_map"
    candidates = tx.explode_values(df, keys, F.array_distinct(tx.alpha_tokens(text_col, min_length)), hits_col)
    lookup = mapping.select(F.col("token").alias(hits_col), F.col("replacement"))
    hits = candidates.join(broadcast_if_small(lookup, persist=True), hits_col)
    per_row = hits.groupBy(*keys).agg(
        F.map_from_entries(F.collect_set(F.struct(hits_col, "replacement"))).alias(map_col))
    joined = df.join(per_row, keys, "left")
    rebuilt = F.array_join(F.transform(tx.alpha_pieces(text_col),
                                       lambda p: F.coalesce(F.try_element_at(F.col(map_col), p), p)), "")
    result = F.when(F.col(map_col).isNull(), F.col(text_col)).otherwise(rebuilt)
    return joined.withColumn(out_col, result).drop(map_col)


def correct_spelling(df: DataFrame, lexicon: DataFrame, abbreviations: DataFrame | None = None,
                     text_col: str = "text", key_cols=None, out_col: str | None = None,
                     max_distance: int = 1) -> DataFrame:
    """Correct misspelt words of ``text_col`` against ``lexicon(word, freq)``;
    see ``spelling_corrections`` for the rule.  NULL stays NULL."""
    tokens = tx.explode_values(df, [], F.array_distinct(tx.alpha_tokens(text_col, MIN_CORRECTED_LENGTH)),
                               "token")
    corrections = spelling_corrections(tokens, lexicon, abbreviations, max_distance)
    mapping = corrections.select("token", F.col("correction").alias("replacement"))
    return replace_tokens(df, mapping, text_col, key_cols, out_col, MIN_CORRECTED_LENGTH)


def expand_abbreviations(df: DataFrame, abbreviations: DataFrame, text_col: str = "text",
                         key_cols=None, out_col: str | None = None) -> DataFrame:
    """Replace tokens equal (case included) to an abbreviation by its
    expansion, in one pass.  Entries with characters other than letters
    (such as 's/p') can never equal a token and never match."""
    mapping = (abbreviations.filter(F.col("abbreviation").rlike("^[A-Za-z]+$"))
               .select(F.col("abbreviation").alias("token"), F.col("expansion").alias("replacement")))
    return replace_tokens(df, mapping, text_col, key_cols, out_col)

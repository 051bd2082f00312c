"""Column expressions for note text.

Everything here is a built-in Spark expression, so it runs inside the JVM
next to the scan.  Regular expressions use Java syntax; ``(?U)`` makes ``\\s``
and ``\\d`` Unicode-aware, matching how the notes mix no-break spaces,
line breaks and non-ASCII digits into their text.

Array lambdas re-evaluate any outer expression they reference for every
element, so functions that need an array more than once take a column that
the caller has already materialised (see ``ngrams``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..presets import minimal_substrings

UNICODE_SPACE_TRIM = r"(?U)^\s+|\s+\z"
# Characters kept by normalisation: ASCII letters and digits, any white space,
# the hyphen and the ASCII apostrophe.
NOT_KEPT_CHARACTERS = r"(?U)[^a-z0-9\s'-]"
DIGIT_RUN = r"(?U)\d+"
NUMBER_TOKEN = "<num>"
ALPHA_TOKEN = r"[A-Za-z]+"
ALPHA_OR_OTHER = r"[A-Za-z]+|[^A-Za-z]+"

# Treebank-style splits that can still apply once text is normalised.
ANGLE_BRACKETS = r"([<>])"
DOUBLE_HYPHEN = r"--"
# Endings split off a word: 's 'm 'd 'll 're 've n't, and a trailing apostrophe.
CLITIC_ENDINGS = r"(?U)([^'\s])('s|'m|'d|'ll|'re|'ve|n't|')(?=\s|\z)"
# Words split in two: cannot, gonna, gotta, wanna, gimme, lemme.
SPLIT_WORDS = r"(?U)\b(can(?=not\b)|gon(?=na\b)|got(?=ta\b)|wan(?=na\b)|gim(?=me\b)|lem(?=me\b))"
NON_SPACE_RUN = r"(?U)\S+"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(lowered: Column, words) -> Column:
    """True when the (already lower-cased) text contains any of the words.

    Keywords that contain a shorter keyword are dropped first: they cannot
    change the result, and each one costs a scan of the text."""
    cond = None
    for word in minimal_substrings(words):
        test = lowered.contains(word)
        cond = test if cond is None else (cond | test)
    return cond if cond is not None else F.lit(False)


def has_whole_word(lowered: Column, word: str) -> Column:
    """The word bounded by a literal space or an end of the text.

    A regex with ``\\b`` or ``$`` would also accept 'rt.' or 'rt' before a
    final line break, so the test is spelled out with plain string matches."""
    return ((lowered == word)
            | lowered.startswith(word + " ")
            | lowered.endswith(" " + word)
            | lowered.contains(" " + word + " "))


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def sentence_boundary(abbreviations=()) -> str:
    """White space right after '.', '!' or '?', unless the mark ends one of
    the guarded abbreviations (such as 'Dr.')."""
    guards = "".join(
        f"(?<!(?<![A-Za-z]){_java_quote(a.rstrip('.'))}\\.)"
        for a in abbreviations if a.rstrip("."))
    return r"(?U)(?<=[.!?])" + guards + r"\s+"


def split_sentences(text, abbreviations=()) -> Column:
    """Array of sentences: split at boundaries, trimmed, empty pieces dropped.
    NULL stays NULL; empty or blank text gives an empty array."""
    pieces = F.split(as_col(text), sentence_boundary(abbreviations))
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, UNICODE_SPACE_TRIM, ""))
    return F.filter(trimmed, lambda s: F.length(s) > 0)


def key_sentences(text, words, abbreviations=()) -> Column:
    """The sentences whose lower-cased form contains a keyword, joined in
    order with one space; '' when none does, NULL for NULL text."""
    sentences = split_sentences(text, abbreviations)
    # Lower-case each sentence once, not once per keyword.
    pairs = F.transform(sentences, lambda s: F.struct(s.alias("s"), F.lower(s).alias("l")))
    kept = F.filter(pairs, lambda p: contains_any(p["l"], words))
    return F.array_join(F.transform(kept, lambda p: p["s"]), " ")


def normalize(text) -> Column:
    """Lower-case, then delete every character other than ASCII letters and
    digits, white space, hyphen and apostrophe (nothing is replaced by a
    space, and white space is kept as it is)."""
    return F.regexp_replace(F.lower(as_col(text)), NOT_KEPT_CHARACTERS, "")


def mask_numbers(text, token: str = NUMBER_TOKEN) -> Column:
    """Every maximal run of decimal digits becomes the placeholder."""
    return F.regexp_replace(as_col(text), DIGIT_RUN, token.replace("\\", "\\\\").replace("$", "\\$"))


def clean_text(text, words, abbreviations=()) -> Column:
    """Key sentences, normalised, digits masked (the training preparation)."""
    return mask_numbers(normalize(key_sentences(text, words, abbreviations)))


def tokenize(text) -> Column:
    """Treebank-style word tokens of cleaned text.

    '<' and '>' stand alone (so '<num>' is three tokens), '--' stands alone,
    a single hyphen stays inside its word, the endings 's 'm 'd 'll 're 've
    n't and a trailing apostrophe split off, and cannot, gonna, gotta, wanna,
    gimme, lemme split in two.  '' gives [] and NULL gives NULL."""
    padded = F.regexp_replace(as_col(text), ANGLE_BRACKETS, " $1 ")
    padded = F.regexp_replace(padded, DOUBLE_HYPHEN, " -- ")
    padded = F.regexp_replace(padded, CLITIC_ENDINGS, "$1 $2")
    padded = F.regexp_replace(padded, SPLIT_WORDS, "$1 ")
    return F.regexp_extract_all(padded, F.lit(NON_SPACE_RUN), 0)


def remove_stop_words(tokens, stop_words) -> Column:
    """Tokens not in the stop list (case-sensitive); order and repeats kept."""
    stop = list(dict.fromkeys(stop_words))
    if not stop:
        return as_col(tokens)
    return F.filter(as_col(tokens), lambda t: ~t.isin(stop))


def ngrams(tokens: str | Column, lo: int = 1, hi: int = 5) -> Column:
    """All contiguous lo..hi-grams, ordered by n and then start position.

    ``tokens`` should be a column reference, not a computed expression: it is
    read inside the lambdas."""
    toks = as_col(tokens)
    n_tok = F.size(toks)
    def grams_of(n: int) -> Column:
        # A one-argument lambda: PySpark reads a second parameter as the index.
        return F.transform(F.sequence(F.lit(1), n_tok - n + 1),
                           lambda i: F.array_join(F.slice(toks, i, n), " "))

    parts = [F.when(n_tok >= n, grams_of(n)).otherwise(F.array().cast("array<string>"))
             for n in range(lo, hi + 1)]
    combined = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.when(toks.isNull(), F.lit(None).cast("array<string>")).otherwise(combined)


def alpha_tokens(text, min_length: int = 1) -> Column:
    """Maximal runs of ASCII letters of at least ``min_length`` letters."""
    pattern = ALPHA_TOKEN if min_length <= 1 else "[A-Za-z]{%d,}" % min_length
    return F.regexp_extract_all(as_col(text), F.lit(pattern), 0)


def alpha_pieces(text) -> Column:
    """The text cut into letter runs and the runs between them; joining the
    pieces gives the text back exactly."""
    return F.regexp_extract_all(as_col(text), F.lit(ALPHA_OR_OTHER), 0)


def md5_bucket(*parts) -> Column:
    """First eight hex digits of md5 over ':'-joined parts, as an unsigned
    integer (0 .. 2^32 - 1).  NULL parts are written as ''."""
    joined = F.concat_ws(":", *[F.coalesce(as_col(p).cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 8), 16, 10).cast("long")


def explode_values(df, keep, array_expr: Column, alias: str):
    """One row per non-NULL array element, with the ``keep`` columns.

    An inner ``explode`` makes Spark infer a ``size(array) > 0`` filter and
    push it below the projection that defines the array, where it recomputes
    the whole array expression (inside array lambdas, once per element).  The
    outer form plus a NULL filter on the generated column avoids that."""
    return (df.select(*keep, F.explode_outer(array_expr).alias(alias))
            .filter(F.col(alias).isNotNull()))

"""SQL fragments for DuckDB versions of the jobs, used by the tests as an
independent statement of what each job returns.

DuckDB's regular expressions are RE2: ``\\s`` is ASCII-only and there is no
look-behind, so white space is spelled out as the Unicode White_Space set and
sentence ends are marked with chr(31) before splitting.
"""

from __future__ import annotations

from ..presets import INGEST_SUBSTRINGS, INGEST_WORDS

# Unicode White_Space, the set Java's (?U)\s matches.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def contains_any(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, {quote(w)})" for w in words) + ")"


def whole_word(expr: str, word: str) -> str:
    w = quote(word)
    return (f"({expr} = {w} OR starts_with({expr}, {quote(word + ' ')}) "
            f"OR ends_with({expr}, {quote(' ' + word)}) OR contains({expr}, {quote(' ' + word + ' ')}))")


def ingest_match(text: str) -> str:
    low = f"lower({text})"
    tests = [contains_any(low, INGEST_SUBSTRINGS)] + [whole_word(low, w) for w in INGEST_WORDS]
    return f"({text} IS NOT NULL AND (" + " OR ".join(tests) + "))"


def utc_date(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def sentences(text: str) -> str:
    marked = f"regexp_replace({text}, '([.!?])[{WS}]+', '\\1' || chr(31), 'g')"
    trimmed = f"list_transform(string_split({marked}, chr(31)), lambda s: regexp_replace(s, '^[{WS}]+|[{WS}]+$', '', 'g'))"
    return f"list_filter({trimmed}, lambda s: length(s) > 0)"


def key_sentences(text: str, words) -> str:
    return f"array_to_string(list_filter({sentences(text)}, lambda s: {contains_any('lower(s)', words)}), ' ')"


def normalize(text: str) -> str:
    return f"regexp_replace(lower({text}), '[^a-z0-9{WS}''-]', '', 'g')"


def mask_numbers(text: str) -> str:
    return f"regexp_replace({text}, '\\p{{Nd}}+', '<num>', 'g')"


def clean_text(text: str, words) -> str:
    return mask_numbers(normalize(key_sentences(text, words)))


STAGING_SELECT = ("pat_clin_num AS pt_id, doc_uid AS doc_id, doc_created_ts AS doc_date, "
                  "doc_revised_ts AS revision_date, doc_full_text AS text")

NOTE_VERSIONS = ("(SELECT DISTINCT ON (doc_uid, doc_version) doc_uid, doc_version, doc_full_text "
                 "FROM clinical_notes)")


# Words split in two, as (first part, second part).
SPLIT_PAIRS = (("can", "not"), ("gon", "na"), ("got", "ta"), ("wan", "na"), ("gim", "me"), ("lem", "me"))


def tokens(text: str) -> str:
    """Treebank-style tokens; RE2 has no look-ahead, so the white space after
    a clitic is matched and written back."""
    p = f"regexp_replace({text}, '([<>])', ' \\1 ', 'g')"
    p = f"regexp_replace({p}, '--', ' -- ', 'g')"
    p = (f"regexp_replace({p}, '([^''{WS}])(''s|''m|''d|''ll|''re|''ve|n''t|'')([{WS}]|$)', "
         f"'\\1 \\2\\3', 'g')")
    for a, b in SPLIT_PAIRS:
        p = f"regexp_replace({p}, '\\b({a})({b})\\b', '\\1 \\2', 'g')"
    return f"regexp_extract_all({p}, '[^{WS}]+')"


def remove_stop_words(tokens_expr: str, stop_words) -> str:
    words = "[" + ", ".join(quote(w) for w in stop_words) + "]"
    return f"list_filter({tokens_expr}, lambda x: NOT list_contains({words}, x))"


def ngrams(tokens_expr: str, lo: int = 1, hi: int = 5) -> str:
    parts = [f"[array_to_string({tokens_expr}[i:i + {n - 1}], ' ') for i in range(1, len({tokens_expr}) - {n} + 2)]"
             for n in range(lo, hi + 1)]
    return "(" + " || ".join(parts) + ")"


def terms_of(source: str, keep: str, text: str, keywords, stop_words) -> str:
    """A subquery of ``keep`` columns and the terms of cleaned ``text`` (no
    dictionaries).  The tokens get a column of their own first, since the
    n-gram expression reads them ten times."""
    tk = remove_stop_words(tokens(clean_text(text, keywords)), stop_words)
    return (f"(SELECT {keep}, {ngrams('tk')} AS terms FROM "
            f"(SELECT {keep}, {tk} AS tk FROM {source}))")


def corrections(texts: str, text_col: str, max_distance: int = 1) -> str:
    """``(token, replacement, distance)`` for every misspelt token of the texts,
    by comparing each unknown token with every lexicon word of similar length."""
    return f"""(SELECT token, replacement, distance FROM (
  SELECT u.token, lower(l.word) AS replacement, levenshtein(u.low, lower(l.word)) AS distance,
         row_number() OVER (PARTITION BY u.token
                            ORDER BY levenshtein(u.low, lower(l.word)), l.freq DESC, lower(l.word)) AS rn
  FROM (SELECT token, lower(token) AS low
        FROM (SELECT DISTINCT unnest(regexp_extract_all({text_col}, '[A-Za-z]{{4,}}')) AS token FROM {texts}) t
        WHERE NOT EXISTS (SELECT 1 FROM lexicon x WHERE lower(x.word) = lower(t.token))
          AND NOT EXISTS (SELECT 1 FROM abbreviations a WHERE a.abbreviation = t.token)) u
  JOIN lexicon l ON abs(length(u.low) - length(l.word)) <= {max_distance}
  WHERE levenshtein(u.low, lower(l.word)) <= {max_distance}) WHERE rn = 1)"""


EXPANSIONS = ("(SELECT abbreviation AS token, expansion AS replacement FROM abbreviations "
              "WHERE regexp_full_match(abbreviation, '[A-Za-z]+'))")


def replaced(texts: str, keys: str, text_col: str, mapping: str, out_col: str) -> str:
    """``keys`` and ``out_col``: each text with whole letter runs found in
    ``mapping(token, replacement)`` replaced, the rest kept."""
    pieces = f"regexp_extract_all({text_col}, '[A-Za-z]+|[^A-Za-z]+')"
    return f"""(SELECT {keys}, CASE WHEN s.{text_col} IS NULL THEN NULL ELSE coalesce(r.txt, '') END AS {out_col}
  FROM {texts} s LEFT JOIN (
    SELECT {keys}, string_agg(coalesce(m.replacement, p.piece), '' ORDER BY p.pos) AS txt
    FROM (SELECT {keys}, unnest({pieces}) AS piece, unnest(generate_series(1, len({pieces}))) AS pos
          FROM {texts}) p
    LEFT JOIN {mapping} m ON m.token = p.piece
    GROUP BY {keys}) r USING ({keys}))"""


def scoring_clean(texts: str, keys: str, text_col: str, keywords) -> str:
    """``keys``, clean_text and clean_status of the scoring preparation with
    both dictionaries."""
    ks = f"(SELECT {keys}, {text_col} AS _orig, {key_sentences(text_col, keywords)} AS t0 FROM {texts})"
    c1 = replaced(ks, keys, "t0", corrections(ks, "t0"), "t1")
    c2 = replaced(c1, keys, "t1", EXPANSIONS, "t2")
    return f"""(SELECT {keys}, clean_text,
  CASE WHEN _orig IS NULL THEN 'null_text' WHEN clean_text = '' THEN 'no_key_sentence' ELSE 'ok' END AS clean_status
  FROM (SELECT k.*, {mask_numbers(normalize('c.t2'))} AS clean_text FROM {ks} k JOIN {c2} c USING ({keys})))"""


def terms_of_clean(source: str, keep: str, clean_col: str, stop_words) -> str:
    """Like ``terms_of`` for text that is already cleaned."""
    tk = remove_stop_words(tokens(clean_col), stop_words)
    return (f"(SELECT {keep}, {ngrams('tk')} AS terms FROM "
            f"(SELECT {keep}, {tk} AS tk FROM {source}))")

"""Domain vocabulary: keyword presets, stop-word rules and column names.

The three keyword lists differ on purpose.  Ingest selects candidate notes in
the raw table; scoring and training choose the sentences worth keeping.
"""

from __future__ import annotations

# Substrings that select a raw note at ingest (matched in the lower-cased text).
INGEST_SUBSTRINGS = (
    "radiation", "irradiation", "re-irradiation", "radiotherapy", "brachy",
    "radiosurgery", "chemoradiation",
)
# Whole words that also select a raw note at ingest; only a space or an end of
# the text bounds them.
INGEST_WORDS = ("rt",)

# Sentence keywords used when cleaning notes for scoring.
SCORING_KEYWORDS = (
    "radiation", "irradiation", "re-irradiation", "radiotherapy", "brachy",
    "brachytherapy", "radiosurgery", "chemoradiation", "rt",
)
# Sentence keywords used when cleaning the labelled corpus for training.
TRAINING_KEYWORDS = (
    "radiation", "irradiation", "re-irradiation", "radiotherapy", "brachy",
    "brachytherapy", "radiosurgery", "chemoradiation", "cancer", "tumor",
    "remission", "metastatic",
)

KEYWORD_PRESETS = {
    "ingest": INGEST_SUBSTRINGS,
    "scoring": SCORING_KEYWORDS,
    "training": TRAINING_KEYWORDS,
}

# Spark's built-in English stop words (StopWordsRemover.loadDefaultStopWords
# "english"), in its order; kept here so SQL statements can use them too.
SPARK_ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom",
    "this", "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but",
    "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few",
    "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would"
)

# Added to the built-in English stop words.
EXTRA_STOP_WORDS = ("patient",)
# Negations that carry meaning; never removed.
KEPT_NEGATIONS = ("no", "not", "without", "never", "denies")

NGRAM_RANGE = (1, 5)

# The five columns every stage between ingest and review carries.
STAGING_COLUMNS = ("pt_id", "doc_id", "doc_date", "revision_date", "text")

# How the raw note table names the staging columns.
RAW_NOTE_MAPPING = {
    "pt_id": "pat_clin_num",
    "doc_id": "doc_uid",
    "doc_date": "doc_created_ts",
    "revision_date": "doc_revised_ts",
    "text": "doc_full_text",
}


def keywords(preset_or_list) -> tuple[str, ...]:
    """Resolve a preset name or pass a keyword list through."""
    if isinstance(preset_or_list, str):
        return KEYWORD_PRESETS[preset_or_list]
    return tuple(preset_or_list)


def minimal_substrings(words) -> tuple[str, ...]:
    """Drop keywords that contain another keyword, since the shorter one
    already matches every text the longer one does ('radiation' covers
    'irradiation').  Order of first appearance is kept."""
    words = list(dict.fromkeys(words))
    return tuple(w for w in words
                 if not any(o != w and o in w for o in words))


def default_stop_words() -> list[str]:
    """Spark's built-in English list plus the extra words, minus negations."""
    return stop_words_from(SPARK_ENGLISH_STOP_WORDS)


def stop_words_from(base) -> list[str]:
    words = list(dict.fromkeys(list(base) + list(EXTRA_STOP_WORDS)))
    return [w for w in words if w not in KEPT_NEGATIONS]

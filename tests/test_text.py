"""Sentence splitting, key sentences, normalisation, tokens and n-grams."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from notesift.functions import text as tx
from notesift.operators import cleaning as cl
from notesift.operators.features import term_counts
from notesift.presets import SCORING_KEYWORDS, TRAINING_KEYWORDS, default_stop_words


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


CLEANING = [
    ("Seen today. Radiation in 2020, 60.5 Gy. Lungs clear.", "radiation in <num> <num> gy", "radiation in <num> <num> gy"),
    ("Heart is regular. No tumor seen.", "no tumor seen", "heart is regular"),
    ("Re-irradiation at T4/T5 wasn't offered.", "re-irradiation at t<num>t<num> wasn't offered",
     "re-irradiation at t<num>t<num> wasn't offered"),
    ("Radiation (café) & rest.", "radiation caf  rest", "radiation caf  rest"),
    ("Lungs clear.", "", ""),
    (None, None, None),
    ("   \n ", "", ""),
]


@pytest.mark.parametrize("text,training,scoring", CLEANING)
def test_cleaning_presets(spark, text, training, scoring):
    assert one(spark, lambda c: tx.clean_text(c, TRAINING_KEYWORDS), text) == training
    assert one(spark, lambda c: tx.clean_text(c, SCORING_KEYWORDS), text) == scoring


@pytest.mark.parametrize("text,expected", [
    ("Lungs clear. Heart regular.", ["Lungs clear.", "Heart regular."]),
    ("Temp 98.2F today.", ["Temp 98.2F today."]),
    ("temp.98 noted", ["temp.98 noted"]),
    ("Seen by Dr. Velnor.", ["Seen by Dr.", "Velnor."]),
    ("One!\r\n\r\nTwo? Three", ["One!", "Two?", "Three"]),
    ("  lead and trail.  ", ["lead and trail."]),
    ("", []),
    (None, None),
])
def test_split_sentences(spark, text, expected):
    assert one(spark, tx.split_sentences, text) == expected


def test_abbreviation_guard(spark):
    assert one(spark, lambda c: tx.split_sentences(c, ["Dr."]), "Seen by Dr. Velnor. Fine.") == \
        ["Seen by Dr. Velnor.", "Fine."]


@pytest.mark.parametrize("text,expected", [
    ("132/78", "13278"), ("98.2F", "982f"), ("s/p", "sp"), ("Radiation (café) & rest.", "radiation caf  rest"),
    ("it’s ok", "its ok"), ("A\r\nB", "a\r\nb"), (None, None)])
def test_normalize(spark, text, expected):
    assert one(spark, tx.normalize, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("60.5 Gy", "<num>.<num> Gy"), ("T4/T5", "T<num>/T<num>"), ("2020,", "<num>,"),
    ("٣٤ days", "<num> days"), (None, None)])
def test_mask_numbers(spark, text, expected):
    assert one(spark, tx.mask_numbers, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("the patient has no prior radiation", ["the", "patient", "has", "no", "prior", "radiation"]),
    ("radiation in <num>", ["radiation", "in", "<", "num", ">"]),
    ("hodgkin's wasn't treated", ["hodgkin", "'s", "was", "n't", "treated"]),
    ("cannot gonna gotta wanna gimme lemme", ["can", "not", "gon", "na", "got", "ta", "wan", "na",
                                              "gim", "me", "lem", "me"]),
    ("a--b well-known patients' i'll we're i've i'm he'd", [
        "a", "--", "b", "well-known", "patients", "'", "i", "'ll", "we", "'re", "i", "'ve", "i", "'m", "he", "'d"]),
    ("t<num>t<num>", ["t", "<", "num", ">", "t", "<", "num", ">"]),
    ("", []),
    (None, None),
])
def test_tokenize(spark, text, expected):
    assert one(spark, tx.tokenize, text) == expected


def test_stop_words(spark):
    words = default_stop_words()
    assert "patient" in words and not {"no", "not", "without", "never", "denies"} & set(words)
    assert len(set(words)) == 181 + 1 - 2
    got = one(spark, lambda c: tx.remove_stop_words(tx.tokenize(c), words), "the patient has no prior radiation")
    assert got == ["no", "prior", "radiation"]


def test_ngrams(spark):
    df = spark.createDataFrame([(1, ["no", "prior", "radiation"]), (2, ["a", "a"]), (3, []), (4, None)],
                               "k int, tokens array<string>")
    got = {r.k: r.terms for r in cl.ngrams(df, "tokens").collect()}
    assert got[1] == ["no", "prior", "radiation", "no prior", "prior radiation", "no prior radiation"]
    assert got[2] == ["a", "a", "a a"]
    assert got[3] == [] and got[4] is None


def test_term_counts_match_python_counter(spark, small):
    notes = spark.read.parquet(f"{small}/clinical_notes.parquet").select("doc_uid", "doc_version", "doc_full_text")
    notes = notes.dropDuplicates(["doc_uid", "doc_version"])
    cleaned = cl.clean_for_scoring(notes, text_col="doc_full_text", key_cols=["doc_uid", "doc_version"])
    with_terms = cl.text_to_terms(cleaned, "clean_text", "terms").persist()
    expected = Counter()
    for r in with_terms.collect():
        for term, n in Counter(r.terms or []).items():
            expected[(r.doc_uid, r.doc_version, term)] = n
    got = {(r.doc_uid, r.doc_version, r.term): r.tf
           for r in term_counts(with_terms, ["doc_uid", "doc_version"]).collect()}
    assert got == dict(expected)


def test_key_sentences_scoring_matches_rt_inside_words(spark):
    assert one(spark, lambda c: tx.key_sentences(c, SCORING_KEYWORDS), "Heart is regular. Lungs clear.") == \
        "Heart is regular."


def test_stop_word_override_keeps_rules(spark, small):
    from notesift.plans import text
    got = text.remove_stopwords(spark, small, base_stop_words=["no", "radiation", "the"]).collect()
    for r in got:
        assert not {"radiation", "the", "patient"} & set(r.tokens or [])


def test_stop_word_literal_matches_spark(spark):
    from pyspark.ml.feature import StopWordsRemover
    from notesift.presets import SPARK_ENGLISH_STOP_WORDS
    assert list(SPARK_ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")

"""Spelling correction and abbreviation expansion, checked against a
brute-force Python version over every lexicon word."""

import re

import pytest
from pyspark.sql import functions as F

from notesift.operators import dictionaries as dic
from notesift.operators.cleaning import clean_for_scoring


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_correct(text, lexicon, abbreviations, max_distance):
    if text is None:
        return None
    words = {w.lower(): f for w, f in lexicon}

    def fix(m):
        tok = m.group(0)
        low = tok.lower()
        if len(tok) < 4 or low in words or tok in abbreviations:
            return tok
        best = None
        for w, f in words.items():
            if abs(len(w) - len(low)) > max_distance:
                continue
            d = levenshtein(low, w)
            if d <= max_distance:
                key = (d, -f, w)
                best = key if best is None or key < best else best
        return best[2] if best else tok
    return re.sub(r"[A-Za-z]+", fix, text)


LEXICON = [("prior", 9), ("radiation", 5), ("dose", 9), ("base", 2), ("therapy", 4), ("tumor", 3)]
ABBREVIATIONS = [("RT", "radiation therapy"), ("XRT", "external radiation therapy"), ("Pt", "patient"),
                 ("s/p", "status post"), ("DM2", "type 2 diabetes")]


@pytest.fixture()
def tables(spark):
    lex = spark.createDataFrame(LEXICON, "word string, freq bigint")
    abbr = spark.createDataFrame(ABBREVIATIONS, "abbreviation string, expansion string")
    return lex, abbr


TEXTS = ["prior radiaton.", "dase", "radaition", "Had RT, not IMRT.", None, "", "Radiaton and RADIATON ok",
         "tumr tumour thrapy, s/p XRT; Pt DM2", "base dose bse"]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_correct_spelling_matches_brute_force(spark, tables, max_distance):
    lex, abbr = tables
    df = spark.createDataFrame(list(enumerate(TEXTS)), "k int, text string")
    got = {r.k: r.c for r in dic.correct_spelling(df, lex, abbr, "text", ["k"], "c", max_distance).collect()}
    abbreviations = {a for a, _ in ABBREVIATIONS}
    for k, text in enumerate(TEXTS):
        assert got[k] == brute_correct(text, LEXICON, abbreviations, max_distance), text


def test_correct_spelling_on_real_notes(spark, small):
    lex = spark.read.parquet(f"{small}/lexicon.parquet")
    abbr = spark.read.parquet(f"{small}/abbreviations.parquet")
    notes = spark.read.parquet(f"{small}/clinical_notes.parquet").select("doc_uid", "doc_version", "doc_full_text")
    notes = notes.dropDuplicates(["doc_uid", "doc_version"]).orderBy("doc_uid", "doc_version").limit(40)
    got = dic.correct_spelling(notes, lex, abbr, "doc_full_text", ["doc_uid", "doc_version"], "c").collect()
    lexicon = [(r.word, r.freq) for r in lex.collect()]
    abbreviations = {r.abbreviation for r in abbr.collect()}
    for r in got:
        assert r.c == brute_correct(r.doc_full_text, lexicon, abbreviations, 1)


def test_expand_abbreviations_one_pass(spark, tables):
    _, abbr = tables
    rows = [(1, "Pt had XRT."), (2, "IMRTs and rt stay"), (3, "s/p RT, DM2"), (4, None), (5, "RT RT")]
    df = spark.createDataFrame(rows, "k int, text string")
    got = {r.k: r.e for r in dic.expand_abbreviations(df, abbr, "text", ["k"], "e").collect()}
    assert got == {1: "patient had external radiation therapy.", 2: "IMRTs and rt stay",
                   3: "s/p radiation therapy, DM2", 4: None, 5: "radiation therapy radiation therapy"}


def test_text_key_handles_repeated_rows(spark, tables):
    lex, abbr = tables
    df = spark.createDataFrame([("prior radiaton",), ("prior radiaton",), ("dase",)], "text string")
    got = sorted(r.c for r in dic.correct_spelling(df, lex, abbr, "text", None, "c").collect())
    assert got == ["dose", "prior radiation", "prior radiation"]


def test_no_cartesian_product(spark, tables):
    lex, abbr = tables
    df = spark.createDataFrame([(1, "radiaton")], "k int, text string")
    plan = dic.correct_spelling(df, lex, abbr, "text", ["k"], "c")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dictionary_steps_share_the_key_sentences(spark):
    """Notes are read for their key sentences and for the result, not for every step."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    notes = spark.createDataFrame([(i, f"Treated with radiaton and RT for ca {'x' * i}.") for i in range(1, 21)], "id long, text string")
    lexicon = spark.createDataFrame([("radiation", 9), ("treated", 5)], "word string, freq long")
    abbreviations = spark.createDataFrame([("RT", "radiation therapy")], "abbreviation string, expansion string")
    cleaned = clean_for_scoring(notes.mapInArrow(counted, notes.schema), lexicon=lexicon, abbreviations=abbreviations).collect()
    assert all("radiation and radiation therapy" in r.clean_text for r in cleaned)
    assert read.value <= 2 * len(cleaned)

"""The stages from documents to training windows, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from notesift.llm.packing import WINDOW

COLUMNS = "doc_id long, text string, lang string, score string, n_chars int"
SOUNDS = {"aa": "ka lo mi tu re so va ni", "bb": "schr pf tz ung ber ach zu enk"}


def prose(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    plain = [(i, prose(lang, 120, i), lang, "kept", 0) for i, lang in enumerate(["aa", "bb"] * 20)]
    return [*plain, (50, plain[0][1], "aa", "kept", 0), (50, prose("bb", 90, 50), None, "kept", 0), plain[3], (51, None, "aa", None, 0),
            (52, "12 !?", None, None, 0), (53, prose("aa", 90, 53), None, None, 0), (54, "ann.lee@example.org " + prose("aa", 90, 54), None, None, 0)]


def test_every_kept_document_gets_its_language(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    out = corpus_pipeline.known_language(spark, docs, "")
    assert out.schema.names == docs.schema.names
    found = {(r.doc_id, r.text[:9]): (r.lang, r.score) for r in out.collect()}
    assert not {51, 52} & {i for i, _ in found}
    assert found[53, rows[-2][1][:9]] == ("aa", None) and found[50, rows[41][1][:9]] == ("bb", "kept")


def test_one_document_of_each_group_stays_also_with_repeated_ids(spark, rows):
    out = corpus_pipeline.one_per_group(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    texts = [r.text for r in out if r.text]
    assert sorted(texts) == sorted({r[1] for r in rows if r[1]})


def test_the_whole_run_packs_every_document_that_stays(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    item = rows[5][1]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r[0] for r in rows} - {51, 52, 5}
    assert {p.doc_id for p in pieces} - {0} == kept - {0}
    assert all(p.offset + p.length <= WINDOW and len(np.frombuffer(p.ids, "<u4")) == p.length for p in pieces)


def test_nothing_gives_nothing(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert corpus_pipeline.known_language(spark, empty, "").count() == 0
    assert corpus_pipeline.one_per_group(spark, empty, "").count() == 0
    assert corpus_pipeline.pseudonymous(spark, empty, "").count() == 0
    assert corpus_pipeline.packed(spark, empty, "").count() == 0

"""Vocabulary, TF-IDF (long table and vectors) and linear scores."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from notesift.operators import features as fe
from notesift.operators import model as md
from notesift.operators.deployed import deployed_model
from notesift.plans import deployed


def test_tfidf_fixture(spark):
    docs = spark.createDataFrame([(1, ["no", "radiation"]), (2, ["radiation", "radiation", "therapy"]),
                                  (3, ["no", "therapy", "radiation"])], "k int, terms array<string>")
    vocab = fe.fit_vocabulary(docs)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert idf["radiation"] == pytest.approx(1.0) and idf["no"] == pytest.approx(1.287682, abs=1e-6)
    w = {(r.k, r.term): r.weight for r in fe.tfidf(docs, ["k"], vocab).collect()}
    assert w[(1, "no")] == pytest.approx(0.789807, abs=1e-6)
    assert w[(1, "radiation")] == pytest.approx(0.613356, abs=1e-6)
    assert w[(2, "radiation")] == pytest.approx(0.840802, abs=1e-6)
    assert w[(2, "therapy")] == pytest.approx(0.541343, abs=1e-6)
    assert w[(3, "no")] == pytest.approx(0.619805, abs=1e-6)
    assert w[(3, "radiation")] == pytest.approx(0.481334, abs=1e-6)
    vectors = md.vectorize(docs, md.number_terms(vocab))
    terms = sorted(idf)
    for r in vectors.collect():
        for i, v in zip(r.term_ids, r.weights):
            assert w[(r.k, terms[i])] == pytest.approx(v, abs=1e-9)


def test_idf_counts_documents_without_terms(spark):
    docs = spark.createDataFrame([(1, ["a"]), (2, []), (3, None)], "k int, terms array<string>")
    (row,) = fe.fit_vocabulary(docs).collect()
    assert row.doc_freq == 1 and row.idf == pytest.approx(math.log(4 / 2) + 1)


def test_prune_vocabulary_ranks_with_tie_break(spark):
    vocab = spark.createDataFrame([("b", 3, 1.0), ("a", 3, 1.0), ("c", 5, 1.0), ("d", 1, 1.0)],
                                  "term string, doc_freq bigint, idf double")
    got = [(r.term, r.rank) for r in fe.prune_vocabulary(vocab, min_df=2, max_terms=2).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2)]


def test_weights_have_unit_norm(spark, small):
    from notesift.plans import text
    model = deployed_model(spark.read.parquet(f"{small}/model_terms.parquet"), 2)
    w = fe.tfidf(text.note_terms(spark, small), ["doc_uid", "doc_version"], model.terms)
    norms = w.groupBy("doc_uid", "doc_version").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r.s - 1.0) < 1e-9 for r in norms)


def test_deployed_margin_matches_python(spark, small):
    model_rows = spark.read.parquet(f"{small}/model_terms.parquet").filter("model_version = 2").collect()
    coef = {r.term: (r.idf, r.coef) for r in model_rows}
    intercept = model_rows[0].intercept
    scored = deployed.labelled_predictions(spark, small, 2)
    from notesift.operators.cleaning import text_to_terms
    with_terms = text_to_terms(scored, "clean_text", "terms").collect()
    assert with_terms
    for r in with_terms:
        tf = Counter(r.terms or [])
        ws = {t: n * coef[t][0] for t, n in tf.items() if t in coef}
        norm = math.sqrt(sum(v * v for v in ws.values()))
        margin = intercept + (sum(ws[t] * coef[t][1] for t in ws) / norm if norm else 0.0)
        assert r.margin == pytest.approx(margin, abs=1e-9)
        assert r.predicted_label == (1 if margin > 0 else 0)


def test_note_scores_the_same_alone_and_in_a_batch(spark, small):
    model = deployed_model(spark.read.parquet(f"{small}/model_terms.parquet"), 2)
    texts = [r.t for r in spark.read.parquet(f"{small}/labelled_notes.parquet").selectExpr("text as t").collect()[:5]]
    batch = spark.createDataFrame([(t,) for t in texts], "t string")
    from notesift.operators.cleaning import clean_for_scoring
    together = {r.t: r.margin for r in model.score_clean_text(clean_for_scoring(batch, "t"), "clean_text").collect()}
    for t in texts:
        alone = spark.createDataFrame([(t,)], "t string")
        (r,) = model.score_clean_text(clean_for_scoring(alone, "t"), "clean_text").collect()
        assert r.margin == pytest.approx(together[t], abs=1e-12)


def test_uncapped_prune_matches_capped_ranks(spark):
    rows = [(f"t{i:03d}", (i * 37) % 11 + 1, 1.0) for i in range(300)]
    vocab = spark.createDataFrame(rows, "term string, doc_freq bigint, idf double")
    capped = {r.term: r.rank for r in fe.prune_vocabulary(vocab, 2, 1000).collect()}
    uncapped = {r.term: r.rank for r in fe.prune_vocabulary(vocab, 2, None).collect()}
    expected = sorted((t for t, d, _ in rows if d >= 2), key=lambda t: (-dict((r[0], r[1]) for r in rows)[t], t))
    assert capped == uncapped == {t: i + 1 for i, t in enumerate(expected)}


def test_ungrouped_top_features(spark):
    from notesift.operators import evaluate as ev
    coefs = spark.range(0, 5000).selectExpr("cast(id as string) as term", "((id * 7919) % 5000) - 2500.0 as coef")
    got = [r.feature for r in ev.top_features(coefs, 3).orderBy("rank").collect()]
    want = sorted(((abs(((i * 7919) % 5000) - 2500.0), str(i)) for i in range(5000)), key=lambda x: (-x[0], x[1]))
    assert got == [t for _, t in want[:3]]

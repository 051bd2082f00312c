"""Split, weights, folds, the fitted objective and model persistence."""

import hashlib

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from newton import newton_fit
from notesift.operators import linear_fits as lf
from notesift.operators import model as md
from notesift.operators.deployed import TermModel, deployed_model
from notesift.plans import deployed, training


def test_split_hash_matches_md5(spark, small):
    df = md.split_train_test(spark.read.parquet(f"{small}/labelled_notes.parquet"), keep_hash=True)
    for r in df.collect():
        key = f"4:{r.pt_id}:{r.text if r.text is not None else ''}"
        h = int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16)
        assert r.h == h and r.split == ("test" if h < 0.3 * 2 ** 32 else "train")


def test_folds_are_stratified_and_exact(spark, medium):
    folds = training.assign_folds(spark, medium).collect()
    split = md.split_train_test(spark.read.parquet(f"{medium}/labelled_notes.parquet"), keep_hash=True)
    train = sorted(((r.label, r.h) for r in split.filter("split = 'train'").collect()))
    expected = {}
    for label in (0, 1):
        hs = [h for lab, h in train if lab == label]
        for i, h in enumerate(hs):
            expected.setdefault((label, i % 5), 0)
            expected[(label, i % 5)] += 1
    got = {}
    for r in folds:
        got[(r.label, r.fold)] = got.get((r.label, r.fold), 0) + 1
    assert got == expected


def test_grouped_row_number_is_exact_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("o"))
    got = md.grouped_row_number(df, ["g"], ["o"], "rn", partitions=7).collect()
    for g in range(3):
        rows = sorted((r.o, r.rn) for r in got if r.g == g)
        assert [rn for _, rn in rows] == list(range(len(rows)))


def test_class_weights(spark):
    train = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "label int")
    got = {(r.mode, r.label): (r.n_rows, r.weight) for r in md.class_weight_table(train).collect()}
    assert got[("none", 0)] == (6, 1.0) and got[("balanced", 1)] == (2, pytest.approx(2.0))
    assert got[("balanced", 0)][1] == pytest.approx(8 / 12)


def objective_gradient(x, y, w_row, coef, intercept, C):
    """Gradient of 0.5 * |w|^2 + C * sum(weight * logloss)."""
    r = C * w_row * (1.0 / (1.0 + np.exp(-(x @ coef + intercept))) - y)
    return np.concatenate([coef + x.T @ r, [r.sum()]])


def dense(rows, n_terms):
    x = np.zeros((len(rows), n_terms))
    for i, r in enumerate(rows):
        x[i, r.term_ids] = r.weights
    return x, np.array([r.label for r in rows], dtype=float)


def class_weights_of(y, mode):
    return np.ones(len(y)) if mode == "none" else np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))


@pytest.mark.parametrize("C,weight", [(1.0, "none"), (10.0, "balanced")])
def test_fit_reaches_the_objective_minimum(spark, medium, C, weight):
    prep = training.prepare(spark.read.parquet(f"{medium}/labelled_notes.parquet"))
    fitted = md.fit_classifier(prep.train, prep.n_terms, C, weight)
    x, y = dense(prep.train.select("term_ids", "weights", "label").collect(), prep.n_terms)
    grad = objective_gradient(x, y, class_weights_of(y, weight), fitted.coefficients, fitted.intercept, C)
    assert np.linalg.norm(grad) < 1e-3 * max(1.0, C)


def made_up_notes(spark):
    """Invented notes whose words hint at the label, with odd rows among them."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(90):
        label = int(draw.random() < 0.35)
        words = draw.choice(["treated", "denied", "planned", "breast", "lung", "prior"], 3,
                            p=[.3, .05, .2, .15, .15, .15] if label else [.1, .3, .15, .15, .15, .15])
        rows.append((i, f"cancer {' '.join(words)}.", label))
    return spark.createDataFrame(rows + [(None, None, 0), (None, "", 1), (3, "no keyword here", 0)],
                                 "pt_id long, text string, label int")


def test_search_ranks_candidates_like_single_fits(spark):
    prep = training.prepare(made_up_notes(spark), ngram_range=(1, 2))
    search = training.grid_search_prepared(prep)
    rows = prep.train.select("term_ids", "weights", "label", "fold").collect()
    x, y = dense(rows, prep.n_terms)
    fold = np.array([r.fold for r in rows])
    expected = []
    for C in md.GRID_C:
        for mode in md.GRID_WEIGHTS:
            shares = []
            for f in range(5):
                kept, tested = fold != f, fold == f
                w = newton_fit(x[kept], y[kept], class_weights_of(y[kept], mode), C)
                shares.append((((x[tested] @ w[:-1] + w[-1]) > 0) == (y[tested] == 1)).mean())
            expected.append((C, mode, np.mean(shares)))
    # Equal means go to the smaller C, then to no weighting.
    expected.sort(key=lambda r: (-round(r[2], 12), r[0], r[1] != "none"))
    got = [tuple(r) for r in search.scores.orderBy("rank").collect()]
    assert len({round(r[2], 12) for r in expected}) < len(expected)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected], abs=1e-12)
    best = newton_fit(x, y, class_weights_of(y, search.best.class_weight), search.best.C)
    assert np.append(search.best.coefficients, search.best.intercept) == pytest.approx(best, abs=1e-3)


def test_terms_that_occur_together_are_fitted_as_one(spark):
    """The coefficients equal those of a fit with a column for every term."""
    prep = training.prepare(made_up_notes(spark), ngram_range=(1, 3))
    n_terms = prep.vocab.count()
    assert prep.n_terms < n_terms
    fitted = md.fit_classifier(prep.train, prep.n_terms, 10.0)
    got = {r.term: r.coef for r in training.coefficient_table(prep, fitted).collect()}
    numbered = md.number_terms(prep.vocab.select("term", "idf")).persist()
    rows = md.vectorize(prep.train.drop("term_ids", "weights"), numbered).select("term_ids", "weights", "label").collect()
    x, y = dense(rows, n_terms)
    expected = newton_fit(x, y, np.ones(len(y)), 10.0)
    assert got == pytest.approx({r.term: expected[r.term_id] for r in numbered.collect()}, abs=1e-4)
    assert fitted.intercept == pytest.approx(expected[-1], abs=1e-4)


def test_fits_are_the_same_in_smaller_groups(spark, monkeypatch):
    prep = training.prepare(made_up_notes(spark), ngram_range=(1, 1))
    fits = [lf.Fit(C, (1.0, 2.0), f) for C in (0.1, 10.0) for f in (0, 1)]
    with lf.Rows(prep.train) as rows:
        together = lf.fit_all(rows, fits, prep.n_terms)
        monkeypatch.setattr(lf, "MATRIX_SIZE", 1)
        apart = lf.fit_all(rows, fits, prep.n_terms)
    assert apart == pytest.approx(together, abs=1e-6)


def test_frequent_terms_that_occur_together_cost_few_passes(spark, monkeypatch):
    """A fit follows the curvature between such terms, and ends at the minimum."""
    random = np.random.default_rng(3)
    x = random.random((300, 1)) + 0.05 * random.random((300, 40)) * np.logspace(0, 1, 40)
    x /= np.linalg.norm(x, axis=1)[:, None]
    y = (x[:, 3] + 0.02 * random.standard_normal(300) > np.median(x[:, 3])).astype(int)
    train = spark.createDataFrame([(list(range(40)), row.tolist(), int(label), 0) for row, label in zip(x, y)],
                                  "term_ids array<int>, weights array<double>, label int, fold int")
    passes, evaluate = [], lf.losses_and_gradients
    monkeypatch.setattr(lf, "losses_and_gradients", lambda *args: passes.append(1) or evaluate(*args))
    with lf.Rows(train.coalesce(2)) as rows:
        fitted = lf.fit_all(rows, [lf.Fit(1000.0)], 40)[:, 0]
    assert fitted == pytest.approx(newton_fit(x, y, np.ones(300), 1000.0), abs=2e-3)
    assert len(passes) <= 30


def test_terms_of_a_single_note_are_solved_apart(spark, monkeypatch):
    """The search is left with the terms that notes share, and ends at the same minimum."""
    random = np.random.default_rng(5)
    x = np.hstack([random.random((60, 4)), np.diag(random.random(60)), np.zeros((60, 30))])
    x[np.arange(30), 64 + np.arange(30)] = 0.5  # a second term of their own for half of the notes
    x /= np.linalg.norm(x, axis=1)[:, None]
    x = np.vstack([x, x[:20], x[:20]])  # copies, some with another label or in another fold
    y, fold = random.integers(0, 2, 100), random.integers(0, 2, 100)
    notes = spark.createDataFrame([(np.flatnonzero(row).tolist(), row[row > 0].tolist(), int(label), int(f))
                                   for row, label, f in zip(x, y, fold)],
                                  "term_ids array<int>, weights array<double>, label int, fold int").repartition(3)
    searched, evaluate = set(), lf.losses_and_gradients
    monkeypatch.setattr(lf, "losses_and_gradients", lambda *args: searched.add(len(args[2])) or evaluate(*args))
    with lf.Rows(notes) as rows:
        fitted = lf.fit_all(rows, [lf.Fit(50.0, (1.0, 2.0)), lf.Fit(2.0, left_out=1)], 94)
    assert searched == {4 + 1}
    assert fitted[:, 0] == pytest.approx(newton_fit(x, y, np.where(y == 1, 2.0, 1.0), 50.0), abs=1e-4)
    assert fitted[:, 1] == pytest.approx(newton_fit(x, y, (fold != 1).astype(float), 2.0), abs=1e-5)


def test_model_reload_changes_nothing(spark, small, out_dir):
    model = deployed_model(spark.read.parquet(f"{small}/model_terms.parquet"), 2)
    labelled = spark.read.parquet(f"{small}/labelled_notes.parquet")
    before = sorted((r.pt_id, r.margin) for r in deployed.score_labelled(labelled, model).collect())
    model.save(out_dir + "/m")
    model.save(out_dir + "/m")
    loaded = TermModel.load(spark.newSession(), out_dir + "/m")
    after = sorted((r.pt_id, r.margin) for r in deployed.score_labelled(labelled, loaded).collect())
    assert before == after and loaded.intercept == model.intercept


def test_daily_scoring_with_the_trained_model(spark, small, out_dir):
    from notesift.plans import daily
    metrics = {r.metric: r.value for r in training.train_classifier(spark, small, out_dir=out_dir + "/t").collect()}
    assert metrics["n_rows"] == metrics["n_train"] + metrics["n_test"]
    got = training.classify_daily_trained_model(spark, small, "2024-01-10", out_dir=out_dir + "/c",
                                                model_dir=out_dir + "/t")
    model = TermModel.load(spark, out_dir + "/t/model")
    want = daily.classify_daily(spark, small, "2024-01-10", out_dir=out_dir + "/d", model=model, preset="scoring")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert set(model.keywords) >= {"cancer", "tumor"}


def test_driver_gets_a_single_copy_of_a_sum(spark, monkeypatch):
    notes = spark.createDataFrame([([i % 7], [1.0], i % 2, 0) for i in range(160)],
                                  "term_ids array<int>, weights array<double>, label int, fold int").repartition(16)
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.extend(part.size for entry in found for part in entry if isinstance(part, np.ndarray))
        return found

    with lf.Rows(notes) as rows:
        monkeypatch.setattr(RDD, "collect", measured)
        _, gradients = lf.losses_and_gradients(rows, [lf.Fit(1.0)], np.zeros((8, 1)))
    assert sum(sizes) == 9
    labels = np.arange(160) % 2
    expected = [(0.5 - labels[np.arange(160) % 7 == term]).sum() for term in range(7)] + [0.0]
    assert np.allclose(gradients[:, 0], expected)

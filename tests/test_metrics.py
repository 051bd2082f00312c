"""Accuracy, confusion matrix and the classification report."""

import pytest

from notesift.operators import evaluate as ev


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame(list(zip([1, 1, 1, 0, 0], [1, 1, 0, 0, 1])), "label int, predicted_label int")


def test_accuracy(pairs):
    (r,) = ev.accuracy(pairs).collect()
    assert (r.n_rows, r.n_correct, r.accuracy) == (5, 3, pytest.approx(0.6))


def test_accuracy_of_nothing_is_null(spark):
    (r,) = ev.accuracy(spark.createDataFrame([], "label int, predicted_label int")).collect()
    assert r.n_rows == 0 and r.accuracy is None


def test_confusion_matrix(pairs, spark):
    got = {(r.label, r.prediction): r.n for r in ev.confusion_matrix(pairs).collect()}
    assert got == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    only_ones = spark.createDataFrame([(1, 1)], "label int, predicted_label int")
    assert {(r.label, r.prediction): r.n for r in ev.confusion_matrix(only_ones).collect()}[(0, 0)] == 0


def test_classification_report(pairs):
    rows = {r.row_name: r for r in ev.classification_report(pairs).collect()}
    assert rows["0"].precision == pytest.approx(0.5) and rows["0"].f1 == pytest.approx(0.5)
    assert rows["0"].support == 2
    assert rows["1"].recall == pytest.approx(2 / 3) and rows["1"].support == 3
    assert rows["accuracy"].precision is None and rows["accuracy"].f1 == pytest.approx(0.6)
    assert rows["macro avg"].f1 == pytest.approx(0.583333, abs=1e-6)
    assert rows["weighted avg"].f1 == pytest.approx(0.6) and rows["weighted avg"].support == 5


def test_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, predicted_label int")
    rows = {r.row_name: r for r in ev.classification_report(df).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].recall == 0.0 and rows["1"].f1 == 0.0


def test_top_features_rank_by_magnitude_then_term(spark):
    coefs = spark.createDataFrame([("b", -2.0), ("a", 2.0), ("c", 1.0), (None, 9.0)], "term string, coef double")
    got = [(r.rank, r.feature, r.importance, r.coef) for r in ev.top_features(coefs, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2.0, 2.0), (2, "b", 2.0, -2.0)]

"""Retraining on reviewers' decisions, with notes and decisions made up for the test."""

import datetime as dt

import pytest

from notesift.operators.deployed import TermModel, deployed_model
from notesift.plans import retraining

NOTES = "doc_id long, doc_version int, pt_id long, doc_date timestamp, revision_date timestamp, text string"
DECISIONS = "doc_id long, prior_rt int, reviewed_ts timestamp"


def at(day):
    return dt.datetime(2023, 12, 1) + dt.timedelta(days=day)


def test_latest_version_and_decision_of_each_note(spark):
    notes = spark.createDataFrame(
        [(1, 1, 7, at(0), at(0), "old"), (1, 2, 7, at(0), at(1), "new"), (1, 2, 7, at(0), at(1), "new"),
         (2, 1, None, None, None, None), (3, 1, 8, at(0), at(0), "undecided"), (4, 1, 9, at(0), at(0), "withdrawn")], NOTES)
    decisions = spark.createDataFrame(
        [(1, 0, at(2)), (1, 1, at(3)), (1, 0, at(3)), (2, 0, at(1)), (2, None, at(9)), (4, None, at(1)), (5, 1, at(1))],
        DECISIONS)
    got = retraining.reviewed_notes(notes, decisions).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, "new", 1, at(0)), (None, None, 0, None)], key=str)


@pytest.fixture()
def reviewed(spark):
    older = [(i, f"cancer patient {'received radiation' if i % 3 == 0 else 'denied treatment'} {i % 5}.", int(i % 3 == 0), at(i % 30))
             for i in range(60)]
    return spark.createDataFrame(older + [(None, "cancer without a date", 1, None)], "pt_id long, text string, label int, doc_date timestamp")


def newer_notes(spark, label):
    return spark.createDataFrame([(100, "cancer patient received radiation.", label, at(31)),
                                  (101, "cancer patient denied treatment unheardof.", 0, at(40)), (102, None, 0, at(41))],
                                 "pt_id long, text string, label int, doc_date timestamp")


def test_newer_notes_judge_the_model_but_never_change_it(spark, small, out_dir, reviewed):
    current = deployed_model(spark.read.parquet(f"{small}/model_terms.parquet"), 2)
    results, models = [], []
    for label in (1, 0):
        path = f"{out_dir}/model-{label}"
        rows = retraining.compare_on_newer(reviewed.union(newer_notes(spark, label)), current, "2024-01-01", path).collect()
        results.append({r.model: r for r in rows})
        saved = TermModel.load(spark, path)
        models.append((saved.intercept, sorted(map(tuple, saved.terms.select("term", "idf", "coef").collect()))))
    first, second = results
    assert (first["retrained"].n_train, first["retrained"].n_test) == (60, 3)
    assert (first["deployed"].n_train, first["deployed"].n_test) == (None, 3)
    assert first["retrained"].accuracy == 1.0 and second["retrained"].accuracy == pytest.approx(2 / 3)
    assert models[0][0] == pytest.approx(models[1][0], abs=1e-9)
    assert [t[0] for t in models[0][1]] == [t[0] for t in models[1][1]]
    assert not any("unheardof" in term for term, _, _ in models[0][1])
    assert [t[2] for t in models[0][1]] == pytest.approx([t[2] for t in models[1][1]], abs=1e-6)


def test_no_newer_notes_give_no_scores(spark, small, out_dir, reviewed):
    current = deployed_model(spark.read.parquet(f"{small}/model_terms.parquet"), 2)
    rows = retraining.compare_on_newer(reviewed, current, "2030-01-01", out_dir + "/model").collect()
    assert [(r.n_test, r.accuracy) for r in rows] == [(0, None), (0, None)]
    with pytest.raises(ValueError):
        retraining.compare_on_newer(reviewed, current, "2000-01-01", out_dir + "/none")

"""Missed notes, explanations and reviewers' agreement, against plain loops.

All decisions and reviewers in the small cases are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from compare import assert_same, duck_connection
from conftest import data_dir
from notesift.operators.deployed import TermModel, deployed_model
from notesift.plans import agreement, daily, explain, missed
from notesift.sources import tables as tb


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_notes_match_duckdb(spark, folder, out_dir):
    d = data_dir(folder)
    found = missed.recover_missed_notes(spark, d, out_dir=out_dir)
    assert_same(found, duck_connection(d), missed.RECOVER_MISSED_NOTES_SQL)
    assert found.count() > 0


def test_which_notes_are_missed(spark):
    day = dt.datetime(2024, 1, 5, 12)

    def note(uid, version, created, loaded, text="radiation"):
        return (uid, version, 1, created, created, day + dt.timedelta(days=loaded), text)

    raw = spark.createDataFrame(
        [note(1, 1, day, 1), note(1, 2, day, 9),                 # in time, revised late
         note(2, 1, day, 2), note(2, 2, day, 3), note(2, 2, day, 3),
         note(3, 1, None, 0), note(4, 1, day, 5, "nothing"), note(5, 1, day, 5, None),
         note(6, 1, day, 4), note(6, 2, day, 4, "no keyword any more")],
        "doc_uid long, doc_version int, pat_clin_num long, doc_created_ts timestamp, doc_revised_ts timestamp, "
        "loaded_ts timestamp, doc_full_text string")
    assert {(r.doc_id, r.days_late) for r in missed.missed_notes(raw).collect()} == {(2, 1), (3, None)}


def test_contributions_and_intercept_give_the_margin(spark, medium):
    shown = explain.explain_predictions(spark, medium, "2024-01-01", "2024-01-14", n=1_000_000).collect()
    model = deployed_model(tb.model_terms(spark, medium))
    notes = defaultdict(list)
    for r in shown:
        notes[r.doc_id, r.text, r.margin].append((r.rank, r.term, r.contribution))
    assert notes
    for (_, _, margin), terms in notes.items():
        assert sum(c for _, _, c in terms) + model.intercept == pytest.approx(margin, abs=1e-9)
        assert [t[0] for t in sorted(terms)] == list(range(1, len(terms) + 1))
        assert sorted(terms) == sorted(terms, key=lambda t: (-abs(round(t[2], 9)), t[1]))
    few = explain.explain_predictions(spark, medium, "2024-01-01", "2024-01-14", n=3).collect()
    assert Counter(map(tuple, few)) == Counter(tuple(r) for r in shown if r["rank"] <= 3)


def test_equal_contributions_are_ranked_by_term(spark):
    terms = spark.createDataFrame([("b", 1.0, 1.0), ("a", 1.0, -1.0), ("c", 1.0, 0.5)], "term string, idf double, coef double")
    model = TermModel(terms, 0.0, stop_words=(), ngram_range=(1, 1))
    notes = spark.createDataFrame([(1, "b a c", 0.0), (1, "b a c", 0.0), (None, "c", 0.5), (2, "zzz", 0.0), (3, None, 0.0), (4, "", 0.0)],
                                  "doc_id long, text string, margin double")
    found = {(r.doc_id, r["rank"]): r.term for r in explain.strongest_terms(notes, model, 2).collect()}
    assert found == {(1, 1): "a", (1, 2): "b", (None, 1): "c"}


def test_agreement_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3, 4, 9]), rng.choice(["rv1", "rv2", "RV2", None]), rng.randint(0, 1), i) for i in range(300)]
    predicted = {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}
    want = defaultdict(lambda: [0] * 6)
    for doc, who, label, i in rows:
        if doc not in predicted:
            continue
        w = want[who]
        w[0] += 1
        w[1] += label == predicted[doc]
        w[2] += label > predicted[doc]
        w[3] += label < predicted[doc]
        for other, peer, theirs, _ in rows:
            if who and peer and other == doc and peer != who:
                w[4] += 1
                w[5] += theirs == label
    decisions = spark.createDataFrame(rows, "doc_id long, reviewer string, prior_rt int, at long")
    got = agreement.agreement(decisions, spark.createDataFrame(list(predicted.items()), "doc_id long, predicted_label int")).collect()
    assert {r.reviewer: [r.n_decisions, r.n_agree, r.n_only_reviewer, r.n_only_model, r.n_peer_pairs, r.n_peer_agree] for r in got} == want
    assert all(r.agreement == r.n_agree / r.n_decisions for r in got)


def test_agreement_covers_every_decision_on_a_known_note(spark, small):
    found = agreement.reviewer_agreement(spark, small).collect()
    known = {r[0] for r in tb.raw_notes(spark, small).select("doc_uid").collect()}
    made = set(map(tuple, tb.read_table(spark, small, "review_decisions").where("prior_rt is not null").collect()))
    assert sum(r.n_decisions for r in found) == sum(r[0] in known for r in made) > 0
    assert all(r.n_agree + r.n_only_reviewer + r.n_only_model == r.n_decisions for r in found)

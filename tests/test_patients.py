"""Patients' prior radiation therapy, against a plain loop over all notes."""

import math

import pytest

from conftest import data_dir
from notesift.operators.deployed import deployed_model
from notesift.plans import daily, patients
from notesift.presets import INGEST_SUBSTRINGS
from notesift.sources import tables as tb


def probability(row) -> float:
    return round(1 / (1 + math.exp(-row.margin)), 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patients_equal_a_loop_over_notes(spark, folder):
    d = data_dir(folder)
    latest = {}
    for r in tb.raw_notes(spark, d).collect():
        if r.doc_uid not in latest or r.doc_version > latest[r.doc_uid].doc_version:
            latest[r.doc_uid] = r
    wanted = {}
    for r in latest.values():
        text = (r.doc_full_text or "").lower()
        if r.pat_clin_num is not None and (any(k in text for k in INGEST_SUBSTRINGS) or "rt" in text.split(" ")):
            wanted[r.doc_uid] = r
    notes = tb.project_documents(spark.createDataFrame(list(wanted.values()), tb.raw_notes(spark, d).schema))
    model = deployed_model(tb.model_terms(spark, d))
    by_patient = {}
    for r in daily.classify(notes, model, tb.lexicon(spark, d), tb.abbreviations(spark, d))[1].collect():
        by_patient.setdefault(r.pt_id, []).append(r)
    want = {}
    for pt, rows in by_patient.items():
        best = min(rows, key=lambda r: (-probability(r), r.doc_id))
        positive = sum(r.predicted_label for r in rows)
        want[pt] = (int(positive > 0), len(rows), positive, probability(best), best.doc_id, best.doc_date, best.text)
    got = patients.patient_prior_rt(spark, d).collect()
    assert len(got) == len(want) > 0
    assert {r.pt_id: tuple(r)[1:] for r in got} == want


def test_equal_notes_give_the_smallest_id(spark):
    odds = math.log(3)
    rows = [(1, 7, odds, 1, "b"), (1, 5, odds, 1, "a"), (1, 3, -odds, 0, "c"), (2, 9, -odds, 0, "")]
    notes = spark.createDataFrame(rows, "pt_id long, doc_id long, margin double, predicted_label int, text string")
    out = patients.strongest_notes(notes.selectExpr("*", "timestamp'2024-01-01' doc_date")).drop("evidence_date")
    assert sorted(map(tuple, out.collect())) == [(1, 1, 3, 2, 0.75, 5, "a"), (2, 0, 1, 0, 0.25, 9, "")]

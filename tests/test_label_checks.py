"""Doubtful labels against an independent fit per fold, on notes made up for the test."""

import hashlib
import math
import threading
from collections import Counter

import numpy as np
import pytest

from newton import newton_fit
from notesift.plans import label_checks
from notesift.plans.training import labelled_terms

SCHEMA = "pt_id long, text string, label int"


def fold_of(row):
    key = f"4:{'' if row.pt_id is None else row.pt_id}:{row.text or ''}"
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 5


def weigh(terms, idf):
    weights = {t: n * idf[t] for t, n in Counter(terms or []).items() if t in idf}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return [weights.get(t, 0.0) / (norm or 1.0) for t in sorted(idf)]


def expected_doubts(rows):
    found = {}
    for fold in range(5):
        others = [r for r in rows if fold_of(r) != fold]
        seen = Counter(t for r in others for t in set(r.terms or []))
        idf = {t: math.log((1 + len(others)) / (1 + n)) + 1 for t, n in seen.items()}
        w = newton_fit(np.array([weigh(r.terms, idf) for r in others]), np.array([r.label for r in others], dtype=float),
                       np.ones(len(others)), 10.0)
        for r in rows:
            if fold_of(r) == fold:
                p = 1 / (1 + math.exp(-(np.dot(weigh(r.terms, idf), w[:-1]) + w[-1])))
                found[(r.pt_id, r.text, r.label)] = 1 - p if r.label else p
    return found


def test_no_note_judges_itself(spark, out_dir):
    notes = [(i, f"cancer {'treated' if i % 3 == 0 else 'denied'} {['lung', 'breast'][i % 2]}.", int(i % 3 == 0))
             for i in range(40)]
    notes += [(99, "cancer treated lung.", 0)] * 2 + [(99, "cancer treated lung.", 1), (None, None, 0), (None, None, 0), (5, "", 1)]
    labelled = spark.createDataFrame(notes, SCHEMA)
    labelled.write.parquet(f"{out_dir}/labelled_notes.parquet")
    got = label_checks.suspect_labels(spark, out_dir, out_dir=f"{out_dir}/job").collect()
    expected = expected_doubts(labelled_terms(labelled).select("pt_id", "text", "label", "terms").collect())
    assert {(r.pt_id, r.text, r.label): r.n_rows for r in got} == dict(Counter(notes))
    assert {(r.pt_id, r.text, r.label): r.doubt for r in got} == pytest.approx(expected, abs=1e-4)
    suspects = spark.read.parquet(f"{out_dir}/job/suspects").collect()
    assert (99, "cancer treated lung.", 0) in {r[:3] for r in suspects}
    assert len(suspects) == sum(r.doubt > 0.5 for r in got)


def test_one_note_and_none(spark, out_dir):
    for name, rows in (("one", [(1, "cancer treated.", 1)]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out_dir}/{name}/labelled_notes.parquet")
        got = label_checks.suspect_labels(spark, f"{out_dir}/{name}", out_dir=f"{out_dir}/job-{name}").collect()
        assert [(r.n_rows, r.doubt) for r in got] == [(1, 0.5)] * len(rows)


def test_folds_are_judged_side_by_side(spark, monkeypatch):
    """Each fit waits here until another one has started."""
    notes = spark.createDataFrame([(i, f"cancer treated {i % 3}.", i % 2) for i in range(20)], SCHEMA)
    both, fit = threading.Barrier(2, timeout=60), label_checks.lf.fit_all
    monkeypatch.setattr(label_checks.lf, "fit_all", lambda *args: both.wait() >= 0 and fit(*args))
    assert label_checks.margins_from_others(notes, 1.0, 2, []).count() == 20

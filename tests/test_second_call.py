"""What an earlier call left behind must not change a later or an earlier result."""

from __future__ import annotations

import pytest

from notesift.plans import daily, reviews


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_days_result_stays_when_another_day_runs(spark, medium, out_dir):
    first = daily.select_new_notes(spark, medium, "2024-01-10", out_dir=out_dir + "/a")
    review = daily.daily_run(spark, medium, "2024-01-10", out_dir=out_dir + "/b")
    before = rows(first), rows(review)
    daily.select_new_notes(spark, medium, "2023-12-05", out_dir=out_dir + "/a")
    daily.daily_run(spark, medium, "2023-12-05", out_dir=out_dir + "/b")
    assert before[0] and before[1] and (rows(first), rows(review)) == before


def test_a_longer_backfill_loses_no_day_and_keeps_models_apart(spark, medium, out_dir):
    def run(folder, last, version=2):
        return rows(daily.backfill_daily_reviews(spark, medium, "2023-12-01", last, version, out_dir + folder, chunk_days=5))

    run("/a", "2023-12-07")
    assert run("/a", "2023-12-14") == run("/b", "2023-12-14")
    assert run("/a", "2023-12-07", 1) == run("/c", "2023-12-07", 1) != run("/a", "2023-12-07")


def test_a_days_result_stays_when_the_day_runs_again(spark, medium, out_dir):
    first = daily.daily_run(spark, medium, model_version=1, out_dir=out_dir + "/a")
    added = reviews.registry_update(spark, medium, out_dir=out_dir + "/b")
    before = rows(first), rows(added)
    second = daily.daily_run(spark, medium, model_version=2, out_dir=out_dir + "/a")
    again = reviews.registry_update(spark, medium, out_dir=out_dir + "/b")
    assert (rows(first), rows(added)) == before
    assert rows(second) != before[0] and rows(again) == before[1]


def test_a_backfill_redoes_days_whose_registry_changed(spark, medium, out_dir):
    def run(registry=None):
        return rows(daily.backfill_daily_reviews(spark, medium, "2024-01-08", "2024-01-10", out_dir=out_dir + "/c", registry=registry))

    ids = [r[2] for r in run()]
    assert ids
    spark.createDataFrame([(i,) for i in ids], "doc_id long").write.parquet(out_dir + "/known")
    assert not {r[2] for r in run(spark.read.parquet(out_dir + "/known"))} & set(ids)

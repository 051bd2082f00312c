"""The daily run end to end: side outputs, reruns, empty days, backfills."""

import os

import pytest
from pyspark.sql import functions as F

from notesift.plans import daily, deployed, text
from notesift.sources import batches as bt

EMPTY = "2024-03-01"


def listing(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".csv") or f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[os.path.relpath(d, root)] = out.get(os.path.relpath(d, root), 0) + os.path.getsize(p)
    return out


def test_daily_run_writes_every_stage_and_reruns_identically(spark, medium, out_dir):
    first = sorted(map(tuple, daily.daily_run(spark, medium, out_dir=out_dir).collect()))
    files = listing(out_dir)
    second = sorted(map(tuple, daily.daily_run(spark, medium, out_dir=out_dir).collect()))
    assert first == second and first
    assert listing(out_dir) == files
    for stage in ("filtered", "processed", "classified"):
        assert os.path.isdir(os.path.join(out_dir, stage, "batch_date=2024-01-10"))
    counts = {r.stage: r.n_rows for r in spark.read.parquet(out_dir + "/stage_counts").collect()}
    assert counts["new"] == counts["processed"] == counts["classified"] == len(first)


def test_empty_day_fails_at_classification(spark, small, out_dir):
    with pytest.raises(bt.EmptyStageError):
        daily.classify_daily(spark, small, EMPTY, out_dir=out_dir)
    assert not os.path.exists(os.path.join(out_dir, "classified", f"batch_date={EMPTY}"))
    checked = {r.stage: (r.n_rows, r.status) for r in daily.check_non_empty(spark, small, EMPTY).collect()}
    assert checked["ingest"] == (0, "warning") and checked["classified"] == (0, "error")
    with pytest.raises(bt.EmptyStageError):
        daily.check_non_empty(spark, small, EMPTY, raise_on_error=True)


def test_stage_counts_chain(spark, small):
    c = {r.stage: r.n_rows for r in daily.stage_counts(spark, small).collect()}
    assert c["ingest"] >= c["revision"] >= c["new"] == c["processed"] == c["classified"]


def test_backfill_restart_equals_uninterrupted(spark, small, out_dir):
    whole = daily.backfill_daily_reviews(spark, small, "2023-12-01", "2023-12-20",
                                         out_dir=out_dir + "/a", chunk_days=5)
    daily.backfill_daily_reviews(spark, small, "2023-12-01", "2023-12-09", out_dir=out_dir + "/b", chunk_days=5)
    resumed = daily.backfill_daily_reviews(spark, small, "2023-12-01", "2023-12-20",
                                           out_dir=out_dir + "/b", chunk_days=5)
    a = sorted(map(tuple, whole.collect()))
    assert a == sorted(map(tuple, resumed.collect()))
    day = whole.agg(F.max("batch_date")).first()[0]
    one_day = daily.daily_run(spark, small, day, out_dir=out_dir + "/c")
    want = sorted(map(tuple, one_day.collect()))
    got = sorted(tuple(r)[1:] for r in whole.filter(F.col("batch_date") == day).collect())
    assert got == want


def test_write_daily_batch_replaces_day_and_keeps_empty_day(spark, medium, out_dir):
    back = daily.write_daily_batch(spark, medium, out_dir=out_dir)
    new = daily.select_new_notes(spark, medium, out_dir=out_dir + "/x")
    assert back.count() == new.count()
    assert os.path.isdir(os.path.join(out_dir, "filtered", f"batch_date={EMPTY}"))


def test_overwrite_staging_leaves_only_second_day(spark, medium, out_dir):
    assert daily.overwrite_staging(spark, medium, out_dir=out_dir).count() == 0


def test_csv_round_trip_keeps_rows(spark, small, out_dir):
    back = daily.csv_round_trip(spark, small, out_dir=out_dir)
    staged = spark.read.parquet(f"{small}/clinical_notes.parquet").selectExpr(
        "pat_clin_num as pt_id", "doc_uid as doc_id", "doc_created_ts as doc_date",
        "doc_revised_ts as revision_date", "nullif(doc_full_text, '') as text")
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda s, d: daily.new_note_key_sentences(s, d),
    lambda s, d: text.clean_for_scoring(s, d),
    lambda s, d: deployed.predict_deployed_model(s, d),
    lambda s, d: text.term_counts(s, d),
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small, job):
    plan = plan_of(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_results_do_not_depend_on_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, deployed.predict_deployed_model(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, deployed.predict_deployed_model(spark, small).collect()))
    assert a == b

"""Keyword, date and registry filters on made-up rows with edge cases."""

import datetime as dt

from notesift.operators import selection as sel
from notesift.sources.tables import STAGING_SCHEMA


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def row(doc_id, text=None, created=None, revised=None):
    return (1, doc_id, created, revised, text)


def test_ingest_keywords(spark):
    cases = [("Prior RADIOTHERAPY in 2015", True), ("brachycephaly noted", True), ("rt", True),
             ("RT ended", True), ("had rt", True), ("had RT.", False), ("had rt\n", False),
             ("IMRT planned", False), ("heart sounds", False), ("Post-radiation fibrosis", True),
             ("rt,", False), ("had rt\tlater", False), ("had rt later", False), (None, False)]
    df = staged(spark, [row(i, t) for i, (t, _) in enumerate(cases)])
    kept = {r.doc_id for r in sel.filter_ingest_keywords(df).collect()}
    assert kept == {i for i, (_, k) in enumerate(cases) if k}


def test_substring_only_filter_ignores_whole_word(spark):
    df = staged(spark, [row(1, "RT ended"), row(2, "radiation")])
    assert [r.doc_id for r in sel.filter_keywords(df).collect()] == [2]
    assert [r.doc_id for r in sel.filter_whole_word(df).collect()] == [1]


def test_created_on_previous_utc_day(spark):
    ts = dt.datetime
    rows = [row(1, created=ts(2024, 1, 9, 0, 0, 0)), row(2, created=ts(2024, 1, 9, 23, 59, 59, 999999)),
            row(3, created=ts(2024, 1, 8, 23, 59, 59)), row(4, created=ts(2024, 1, 10)), row(5)]
    kept = {r.doc_id for r in sel.filter_created_on(staged(spark, rows), "2024-01-10").collect()}
    assert kept == {1, 2}


def test_recent_revisions_have_no_upper_bound(spark):
    ts = dt.datetime
    rows = [row(1, revised=ts(2024, 1, 3)), row(2, revised=ts(2024, 2, 1)),
            row(3, revised=ts(2024, 1, 2, 23, 59, 59)), row(4)]
    kept = {r.doc_id for r in sel.filter_recent_revisions(staged(spark, rows), "2024-01-10").collect()}
    assert kept == {1, 2}


def test_exclude_known_is_null_safe_and_keeps_repeats(spark):
    batch = staged(spark, [row(1), row(2), row(2), row(None)])
    reg_with_null = spark.createDataFrame([(1,), (None,), (1,)], "doc_id bigint")
    reg = spark.createDataFrame([(1,)], "doc_id bigint")
    assert sorted(r.doc_id for r in sel.exclude_known(batch, reg_with_null).collect()) == [2, 2]
    got = sel.exclude_known(batch, reg).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [2, 2]
    assert sum(r.doc_id is None for r in got) == 1


def test_date_filter_reaches_parquet_scan(spark, medium):
    from notesift.plans import daily
    raw = spark.read.parquet(f"{medium}/clinical_notes.parquet")
    plan = daily.ingest(raw, "2024-01-10")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "doc_created_ts" in plan.split("PushedFilters")[1][:400]


def test_prefiltered_exclusion_equals_plain(spark):
    batch = staged(spark, [row(1), row(2), row(2), row(None), row(5)])
    for reg_rows in ([(1,), (None,), (1,), (7,)], [(1,), (5,)], []):
        reg = spark.createDataFrame(reg_rows, "doc_id bigint")
        plain = sorted((r.doc_id is None, r.doc_id or 0) for r in sel.exclude_known(batch, reg).collect())
        pre = sel.exclude_known(batch, reg, prefilter_rows=10)
        assert sorted((r.doc_id is None, r.doc_id or 0) for r in pre.collect()) == plain
        plan = pre._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan

"""CSV batches, staging overwrite and the daily export-file parser.

The file bodies below are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from notesift.sources import batches as bt
from notesift.sources.tables import STAGING_SCHEMA

TRICKY = [(1, 10, dt.datetime(2024, 1, 9, 1, 2, 3, 456789), None, 'said "hi", ok\r\nnext\\line'),
          (2, 11, None, dt.datetime(2024, 1, 9), ""),
          (3, 12, None, None, None),
          (4, 13, None, None, "  outer  "),
          (5, 14, None, None, "naïve ≥ µ x")]


def test_csv_round_trip(spark, out_dir):
    df = spark.createDataFrame(TRICKY, STAGING_SCHEMA)
    df.write.mode("overwrite").options(**bt.CSV_OPTIONS).csv(out_dir + "/c")
    back = {r.doc_id: r for r in bt.read_csv(spark, out_dir + "/c", STAGING_SCHEMA).collect()}
    for row in TRICKY:
        got = back[row[1]]
        assert (got.pt_id, got.doc_date, got.revision_date) == (row[0], row[2], row[3])
        assert got.text == (None if row[4] == "" else row[4])


def test_rerun_replaces_day_and_empty_day_exists(spark, out_dir):
    df = spark.createDataFrame(TRICKY, STAGING_SCHEMA)
    root = out_dir + "/filtered"
    bt.write_batch(df, root, "2024-01-09")
    bt.write_batch(df, root, "2024-01-10")
    bt.write_batch(df, root, "2024-01-10")
    bt.write_batch(df.limit(0), root, "2024-03-01")
    counts = {r.batch_date.isoformat(): r["count"] for r in bt.read_batches(spark, root).groupBy("batch_date").count().collect()}
    assert counts == {"2024-01-09": 5, "2024-01-10": 5}
    days = sorted(r.batch_date.isoformat() for r in bt.batch_days(spark, root).collect())
    assert days == ["2024-01-09", "2024-01-10", "2024-03-01"]


def test_equal_rows_keep_the_version_and_changed_rows_replace_it(spark, out_dir):
    schema = "a string, b string"
    first, other = (spark.createDataFrame([row, row], schema) for row in (("x", None), (None, "x")))
    paths = []
    for df in (first, first.repartition(2), other, first):
        assert bt.write_batch(df, out_dir, "2024-01-10", fmt="parquet") == 2
        paths.append(bt.current_versions(spark, out_dir)["2024-01-10"])
        assert bt.read_day(spark, out_dir, "2024-01-10", df.schema, "parquet").collect() == df.collect()
    assert paths[0] == paths[1] and len(set(paths)) == 3


def test_staging_overwrite_with_empty_result(spark, out_dir):
    df = spark.createDataFrame(TRICKY, STAGING_SCHEMA)
    assert bt.overwrite_staging(df, out_dir + "/s") == 5
    assert bt.overwrite_staging(df.limit(0), out_dir + "/s") == 0
    back = spark.read.parquet(out_dir + "/s")
    assert back.count() == 0 and back.schema == STAGING_SCHEMA


H = "pt_id,doc_id,doc_date,revision_date,text"
FILES = [
    ("f/a/newdocs_2024_01_02.csv", H + '\r\n1,10,2024-01-01 10:00:00+00:00,,"l1\r\nsaid ""hi"", ok"\r\n'
     '2,11,2024-01-01 11:00:00+00:00,2024-01-01 12:00:00+00:00,plain\r\n3,12,2024-01-01 11:00:00+00:00,,""\r\n'),
    ("f/a/newdocs_2024_01_03.csv", H + "\n"),
    ("f/b/newdocs_2024_01_04.csv", ""),
    ("f/b/newdocs_2024_01_02.csv", H + '\n1,10,2024-01-01 10:00:00+00:00,,"cut off'),
    ("f/c/newdocs_2024_01_01.csv", "pt,doc\n1,2\n"),
    ("f/c/newdocs_2024_01_05.csv", H + "\n1,2,3,4\n"),
    ("f/c/newdocs_20231006.csv", H + "\n5,6,2024-01-01 10:00:00+00:00,,t\n"),
    ("f/c/newdocs_2023_10_7.csv", H + "\n5,6,2024-01-01 10:00:00+00:00,,t\n"),
    ("f/c/newdocs_2024_02_30.csv", H + "\n5,6,2024-01-01 10:00:00+00:00,,t\n"),
    ("f/d/newdocs_2023_10_08.csv", H + "\nx,2,2024-01-01 10:00:00+00:00,,t\n"),
    ("f/d/newdocs_2023_10_09.csv", H + "\n5,6,2024-01-01 10:00:00+00:00,,  spaced  "),
]

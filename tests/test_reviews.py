"""The review queue and the registry of reviewed notes."""

from collections import Counter

import pytest

from compare import assert_same, duck_connection, spark_rows
from conftest import data_dir
from notesift.plans import daily, reviews
from notesift.sources import batches as bt


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queue_and_registry_match_duckdb(spark, folder, out_dir):
    d = data_dir(folder)
    con = duck_connection(d)
    assert_same(reviews.daily_review_queue(spark, d, out_dir=out_dir + "/q"), con, reviews.DAILY_REVIEW_QUEUE_SQL)
    assert_same(reviews.registry_update(spark, d, out_dir=out_dir + "/r"), con, reviews.REGISTRY_UPDATE_SQL)


def test_rank_is_one_plus_the_number_of_greater_values(spark):
    values = [0.0, 0.5, 0.5, 0.50001, 0.50002, 1.0, 1.0, 0.123456789, 0.12345679]
    ranked = reviews.with_rank(spark.createDataFrame([(v,) for v in values], "p double"), "p", "r").collect()
    assert Counter((r.p, r.r) for r in ranked) == Counter((v, 1 + sum(o > v for o in values)) for v in values)


def test_empty_day_has_no_queue(spark, small, out_dir):
    with pytest.raises(bt.EmptyStageError):
        reviews.daily_review_queue(spark, small, "2024-03-01", out_dir=out_dir)


def test_registry_days_repeat_in_any_order_and_stop_selection(spark, medium, out_dir):
    days = ["2024-01-10", "2024-01-11", "2024-01-10"]
    for day in days:
        one = reviews.registry_update(spark, medium, day, out_dir + "/a")
    for day in days[:2][::-1]:
        other = reviews.registry_update(spark, medium, day, out_dir + "/b")
    assert spark_rows(one) == spark_rows(other)

    # Made up: every note selected on the day is decided, one of them twice.
    before = daily.select_new_notes(spark, medium, out_dir=out_dir + "/before")
    ids = [r.doc_id for r in before.select("doc_id").distinct().collect()]
    made_up = spark.createDataFrame([(i, None, 1, "2024-01-12 08:00:00", "rv") for i in [*ids, ids[0]]],
                                    "doc_id long, pt_id long, prior_rt int, ts string, reviewer string")
    made_up = made_up.selectExpr("doc_id", "pt_id", "prior_rt", "cast(ts as timestamp) reviewed_ts", "reviewer")
    new = reviews.decided_on(made_up, one, "2024-01-12")
    assert new.count() == len(ids)
    after = daily.select_new_notes(spark, medium, out_dir=out_dir + "/after", registry=one.unionByName(new))
    assert after.filter("doc_id is not null").count() == 0

"""Human review: the day's ranked queue, and the registry of reviewed notes.

Reviewers read the classified notes from the likeliest down.  Their decisions
come back as ``review_decisions``; once a day's decisions are in the registry,
later runs no longer select those notes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..presets import STAGING_COLUMNS
from ..session import job_dir, prepare_session
from ..sources import batches as bt
from ..sources import tables as tb
from . import daily

PROBABILITY_DECIMALS = 9
# Ranks are counted within slices of the probability range: the slices, and the
# rounded probabilities in one, are few however many notes there are.
SLICES = 10_000

QUEUE_SCHEMA = T.StructType([
    T.StructField("review_rank", T.IntegerType()), *tb.STAGING_SCHEMA.fields,
    T.StructField("clean_status", T.StringType()), T.StructField("probability", T.DoubleType()),
    T.StructField("predicted_label", T.IntegerType()), T.StructField("reviewed_label", T.IntegerType()),
    T.StructField("agrees", T.BooleanType())])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("pt_id", T.LongType()),
    T.StructField("prior_rt", T.IntegerType()), T.StructField("reviewed_ts", T.TimestampType()),
    T.StructField("reviewer", T.StringType())])


def with_rank(df: DataFrame, value: str, out_col: str) -> DataFrame:
    """Adds 1 plus the number of rows with a greater ``value`` (from 0 to 1).

    Rows are counted per value first, so neither equal values nor the whole
    table ever gather in one task."""
    counts = df.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_slice", F.floor(F.col(value) * SLICES))
    slices = counts.groupBy("_slice").agg(F.sum("_n").alias("_n"))

    def greater(window):
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    slices = slices.select("_slice", greater(Window.orderBy(F.desc("_slice"))).alias("_above"))
    ranks = counts.withColumn("_within", greater(Window.partitionBy("_slice").orderBy(F.desc(value))))
    ranks = ranks.join(F.broadcast(slices), "_slice").select(
        value, (F.col("_above") + F.col("_within") + 1).cast("int").alias(out_col))
    return df.join(ranks, value)


def latest_labels(decisions: DataFrame) -> DataFrame:
    """``(doc_id, reviewed_label)`` of each document's latest decision; of
    decisions at the same time, 1 wins."""
    made = decisions.filter(F.col("prior_rt").isNotNull())
    latest = made.groupBy("doc_id").agg(F.max(F.struct("reviewed_ts", "prior_rt")).alias("latest"))
    return latest.select("doc_id", F.col("latest.prior_rt").cast("int").alias("reviewed_label"))


def review_queue(classified: DataFrame, decisions: DataFrame) -> DataFrame:
    """Classified notes, exact copies once, ranked by probability, with the
    reviewers' label where there is one.  Decisions never change a rank."""
    probability = F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))), PROBABILITY_DECIMALS)
    notes = classified.select(*STAGING_COLUMNS, "clean_status", probability.alias("probability"), "predicted_label").distinct()
    queue = with_rank(notes, "probability", "review_rank").join(latest_labels(decisions), "doc_id", "left")
    queue = queue.withColumn("agrees", F.col("reviewed_label") == F.col("predicted_label"))
    return queue.select(*QUEUE_SCHEMA.names)


def daily_review_queue(spark: SparkSession, data_dir: str, as_of=daily.DEFAULT_AS_OF,
                       model_version: int = daily.DEFAULT_MODEL_VERSION, out_dir: str | None = None) -> DataFrame:
    """Classify the day's new notes and write them as that day's review queue.
    A day without new notes raises ``EmptyStageError``."""
    root = out_dir or job_dir(spark, "daily_review_queue", data_dir)
    classified = daily.classify_daily(spark, data_dir, as_of, model_version, root)
    queue = review_queue(classified, tb.read_table(spark, data_dir, "review_decisions"))
    bt.write_batch(queue, f"{root}/queue", as_of)
    return daily.with_empty_texts(bt.read_day(spark, f"{root}/queue", as_of, QUEUE_SCHEMA))


def decided_on(decisions: DataFrame, registry: DataFrame, review_date) -> DataFrame:
    """The distinct decisions of one UTC day that the registry does not hold."""
    day = F.lit(str(review_date)).cast("date")

    def of_day(df: DataFrame) -> DataFrame:
        on_day = (F.col("reviewed_ts") >= day.cast("timestamp")) & (F.col("reviewed_ts") < F.date_add(day, 1).cast("timestamp"))
        return df.select(*REGISTRY_SCHEMA.names).filter(on_day)

    # Equal rows have equal times, so only the registry's rows of that day matter.
    return of_day(decisions).filter(F.col("prior_rt").isNotNull()).subtract(of_day(registry))


def registry_update(spark: SparkSession, data_dir: str, review_date=daily.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Add the notes decided on a day to the registry and return all of it.

    Each day's additions are a batch of their own beside the registry, so its
    rows are never rewritten, and updating a day again replaces that day's
    batch.  The number of rows a day adds is stored with it.  Pass the result
    as ``registry`` to the daily jobs, which then leave the decided notes out."""
    prepare_session(spark)
    root = out_dir or job_dir(spark, "registry_update", data_dir)
    registry = tb.registry(spark, data_dir)
    new = decided_on(tb.read_table(spark, data_dir, "review_decisions"), registry, review_date)
    n = bt.write_batch(new, f"{root}/additions", review_date, fmt="parquet")
    bt.record_stage_counts(spark, [("registry", n)], f"{root}/stage_counts", review_date)
    added = bt.read_batches(spark, f"{root}/additions", REGISTRY_SCHEMA, fmt="parquet")
    columns = REGISTRY_SCHEMA.names
    return registry.select(*columns).unionByName(added.select(*columns))


# -- the same results in DuckDB SQL, as an independent statement for tests ----

DAILY_REVIEW_QUEUE_SQL = f"""
WITH q AS (SELECT DISTINCT * REPLACE (round(1 / (1 + exp(-margin)), {PROBABILITY_DECIMALS}) AS margin)
           FROM ({daily.CLASSIFY_DAILY_SQL})),
d AS (SELECT doc_id, prior_rt AS reviewed_label FROM review_decisions WHERE prior_rt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY reviewed_ts DESC, prior_rt DESC) = 1)
SELECT CAST(rank() OVER (ORDER BY margin DESC) AS INTEGER) AS review_rank, q.* EXCLUDE (margin), margin AS probability,
       reviewed_label, reviewed_label = predicted_label AS agrees
FROM q LEFT JOIN d USING (doc_id)
"""

REGISTRY_UPDATE_SQL = f"""
SELECT doc_id, pt_id, prior_rt, reviewed_ts, reviewer FROM known_docs
UNION ALL
(SELECT doc_id, pt_id, prior_rt, reviewed_ts, reviewer FROM review_decisions
 WHERE prior_rt IS NOT NULL AND CAST(reviewed_ts AT TIME ZONE 'UTC' AS DATE) = DATE '{daily.DEFAULT_AS_OF}'
 EXCEPT SELECT doc_id, pt_id, prior_rt, reviewed_ts, reviewer FROM known_docs)
"""

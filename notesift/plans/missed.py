"""Notes that no daily run could select.

A note's run is the one on the day after its creation, and it sees what is
loaded by the end of that day.  Notes that are loaded later, or that bear no
creation date, would never reach a reviewer; this job finds and classifies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sql as sq
from ..operators import selection as sel
from ..operators.deployed import deployed_model
from ..session import job_dir, prepare_session
from ..sources import batches as bt
from ..sources import tables as tb
from . import daily

SCHEMA = T.StructType([*daily.CLASSIFIED_SCHEMA.fields, T.StructField("days_late", T.IntegerType())])


def missed_notes(raw: DataFrame) -> DataFrame:
    """The latest version of every keyword note that its daily run missed:
    staging columns and days_late (NULL without a creation date).

    A late revision of a note that was loaded in time is not missed.  Which
    documents are late is found without reading text, so only the keyword notes
    are shuffled to meet them."""
    seen = raw.groupBy("doc_uid").agg(F.max(F.struct("doc_version", "doc_created_ts")).alias("latest"),
                                      F.min("loaded_ts").alias("loaded"))
    late = F.datediff("loaded", "latest.doc_created_ts") - 1
    missed = seen.select("doc_uid", "latest.doc_version", late.alias("days_late")).where("days_late is null or days_late > 0")
    notes = sel.filter_ingest_keywords(raw, "doc_full_text").join(missed, ["doc_uid", "doc_version"]).dropDuplicates(["doc_uid"])
    return tb.project_documents(notes, keep=["days_late"])


def recover_missed_notes(spark: SparkSession, data_dir: str, model_version: int = daily.DEFAULT_MODEL_VERSION,
                         out_dir: str | None = None, registry: DataFrame | None = None) -> DataFrame:
    """Classify the missed notes that the registry does not know and write them
    for review, as the batch of the last day on which notes were loaded.

    No missed note is no error.  ``registry`` replaces the folder's own."""
    prepare_session(spark)
    raw = tb.raw_notes(spark, data_dir)
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    notes = sel.exclude_known(missed_notes(raw), tb.registry(spark, data_dir) if registry is None else registry)
    _, classified = daily.classify(notes, model, tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir),
                                   extra_cols=("days_late",))
    last = raw.agg(F.date_format(F.max("loaded_ts"), "yyyy-MM-dd")).first()[0]
    if last is None:
        return spark.createDataFrame([], SCHEMA)
    root = (out_dir or job_dir(spark, "recover_missed_notes", data_dir)) + "/missed"
    bt.write_batch(classified.select(*SCHEMA.names), root, last)
    return daily.with_empty_texts(bt.read_day(spark, root, last, SCHEMA))


# -- the same result in DuckDB SQL, as an independent statement for tests ----

RECOVER_MISSED_NOTES_SQL = daily.classified_sql(f"""
SELECT *, CAST(days_late AS INTEGER) AS late FROM (
    SELECT {sq.STAGING_SELECT}, date_diff('day', {sq.utc_date('doc_created_ts')}, {sq.utc_date('first_load')}) - 1 AS days_late
    FROM (SELECT *, min(loaded_ts) OVER (PARTITION BY doc_uid) AS first_load FROM clinical_notes
          QUALIFY row_number() OVER (PARTITION BY doc_uid ORDER BY doc_version DESC) = 1)
    WHERE {sq.ingest_match('doc_full_text')})
WHERE (days_late IS NULL OR days_late > 0) AND doc_id NOT IN (SELECT doc_id FROM known_docs WHERE doc_id IS NOT NULL)
""", extra="late AS days_late,")

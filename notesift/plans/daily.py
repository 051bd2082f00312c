"""The daily screening run: ingest, select new notes, clean, classify.

* ``ingest``        yesterday's notes that mention a radiation keyword
* ``select_new``    of those, recent revisions the registry does not know
* ``classify``      clean the key sentences and score them for review

Every stage is one lazy plan; the stage outputs (staging table, filtered,
processed and classified batches, stage counts) are written under one root
so that a rerun of a day replaces exactly that day.  The only shuffles are the
registry anti-join and the small dictionary and model lookups.

The date range forms (``*_range``) compute every day of a backfill in one
plan: a note belongs to the day after its creation date, and since the
registry is not changed by a run, days are independent.
"""

from __future__ import annotations

import datetime as dt
import logging
import warnings
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import sql as sq
from ..operators import selection as sel
from ..operators.cleaning import clean_for_scoring, clean_for_training
from ..operators.deployed import TermModel, deployed_model
from ..presets import SCORING_KEYWORDS, STAGING_COLUMNS, TRAINING_KEYWORDS, default_stop_words
from ..session import job_dir, prepare_session
from ..sources import batches as bt
from ..sources import tables as tb

DEFAULT_AS_OF = "2024-01-10"
DEFAULT_MODEL_VERSION = 2
REVISION_WINDOW_DAYS = 7
# A day's (or a backfill chunk's) distinct note ids up to this many are
# broadcast to cut the registry down before the anti-join.
DAY_KEYS_BROADCAST_ROWS = 2_000_000
CLASSIFIED_COLUMNS = (*STAGING_COLUMNS, "clean_status", "margin", "predicted_label")


@dataclass(frozen=True)
class RunPaths:
    """Where one run's stage outputs live."""
    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def filtered(self) -> str:
        return f"{self.root}/filtered"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def classified(self) -> str:
        return f"{self.root}/classified"

    @property
    def counts(self) -> str:
        return f"{self.root}/stage_counts"


def run_paths(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> RunPaths:
    return RunPaths(out_dir or job_dir(spark, job, data_dir))


log = logging.getLogger(__name__)

CLASSIFIED_SCHEMA = T.StructType([*tb.STAGING_SCHEMA.fields, T.StructField("clean_status", T.StringType()),
                                  T.StructField("margin", T.DoubleType()), T.StructField("predicted_label", T.IntegerType())])


def with_empty_texts(classified: DataFrame) -> DataFrame:
    """Undo that CSV reads '' as NULL: a cleaned text is '' exactly when no key
    sentence was found."""
    text = F.when(F.col("clean_status") == "no_key_sentence", F.coalesce("text", F.lit(""))).otherwise(F.col("text"))
    return classified.withColumn("text", text)


# -- plans ------------------------------------------------------------------

def ingest(raw: DataFrame, as_of) -> DataFrame:
    """Raw notes to staging rows: project, keyword test, created yesterday."""
    staged = tb.project_documents(raw)
    staged = sel.filter_created_on(staged, as_of, 1, "doc_date")
    return sel.filter_ingest_keywords(staged)


def revised_recently(staging: DataFrame, as_of) -> DataFrame:
    return sel.filter_recent_revisions(staging, as_of, REVISION_WINDOW_DAYS, "revision_date")


def select_new(staging: DataFrame, registry: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(rows after the revision filter, rows also unknown to the registry)."""
    revised = revised_recently(staging, as_of)
    return revised, sel.exclude_known(revised, registry, prefilter_rows=DAY_KEYS_BROADCAST_ROWS)


def classify(new_rows: DataFrame, model: TermModel, lexicon: DataFrame | None,
             abbreviations: DataFrame | None, preset=None, extra_cols=()) -> tuple[DataFrame, DataFrame]:
    """(processed rows, classified rows) for a batch of new notes.  The
    sentence keywords are the model's own unless ``preset`` overrides them;
    ``extra_cols`` (such as batch_date) pass through."""
    extra = list(extra_cols)
    cleaned = clean_for_scoring(new_rows, text_col="text", lexicon=lexicon,
                                abbreviations=abbreviations, preset=preset or model.keywords)
    processed = cleaned.select(*extra, "pt_id", "doc_id", "doc_date", "revision_date",
                               F.col("clean_text").alias("text"), "clean_status")
    classified = model.score_clean_text(processed, clean_col="text")
    return processed, classified.select(*extra, *CLASSIFIED_COLUMNS)


# -- range plans (one plan for many days) -------------------------------------

def _date_lit(value) -> F.Column:
    return F.lit(sel.as_date(value).isoformat()).cast("date")


def calendar(spark: SparkSession, first_as_of, last_as_of, name: str = "as_of") -> DataFrame:
    """One row per day of the range (generated, one partition per few days)."""
    first, last = sel.as_date(first_as_of), sel.as_date(last_as_of)
    n = (last - first).days + 1
    return spark.range(0, max(n, 0)).select(F.date_add(_date_lit(first), F.col("id").cast("int")).alias(name))


# -- jobs over a data folder ------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str, registry: DataFrame | None = None):
    prepare_session(spark)
    return tb.raw_notes(spark, data_dir), tb.registry(spark, data_dir) if registry is None else registry


def run_ingest(spark: SparkSession, raw: DataFrame, as_of, paths: RunPaths) -> tuple[DataFrame, int]:
    """Replace the staging table with the day's ingest; returns it and its count."""
    n = bt.overwrite_staging(ingest(raw, as_of), paths.staging)
    bt.warn_if_empty("ingest", n, as_of)
    return spark.read.parquet(paths.staging), n


def run_select(staging: DataFrame, registry: DataFrame, as_of,
               paths: RunPaths) -> tuple[DataFrame, dict]:
    """Filter the staging rows, write the day's filtered batch; returns the
    new rows (persisted) and the stage counts."""
    revised, new = select_new(staging, registry, as_of)
    n_revised = revised.count()
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    n_new = bt.write_batch(new, paths.filtered, as_of)
    bt.warn_if_empty("revision", n_revised, as_of)
    bt.warn_if_empty("new", n_new, as_of)
    return new, {"revision": n_revised, "new": n_new}


def run_classify(new_rows: DataFrame, n_new: int, model: TermModel, lexicon, abbreviations,
                 as_of, paths: RunPaths, preset=None) -> tuple[DataFrame, dict]:
    """Clean and score the day's new rows, writing processed and classified
    batches, and return the latter as written.  An empty input raises ``EmptyStageError`` before anything is
    written for the classified stage."""
    processed, classified = classify(new_rows, model, lexicon, abbreviations, preset)
    processed = processed.persist(StorageLevel.MEMORY_AND_DISK)
    n_processed = bt.write_batch(processed, paths.processed, as_of)
    bt.warn_if_empty("processed", n_processed, as_of)
    if n_new == 0:
        raise bt.EmptyStageError(f"no new notes to classify for {sel.as_date(as_of)}")
    n_classified = bt.write_batch(classified, paths.classified, as_of)
    processed.unpersist()
    written = bt.read_day(new_rows.sparkSession, paths.classified, as_of, CLASSIFIED_SCHEMA)
    return with_empty_texts(written).select(*CLASSIFIED_COLUMNS), {"processed": n_processed, "classified": n_classified}


def _dictionaries(spark: SparkSession, data_dir: str):
    return tb.lexicon(spark, data_dir), tb.abbreviations(spark, data_dir)


def daily_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Replace the staging table with yesterday's keyword notes and return it."""
    raw, _ = _inputs(spark, data_dir)
    staging, n = run_ingest(spark, raw, as_of, run_paths(spark, "daily_ingest", data_dir, out_dir))
    bt.record_stage_counts(spark, [("ingest", n)],
                           run_paths(spark, "daily_ingest", data_dir, out_dir).counts, as_of)
    return staging


def select_new_notes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     out_dir: str | None = None, registry: DataFrame | None = None) -> DataFrame:
    """Ingest, then keep recent revisions unknown to the registry (by default
    the folder's own), writing the day's filtered batch.  The rows returned are
    read from that batch, so they stay the same when another day runs."""
    raw, registry = _inputs(spark, data_dir, registry)
    paths = run_paths(spark, "select_new_notes", data_dir, out_dir)
    staging, n_ingest = run_ingest(spark, raw, as_of, paths)
    new, counts = run_select(staging, registry, as_of, paths)
    new.unpersist()
    bt.record_stage_counts(spark, [("ingest", n_ingest), ("revision", counts["revision"]),
                                   ("new", counts["new"])], paths.counts, as_of)
    return bt.read_day(spark, paths.filtered, as_of)


def new_note_key_sentences(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's new keyword notes with their training-style key sentences;
    nothing is written."""
    raw, registry = _inputs(spark, data_dir)
    _, new = select_new(ingest(raw, as_of), registry, as_of)
    return clean_for_training(new, "text", "parsed_text")


def _daily(spark: SparkSession, data_dir: str, as_of, model: TermModel, job: str,
           out_dir: str | None, preset=None,
           registry: DataFrame | None = None) -> tuple[DataFrame | None, list, Exception | None]:
    raw, registry = _inputs(spark, data_dir, registry)
    lexicon, abbreviations = _dictionaries(spark, data_dir)
    paths = run_paths(spark, job, data_dir, out_dir)
    staging, n_ingest = run_ingest(spark, raw, as_of, paths)
    new, counts = run_select(staging, registry, as_of, paths)
    stage_rows = [("ingest", n_ingest), ("revision", counts["revision"]), ("new", counts["new"])]
    try:
        classified, more = run_classify(new, counts["new"], model, lexicon, abbreviations, as_of, paths,
                                        preset)
    except bt.EmptyStageError as err:
        new.unpersist()
        stage_rows += [("processed", 0), ("classified", 0)]
        bt.record_stage_counts(spark, stage_rows, paths.counts, as_of)
        return None, stage_rows, err
    stage_rows += [("processed", more["processed"]), ("classified", more["classified"])]
    bt.record_stage_counts(spark, stage_rows, paths.counts, as_of)
    new.unpersist()
    return classified, stage_rows, None


def classify_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   model_version: int = DEFAULT_MODEL_VERSION, out_dir: str | None = None,
                   model: TermModel | None = None, preset=None, registry: DataFrame | None = None) -> DataFrame:
    """The day's review table: new notes, cleaned and scored by the deployed
    model (or ``model``).  An empty day raises ``EmptyStageError``.
    ``registry`` replaces the folder's own registry of reviewed notes."""
    model = model or deployed_model(tb.model_terms(spark, data_dir), model_version)
    classified, _, err = _daily(spark, data_dir, as_of, model, "classify_daily", out_dir, preset, registry)
    if err is not None:
        raise err
    return classified


def daily_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
              model_version: int = DEFAULT_MODEL_VERSION, out_dir: str | None = None,
              registry: DataFrame | None = None) -> DataFrame:
    """The whole day from raw notes to the review table, every stage written.
    ``registry`` replaces the folder's own registry of reviewed notes."""
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    classified, _, err = _daily(spark, data_dir, as_of, model, "daily_run", out_dir, registry=registry)
    if err is not None:
        raise err
    return classified


def stage_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 model_version: int = DEFAULT_MODEL_VERSION, out_dir: str | None = None) -> DataFrame:
    """Rows after each stage of one day's run; classified is 0 for an empty day."""
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    _, rows, _ = _daily(spark, data_dir, as_of, model, "stage_counts", out_dir)
    return spark.createDataFrame([(s, int(n)) for s, n in rows], "stage string, n_rows bigint")


def check_non_empty(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    model_version: int = DEFAULT_MODEL_VERSION, out_dir: str | None = None,
                    raise_on_error: bool = False) -> DataFrame:
    """Stage counts with a status: 'ok', or for an empty stage 'warning'
    before classification and 'error' at it.  With ``raise_on_error`` an
    error status raises after the rows are built; otherwise it is logged and
    warned about."""
    counts = stage_counts(spark, data_dir, as_of, model_version, out_dir)
    checked = counts.withColumn(
        "status", F.when(F.col("n_rows") > 0, "ok")
        .when(F.col("stage").isin(*bt.ERROR_WHEN_EMPTY), "error").otherwise("warning"))
    if checked.filter(F.col("status") == "error").limit(1).count():
        said = f"classification input is empty for {sel.as_date(as_of)}"
        if raise_on_error:
            raise bt.EmptyStageError(said)
        log.error(said)
        warnings.warn(said, RuntimeWarning, stacklevel=2)
    return checked



# -- storage guarantees ------------------------------------------------------

EMPTY_DAY = "2024-03-01"


def write_daily_batch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, empty_day=EMPTY_DAY,
                      out_dir: str | None = None) -> DataFrame:
    """Write the day's new notes as its batch, write the day again (a rerun
    replaces it), write an empty day, and read the whole batch root back."""
    raw, registry = _inputs(spark, data_dir)
    paths = run_paths(spark, "write_daily_batch", data_dir, out_dir)
    _, new = select_new(ingest(raw, as_of), registry, as_of)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    bt.write_batch(new, paths.filtered, as_of)
    bt.write_batch(new, paths.filtered, as_of)
    bt.write_batch(new.limit(0), paths.filtered, empty_day)
    back = bt.read_batches(spark, paths.filtered)
    return back.select("batch_date", *STAGING_COLUMNS)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All staging rows written as headed CSV and read back with the staging
    schema ('' comes back as NULL; everything else unchanged)."""
    prepare_session(spark)
    path = (out_dir or job_dir(spark, "csv_round_trip", data_dir)) + "/staging_csv"
    tb.staged_notes(spark, data_dir).write.mode("overwrite").options(**bt.CSV_OPTIONS).csv(path)
    return bt.read_csv(spark, path, tb.STAGING_SCHEMA)


def overwrite_staging(spark: SparkSession, data_dir: str, first_as_of=DEFAULT_AS_OF,
                      second_as_of=EMPTY_DAY, out_dir: str | None = None) -> DataFrame:
    """Ingest two days in turn into one staging table; only the second remains."""
    raw, _ = _inputs(spark, data_dir)
    paths = run_paths(spark, "overwrite_staging", data_dir, out_dir)
    run_ingest(spark, raw, first_as_of, paths)
    staging, _ = run_ingest(spark, raw, second_as_of, paths)
    return staging


# -- many days ----------------------------------------------------------------

FIRST_AS_OF = "2023-10-03"
LAST_AS_OF = "2024-02-01"
STAGES = ("raw", "ingest", "revision", "new")


def flag_range(raw: DataFrame, first_as_of, last_as_of) -> DataFrame:
    """Raw rows created in the range, under staging names, with ``as_of``
    and the ingest and revision flags.  Only keyword notes keep their text."""
    staged = tb.project_documents(raw)
    first, last = sel.as_date(first_as_of), sel.as_date(last_as_of)
    start = sel._day_start(staged, "doc_date", first - dt.timedelta(days=1))
    end = sel._day_start(staged, "doc_date", last)
    in_range = (staged.filter((F.col("doc_date") >= start) & (F.col("doc_date") < end))
                .withColumn("as_of", F.date_add(F.to_date("doc_date"), 1)))
    flagged = in_range.withColumn("_ingest", sel.keyword_match(F.col("text"), sel.INGEST_SUBSTRINGS,
                                                               sel.INGEST_WORDS))
    flagged = flagged.withColumn("text", F.when(F.col("_ingest"), F.col("text")))
    return flagged.withColumn("_revision", F.coalesce(F.col("_ingest") & (F.col("revision_date") >= F.date_sub(
        F.col("as_of"), REVISION_WINDOW_DAYS).cast("timestamp")), F.lit(False)))


def volumes_from(spark: SparkSession, flagged: DataFrame, new: DataFrame, first_as_of,
                 last_as_of) -> DataFrame:
    """``(as_of, stage, n_rows, status)`` for every day, zeros included, from
    flagged raw rows and the new rows of the same range."""
    counts = flagged.groupBy("as_of").agg(F.count(F.lit(1)).alias("raw"),
                                          F.count_if("_ingest").alias("ingest"),
                                          F.count_if("_revision").alias("revision"))
    known = new.groupBy("as_of").agg(F.count(F.lit(1)).alias("new"))
    days = calendar(spark, first_as_of, last_as_of).join(counts, "as_of", "left").join(known, "as_of", "left")
    stacked = days.select("as_of", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n_rows"))
        for s in STAGES])))
    return stacked.withColumn("status", F.when(F.col("n_rows") > 0, "ok").otherwise("warning"))


def new_in_range(flagged: DataFrame, registry: DataFrame) -> DataFrame:
    """Flagged rows that pass the revision filter and are unknown to the registry."""
    revised = flagged.filter(F.col("_revision")).select(*STAGING_COLUMNS, "as_of")
    return sel.exclude_known(revised, registry, prefilter_rows=DAY_KEYS_BROADCAST_ROWS)


def stage_volumes(spark: SparkSession, raw: DataFrame, registry: DataFrame, first_as_of,
                  last_as_of) -> DataFrame:
    """``(as_of, stage, n_rows, status)`` for every day and stage, zeros
    included, from one pass over the raw rows of the range."""
    flagged = flag_range(raw, first_as_of, last_as_of)
    return volumes_from(spark, flagged, new_in_range(flagged, registry), first_as_of, last_as_of)


def daily_stage_volumes(spark: SparkSession, data_dir: str, first_as_of=FIRST_AS_OF,
                        last_as_of=LAST_AS_OF) -> DataFrame:
    """Row counts after each daily stage for every day of the range."""
    raw, registry = _inputs(spark, data_dir)
    return stage_volumes(spark, raw, registry, first_as_of, last_as_of)


def _missing_chunks(spark: SparkSession, counts_root: str, first: dt.date, last: dt.date, chunk_days: int, inputs: str):
    """Runs of at most ``chunk_days`` days of the range that were not completed
    with these inputs."""
    done = set()
    if bt.path_exists(spark, counts_root):
        counts = spark.read.parquet(counts_root)
        if "inputs" in counts.columns:
            done = {r[0] for r in counts.where(F.col("inputs") == inputs).select("as_of").distinct().collect()}
    chunk: list[dt.date] = []
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        if chunk and (day in done or len(chunk) == chunk_days):
            yield chunk[0], chunk[-1]
            chunk = []
        if day not in done:
            chunk.append(day)
    if chunk:
        yield chunk[0], chunk[-1]


def backfill(spark: SparkSession, raw: DataFrame, registry: DataFrame, model: TermModel, lexicon,
             abbreviations, first_as_of, last_as_of, paths: RunPaths, chunk_days: int = 31) -> DataFrame:
    """Rebuild the daily batches of a range, a chunk of days per plan.

    A chunk writes its filtered, processed and classified days (replacing
    those days, empty ones too), then the stage counts of each day, which mark
    it complete; a restart skips complete days and redoes the rest.  A day is
    redone as well when a file of the notes or of the registry has changed since.
    Returns the review rows of the whole range read back from the classified
    batches."""
    first, last = sel.as_date(first_as_of), sel.as_date(last_as_of)
    inputs = bt.files_fingerprint(raw, registry)
    for c_first, c_last in _missing_chunks(spark, paths.counts, first, last, chunk_days, inputs):
        flagged = flag_range(raw, c_first, c_last).persist(StorageLevel.MEMORY_AND_DISK)
        new = new_in_range(flagged, registry).persist(StorageLevel.MEMORY_AND_DISK)
        dated = new.withColumnRenamed("as_of", "batch_date")
        processed, classified = classify(dated, model, lexicon, abbreviations, extra_cols=("batch_date",))
        days = [c_first + dt.timedelta(days=n) for n in range((c_last - c_first).days + 1)]
        bt.write_days(dated.select(*STAGING_COLUMNS, "batch_date"), paths.filtered, days)
        processed = processed.persist(StorageLevel.MEMORY_AND_DISK)
        bt.write_days(processed, paths.processed, days)
        bt.write_days(classified, paths.classified, days)
        volumes = volumes_from(spark, flagged, new, c_first, c_last)
        per_day = processed.groupBy(F.col("batch_date").alias("as_of")).agg(F.count(F.lit(1)).alias("n"))
        later = calendar(spark, c_first, c_last).join(per_day, "as_of", "left").select(
            "as_of", F.inline(F.array(*[F.struct(F.lit(s).alias("stage"),
                                                 F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
                                        for s in ("processed", "classified")])))
        later = later.withColumn("status", F.when(F.col("n_rows") > 0, "ok")
                                 .when(F.col("stage") == "classified", "error").otherwise("warning"))
        (volumes.unionByName(later).withColumn("inputs", F.lit(inputs)).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(paths.counts))
        for cached in (flagged, new, processed):
            cached.unpersist()
    back = bt.read_batches(spark, paths.classified, CLASSIFIED_SCHEMA, first=first, last=last)
    return with_empty_texts(back).select("batch_date", *CLASSIFIED_COLUMNS)


def backfill_daily_reviews(spark: SparkSession, data_dir: str, first_as_of=FIRST_AS_OF,
                           last_as_of=LAST_AS_OF, model_version: int = DEFAULT_MODEL_VERSION,
                           out_dir: str | None = None, chunk_days: int = 31,
                           registry: DataFrame | None = None) -> DataFrame:
    """The review rows of every day of a range, resumable after a stop.
    ``registry`` replaces the folder's own registry of reviewed notes."""
    raw, registry = _inputs(spark, data_dir, registry)
    lexicon, abbreviations = _dictionaries(spark, data_dir)
    model = deployed_model(tb.model_terms(spark, data_dir), model_version)
    root = run_paths(spark, "backfill_daily_reviews", data_dir, out_dir).root
    paths = RunPaths(f"{root}/model-{model_version}")
    return backfill(spark, raw, registry, model, lexicon, abbreviations, first_as_of, last_as_of, paths,
                    chunk_days)


# -- the same results in DuckDB SQL, as an independent statement for tests ----

DAILY_INGEST_SQL = (f"SELECT {sq.STAGING_SELECT} FROM clinical_notes "
                    f"WHERE {sq.ingest_match('doc_full_text')} "
                    f"AND {sq.utc_date('doc_created_ts')} = DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY")

SELECT_NEW_NOTES_SQL = (f"SELECT * FROM ({DAILY_INGEST_SQL}) s "
                        f"WHERE {sq.utc_date('revision_date')} >= DATE '{DEFAULT_AS_OF}' - INTERVAL 7 DAY "
                        "AND NOT EXISTS (SELECT 1 FROM known_docs k WHERE k.doc_id IS NOT DISTINCT FROM s.doc_id)")

NEW_NOTE_KEY_SENTENCES_SQL = (f"SELECT *, {sq.clean_text('text', TRAINING_KEYWORDS)} AS parsed_text "
                              f"FROM ({SELECT_NEW_NOTES_SQL}) n")

DAILY_STAGE_VOLUMES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '{FIRST_AS_OF}', DATE '{LAST_AS_OF}' + INTERVAL 1 DAY,
                                                         INTERVAL 1 DAY) t(d)),
raw AS (SELECT {sq.STAGING_SELECT}, CAST({sq.utc_date('doc_created_ts')} + INTERVAL 1 DAY AS DATE) AS as_of
        FROM clinical_notes WHERE doc_created_ts IS NOT NULL),
flags AS (SELECT *, {sq.ingest_match('text')} AS is_ingest,
          {sq.ingest_match('text')} AND {sq.utc_date('revision_date')} >= as_of - INTERVAL 7 DAY AS is_revision
          FROM raw),
counts AS (SELECT as_of, count(*) AS raw, count(*) FILTER (WHERE is_ingest) AS ingest,
           count(*) FILTER (WHERE is_revision) AS revision,
           count(*) FILTER (WHERE is_revision AND NOT EXISTS
               (SELECT 1 FROM known_docs k WHERE k.doc_id IS NOT DISTINCT FROM flags.doc_id)) AS new
           FROM flags GROUP BY as_of),
stages AS (SELECT * FROM (VALUES ('raw'), ('ingest'), ('revision'), ('new')) v(stage))
SELECT days.as_of, stage,
       CAST(coalesce(CASE stage WHEN 'raw' THEN raw WHEN 'ingest' THEN ingest WHEN 'revision' THEN revision
                                ELSE new END, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(CASE stage WHEN 'raw' THEN raw WHEN 'ingest' THEN ingest WHEN 'revision' THEN revision
                                ELSE new END, 0) > 0 THEN 'ok' ELSE 'warning' END AS status
FROM days CROSS JOIN stages LEFT JOIN counts ON counts.as_of = days.as_of
"""

def classified_sql(notes: str, extra: str = "") -> str:
    """SQL for the rows of ``notes`` (staging columns and any of ``extra``, each
    followed by a comma), cleaned with both dictionaries and scored by the
    default model version over the cleaned text."""
    return f"""
WITH n AS (SELECT row_number() OVER () AS rid, * FROM ({notes})),
c AS (SELECT n.*, s.clean_text, s.clean_status FROM n JOIN
      {sq.scoring_clean("n", "rid", "text", SCORING_KEYWORDS)} s USING (rid)),
t AS (SELECT rid, unnest(terms) AS term FROM {sq.terms_of_clean("c", "rid", "clean_text", default_stop_words())}),
tc AS (SELECT rid, term, count(*) AS tf FROM t GROUP BY ALL),
m AS (SELECT term, idf, coef FROM model_terms WHERE model_version = {DEFAULT_MODEL_VERSION}),
s AS (SELECT rid, sum(tf * idf * coef) AS dot, sum(tf * idf * tf * idf) AS sq FROM tc JOIN m USING (term) GROUP BY rid),
b AS (SELECT any_value(intercept) AS b FROM model_terms WHERE model_version = {DEFAULT_MODEL_VERSION})
SELECT {extra} pt_id, doc_id, doc_date, revision_date, clean_text AS text, clean_status,
       b.b + coalesce(s.dot / sqrt(s.sq), 0) AS margin,
       CAST(CASE WHEN b.b + coalesce(s.dot / sqrt(s.sq), 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted_label
FROM c LEFT JOIN s USING (rid), b
"""


CLASSIFY_DAILY_SQL = classified_sql(SELECT_NEW_NOTES_SQL)

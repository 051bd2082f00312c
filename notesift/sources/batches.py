"""Stage outputs: the staging table, dated CSV batches and stage counts.

Each daily stage writes its rows to a new folder
``<root>/batch_date=YYYY-MM-DD/version=<time>-<name>/`` and then publishes it
with a marker file.  Readers take each day's newest published version, so they
see the old day or the new one, never a part of either, and what was read from
an older version stays readable.  A day without rows is published as well, so
that the newest day is never silently the previous one.  Versions are not
deleted here; remove those that nobody reads any more by their age.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
import uuid
import warnings
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import STAGING_SCHEMA

log = logging.getLogger(__name__)

# Headed CSV that keeps quotes, commas, line breaks (\n and \r\n), backslashes
# and outer white space; timestamps keep microseconds and their UTC offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


class EmptyStageError(RuntimeError):
    """A stage that must not be empty has no rows."""


def day_path(root: str, batch_date) -> str:
    return f"{root.rstrip('/')}/batch_date={_iso(batch_date)}"


def _iso(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return dt.date.fromisoformat(str(value)).isoformat()


def write_counted(df: DataFrame, writer, name: str) -> int:
    """Run ``writer(df)`` and return the number of rows written.

    The rows are persisted and counted first, so the write reads the cached
    rows and the plan runs once.  (``DataFrame.observe`` would count during
    the write, but it leaves the session holding an observation manager that
    MLlib models capture and cannot serialise.)"""
    owned = df.storageLevel == StorageLevel.NONE
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    writer(cached)
    if owned:
        cached.unpersist()
    return int(n)


def overwrite_staging(df: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Replace the staging table with ``df``, also when it is empty.

    ``target`` is a path, or a catalog table name when ``fmt='table'``.
    Returns the number of rows written."""
    if fmt == "table":
        return write_counted(df, lambda d: d.write.mode("overwrite").saveAsTable(target), "staging")
    return write_counted(df, lambda d: d.write.mode("overwrite").format(fmt).save(target), "staging")


ROWS_PER_FILE = 1_000_000
#: Marks a complete version; file sources skip names that start with "_".
PUBLISHED = "_PUBLISHED"


def new_version(name: str | None = None) -> str:
    """A name that sorts after all versions written before."""
    return f"{time.time_ns():020d}-{name or uuid.uuid4().hex[:8]}"


def content_name(df: DataFrame, *settings) -> tuple[int, str]:
    """The number of rows, and a name that equal rows share in any order, if
    written with the same settings."""
    nulls = [F.col(c).isNull() for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *nulls, *df.columns).cast("decimal(38,0)")) for seed in (0, 1)]
    n, *totals = df.agg(F.count(F.lit(1)), *sums).first()
    return n, hashlib.sha256(repr((df.dtypes, n, totals, settings)).encode()).hexdigest()[:32]


def version_path(root: str, batch_date, version: str) -> str:
    return f"{day_path(root, batch_date)}/version={version}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, root: str, days: Iterable, version: str) -> None:
    """Make a version the current one of each of these days, also where it has
    no rows for a day."""
    hadoop_path, fs = _file_system(spark, root)
    for day in days:
        fs.create(hadoop_path(f"{version_path(root, day, version)}/{PUBLISHED}"), True).close()


def current_versions(spark: SparkSession, root: str, batch_date=None) -> dict[str, str]:
    """Each published day (or the one given) with the path of its newest version."""
    hadoop_path, fs = _file_system(spark, root)
    day = "batch_date=*" if batch_date is None else f"batch_date={_iso(batch_date)}"
    found = sorted(str(f.getPath().getParent()) for f in fs.globStatus(hadoop_path(f"{root.rstrip('/')}/{day}/version=*/{PUBLISHED}")) or [])
    return {path.rsplit("batch_date=", 1)[1].split("/")[0]: path for path in found}


def write_batch(df: DataFrame, root: str, batch_date, fmt: str = "csv",
                rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write one day's batch, which then replaces that day for readers.

    The file layout depends only on the rows: the number of files follows from
    the row count, rows are hash-partitioned on their values and sorted within
    each file.  Rerunning a day whose newest version has the same rows leaves it
    as it is.  Returns the number of rows of the batch."""
    out = df.drop("batch_date") if "batch_date" in df.columns else df
    cols = out.columns
    owned = out.storageLevel == StorageLevel.NONE
    cached = out.persist(StorageLevel.MEMORY_AND_DISK)
    n, content = content_name(cached, fmt, rows_per_file)
    if not current_versions(df.sparkSession, root, batch_date).get(_iso(batch_date), "").endswith(f"-{content}"):
        version = new_version(content)
        writer = cached.repartition(max(1, -(-n // rows_per_file)), *cols).sortWithinPartitions(*cols).write
        writer.options(**(CSV_OPTIONS if fmt == "csv" else {})).format(fmt).save(version_path(root, batch_date, version))
        publish(df.sparkSession, root, [batch_date], version)
    if owned:
        cached.unpersist()
    return int(n)


def write_newest(df: DataFrame, root: str, days: dict[str, dt.date]) -> dict[str, int]:
    """Write the batches of many feed folders in one job, each like ``write_batch``
    under ``<root>/<folder>``.

    ``df`` names the ``folder`` of each row, and ``days`` the batch date of each
    folder, also of those without rows.  Returns the number of rows by folder."""
    if not days:
        return {}
    spark, cols = df.sparkSession, [c for c in df.columns if c not in ("folder", "batch_date")]
    counts = dict.fromkeys(days, 0) | {r["folder"]: r["count"] for r in df.groupBy("folder").count().collect()}
    versions = {folder: new_version() for folder in days}
    places = spark.createDataFrame([(folder, version, max(1, -(-counts[folder] // ROWS_PER_FILE)))
                                    for folder, version in versions.items()], "folder string, version string, _files long")
    placed = df.join(F.broadcast(places), "folder").withColumn("_file", F.pmod(F.xxhash64(*cols), "_files"))
    placed = placed.repartition("version", "_file").sortWithinPartitions("version", *cols).select(*cols, "version")
    # Files of all folders are written side by side, then each folder gets its own.
    written = f"{root.rstrip('/')}/_written-{new_version()}"
    placed.write.options(**CSV_OPTIONS).partitionBy("version").csv(written)
    hadoop_path, fs = _file_system(spark, written)
    for folder, version in versions.items():
        target = hadoop_path(version_path(f"{root}/{folder}", days[folder], version))
        fs.mkdirs(target.getParent())
        if counts[folder]:
            if not fs.rename(hadoop_path(f"{written}/version={version}"), target):
                raise OSError(f"cannot create {target}")
        else:
            header = fs.create(hadoop_path(target, "part-00000.csv"))
            header.write(bytearray(",".join(cols) + "\n", "utf-8"))
            header.close()
        publish(spark, f"{root}/{folder}", [days[folder]], version)
    fs.delete(hadoop_path(written), True)
    return counts


def read_newest(spark: SparkSession, root: str, folders: Iterable[str],
                schema: T.StructType) -> tuple[DataFrame, dict[str, dt.date]]:
    """The rows of each folder's newest day under ``<root>/<folder>`` with their
    ``folder`` and ``batch_date``, and these days, empty ones too."""
    newest = {}
    for folder in folders:
        if published := current_versions(spark, f"{root}/{folder}"):
            newest[folder] = max(published.items())
    days = {folder: dt.date.fromisoformat(day) for folder, (day, _) in newest.items()}
    if not days:
        full = T.StructType([*schema.fields, T.StructField("folder", T.StringType()), T.StructField("batch_date", T.DateType())])
        return spark.createDataFrame([], full), days
    known = spark.createDataFrame([(path.rsplit("version=", 1)[1], folder, days[folder]) for folder, (_, path) in newest.items()],
                                  "version string, folder string, batch_date date")
    rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv([path for _, path in newest.values()])
    version = F.regexp_extract(F.col("_metadata.file_path"), "version=([^/]*)/[^/]*$", 1)
    return rows.withColumn("version", version).join(F.broadcast(known), "version").drop("version"), days


def write_days(df: DataFrame, root: str, days: Iterable) -> None:
    """Write the batches of many days at once, by ``batch_date``; those of
    ``days`` without rows become empty."""
    version = new_version()
    (df.withColumn("version", F.lit(version)).write.mode("append").options(**CSV_OPTIONS)
     .partitionBy("batch_date", "version").csv(root))
    publish(df.sparkSession, root, days, version)


def read_csv(spark: SparkSession, path, schema: T.StructType | None = None) -> DataFrame:
    """Headed, quoted CSV with line breaks inside quoted fields.

    Without a schema, types are inferred.  A malformed file fails the read."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_batches(spark: SparkSession, root: str, schema: T.StructType = STAGING_SCHEMA,
                 fmt: str = "csv", first=None, last=None) -> DataFrame:
    """All days of a batch root (from ``first`` to ``last``, if given), with
    ``batch_date`` as a date column."""
    paths = [path for day, path in current_versions(spark, root).items()
             if (first is None or day >= _iso(first)) and (last is None or day <= _iso(last))]
    full = T.StructType([*schema.fields, T.StructField("batch_date", T.DateType()), T.StructField("version", T.StringType())])
    if not paths:
        return spark.createDataFrame([], full).drop("version")
    return (spark.read.options(**(CSV_READ_OPTIONS if fmt == "csv" else {})).option("basePath", root)
            .schema(full).format(fmt).load(paths).drop("version"))


def read_day(spark: SparkSession, root: str, batch_date, schema: T.StructType = STAGING_SCHEMA,
             fmt: str = "csv") -> DataFrame:
    """One day's newest batch.  A later run of the day does not change it."""
    versions = current_versions(spark, root, batch_date)
    if not versions:
        raise FileNotFoundError(f"no batch of {_iso(batch_date)} in {root}")
    return spark.read.options(**(CSV_READ_OPTIONS if fmt == "csv" else {})).schema(schema).format(fmt).load(list(versions.values()))


def batch_days(spark: SparkSession, root: str) -> DataFrame:
    """The published days of a batch root, empty ones too, as ``(batch_date, path)``."""
    days = [(dt.date.fromisoformat(day), path) for day, path in current_versions(spark, root).items()]
    return spark.createDataFrame(days, "batch_date date, path string")


STAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

# Stages at which an empty result stops the run rather than warns.
ERROR_WHEN_EMPTY = ("classified",)


def stage_status(stage: str, n_rows: int, error_stages=ERROR_WHEN_EMPTY) -> str:
    if n_rows > 0:
        return "ok"
    return "error" if stage in error_stages else "warning"


def warn_if_empty(stage: str, n_rows: int, as_of=None) -> None:
    if n_rows == 0:
        msg = f"stage '{stage}' has no rows" + (f" for {_iso(as_of)}" if as_of else "")
        log.warning(msg)
        warnings.warn(msg, RuntimeWarning, stacklevel=2)


def record_stage_counts(spark: SparkSession, counts: list[tuple[str, int]], root: str,
                        as_of) -> DataFrame:
    """Store one run's stage counts under its day and return them."""
    rows = [(stage, int(n), stage_status(stage, int(n))) for stage, n in counts]
    df = spark.createDataFrame(rows, STAGE_COUNT_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(day_path(root, as_of))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path(path)))


def files_fingerprint(*tables: DataFrame) -> str:
    """A digest of the files that tables are read from, with their sizes and
    times of change; it tells whether a table has changed since."""
    digest = hashlib.sha256()
    for table in tables:
        folders = sorted({path.rsplit("/", 1)[0] for path in table.inputFiles()})
        for folder in folders:
            hadoop_path, fs = _file_system(table.sparkSession, folder)
            listed = [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hadoop_path(folder)) if f.isFile()]
            digest.update(repr(sorted(listed)).encode())
    return digest.hexdigest()

"""Session helpers: the shared work folder and per-job settings."""

from __future__ import annotations

import datetime as _dt
import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, packages, logs and stream checkpoints below it, so
    every executor sees them and lost executors can be recomputed from them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return posixpath.join(shared_dir(spark), "cadence", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_path(spark, "rdd-checkpoints"))


def use_utc(spark: SparkSession) -> None:
    """Hours, weekdays and dates in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_stamp() -> str:
    """A unique, sortable name for one run's outputs."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{now}_{uuid.uuid4().hex[:8]}"


def new_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own below the table's name and read it back.

    Run folders sort by time. Earlier results stay readable, and a run that
    breaks off leaves the last complete one as it was.
    """
    path = work_path(spark, "tables", name, run_stamp())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


COMMIT_SCHEMA = "path string, committed_at timestamp"


def commit(spark: SparkSession, name: str, path: str) -> None:
    """Record that the folder ``path`` is a complete part or version of the table ``name``.

    The record is one file that appears in one step, so readers see all of the
    folder or nothing of it.
    """
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(path, now)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(work_path(spark, "commits", name))


def committed(spark: SparkSession, name: str) -> list[str]:
    """The complete folders of the table ``name``, oldest first."""
    rows = read_if_exists(spark, work_path(spark, "commits", name), COMMIT_SCHEMA).orderBy("committed_at", "path").collect()
    return [r["path"] for r in rows]


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a new version of the table ``name`` and make it the current one; older ones may then be deleted."""
    path = work_path(spark, "tables", name, run_stamp())
    df.write.parquet(path)
    commit(spark, name, path)
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published table: the latest one that was written completely."""
    paths = committed(spark, name)
    if not paths:
        raise LookupError(f"the table {name!r} was never published")
    return spark.read.parquet(paths[-1])


def read_if_exists(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """The table at ``path``, or no rows if there is none yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def input_key(table: DataFrame) -> tuple[int, str]:
    """Number and checksum of the files behind a stored table, by name, size and time; no column is read."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    row = table.select(file.alias("h")).distinct().agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], str(row["h"])


def run_key(data_dir: str) -> str:
    """A short stable name for outputs built from one data folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]

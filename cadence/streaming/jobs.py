"""Structured Streaming jobs: line ingestion, per-user features and scoring.

What a stream must remember (running totals, sessions and record ids already
seen) is in Spark's own streaming state. ``foreachBatch`` writes each
micro-batch to a folder named by its id. The checkpoint
records which input each batch id covered, so after a stop or a lost
executor a restart replays at most the unfinished batch into the same
folder: nothing is lost and nothing is written twice. Late rows are
processed like any other row; no watermark drops them.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.columns import FEATURE_COLUMNS, USER
from cadence.operators import records as rec
from cadence.operators.cleaning import clean_events
from cadence.operators.features import FEATURE_TYPES, event_aggregates, feature_projection
from cadence.operators.scoring import score_rows
from cadence.session import read_if_exists, run_key, work_path
from cadence.sources import event_lines
from cadence.streaming.upserts import current_rows, upsert_handler


DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet``, be it one file or a folder of part files."""
    schema = spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes a single file only as the match of a pattern.
    return reader.parquet(posixpath.join(data_dir, f"{name}[.]parquet"))


def batch_path(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"_batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of a table."""
    return read_if_exists(spark, table, schema + ", _batch bigint")


def run_to_completion(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Process everything available (``availableNow``) and wait for the query to end.

    A stream that aggregates hands over the rows that changed. State is kept on
    disk, so it may outgrow the executors' memory.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Line ingestion


def ingest_handler(events_table: str, quarantine_table: str) -> Callable[[DataFrame, int], None]:
    def handle(lines: DataFrame, batch_id: int) -> None:
        classified = event_lines.classify_lines(lines).persist()
        try:
            event_lines.valid_events(classified).write.mode("overwrite").parquet(batch_path(events_table, batch_id))
            event_lines.quarantined_lines(classified).write.mode("overwrite").parquet(
                batch_path(quarantine_table, batch_id)
            )
        finally:
            classified.unpersist()

    return handle


def ingest_lines_stream(
    spark: SparkSession, lines: DataFrame, out_dir: str, available_now: bool = True
) -> DataFrame:
    """Typed events (and a quarantine) from a stream of ``(source_file, line_no, line)``."""
    events_table = posixpath.join(out_dir, "events")
    quarantine_table = posixpath.join(out_dir, "quarantine")
    run_to_completion(
        lines, ingest_handler(events_table, quarantine_table), posixpath.join(out_dir, "checkpoint"), available_now
    )
    schema = ", ".join(f"{c} {t}" for c, t in (("source_file", "string"), ("line_no", "bigint"), *event_lines.EVENT_FIELDS))
    return read_batches(spark, events_table, schema).drop("_batch")


# ---------------------------------------------------------------------------
# Per-user feature table kept current from the listen log

USER_FEATURES_SCHEMA = f"{USER} string, " + ", ".join(f"{c} {FEATURE_TYPES[c]}" for c in FEATURE_COLUMNS)


def user_feature_updates(events: DataFrame) -> DataFrame:
    """The 19 features of every user that a micro-batch touches, over all of that user's events so far.

    Spark keeps the running aggregates, merged within each task before they are
    shuffled. Streams cannot count distinct values, so each session's first
    event adds a row that stands for the session and has no other columns.
    """
    clean = clean_events(events).select(USER, "ts", "page", "level", "sessionId")
    sessions = clean.where(F.col("sessionId").isNotNull()).select(USER, "sessionId").dropDuplicates()
    rows = clean.drop("sessionId").unionByName(sessions, allowMissingColumns=True)
    totals = rows.groupBy(USER).agg(*event_aggregates(), F.count("sessionId").alias("unique_sessions"))
    events_only = F.col("total_events") - F.col("unique_sessions")
    return totals.withColumn("total_events", events_only).select(USER, *feature_projection())


def stream_user_features_from(
    spark: SparkSession, events: DataFrame, out_dir: str, available_now: bool = True
) -> DataFrame:
    """Run the feature-table stream over ``events`` and return the current feature table."""
    table = posixpath.join(out_dir, "features")
    handler = upsert_handler(spark, table, USER_FEATURES_SCHEMA, [USER])
    run_to_completion(user_feature_updates(events), handler, posixpath.join(out_dir, "checkpoint"), available_now)
    return current_rows(spark, table, USER_FEATURES_SCHEMA, [USER])


# ---------------------------------------------------------------------------
# Scoring feature records as they arrive

QUARANTINE_SCHEMA = "record_id bigint, body string, reason string"

SCORED_SCHEMA = (
    "record_id bigint, userId string, received_at timestamp, churn_prediction int, churn_probability double, "
    "risk_level string, model_name string, feature_count int"
)


def score_records(model: PipelineModel, model_name: str, feature_columns, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored valid records, quarantined invalid ones) for a batch of requests."""
    parsed = rec.parse_bodies(records)
    checked = rec.validate(parsed)
    values = rec.sanitize(parsed)
    valid = checked.where(F.col("valid")).join(values, "record_id").select(
        "record_id", USER, "received_at", *FEATURE_COLUMNS
    )
    scored = score_rows(model, valid, model_name, feature_columns, ["record_id", USER, "received_at"]).select(
        "record_id", USER, "received_at", "churn_prediction", "churn_probability", "risk_level", "model_name",
        "feature_count",
    )
    bad = checked.where(~F.col("valid")).join(parsed.select("record_id", "body"), "record_id").select(
        "record_id", "body", F.col("reject_reason").alias("reason")
    )
    return scored, bad


def score_handler(model: PipelineModel, model_name: str, feature_columns, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Write one micro-batch's scored records and its quarantine."""

    def handle(records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        try:
            scored, bad = score_records(model, model_name, feature_columns, records)
            scored.write.mode("overwrite").parquet(batch_path(posixpath.join(out_dir, "output"), batch_id))
            bad.write.mode("overwrite").parquet(batch_path(posixpath.join(out_dir, "quarantine"), batch_id))
        finally:
            records.unpersist()

    return handle


def score_stream_from(
    spark: SparkSession,
    records: DataFrame,
    model: PipelineModel,
    model_name: str,
    feature_columns,
    out_dir: str,
    available_now: bool = True,
) -> DataFrame:
    """Score a stream of requests with a package loaded once; return the output table.

    A record id is scored or quarantined at its first delivery only; Spark's state remembers the ids.
    """
    run_to_completion(
        records.dropDuplicates(["record_id"]),
        score_handler(model, model_name, list(feature_columns), out_dir),
        posixpath.join(out_dir, "checkpoint"),
        available_now,
    )
    return read_batches(spark, posixpath.join(out_dir, "output"), SCORED_SCHEMA).drop("_batch")


# ---------------------------------------------------------------------------
# Jobs over a data folder


# Version of the on-disk layout of stream outputs and state; a new layout
# starts from fresh checkpoints instead of reading folders it cannot parse.
STREAM_LAYOUT = "layout3"


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the stream ``name`` over a data folder keeps its checkpoint and outputs."""
    return work_path(spark, "streams", STREAM_LAYOUT, run_key(data_dir), name)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw event lines into the typed events table and quarantine."""
    return ingest_lines_stream(spark, table_stream(spark, data_dir, "fresh_event_lines"), stream_folder(spark, data_dir, "event_lines"))


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-user feature table current from a stream of the listen log."""
    return stream_user_features_from(
        spark, table_stream(spark, data_dir, "listen_events"), stream_folder(spark, data_dir, "user_features")
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving feature records with a stored package."""
    from cadence.plans.lifecycle import stored_package
    from cadence.sources.packages import load_package

    model, meta = load_package(spark, stored_package(spark, data_dir))
    return score_stream_from(
        spark,
        table_stream(spark, data_dir, "feature_records"),
        model,
        meta["model_name"],
        list(meta["feature_columns"]),
        stream_folder(spark, data_dir, "scoring"),
    )

"""Alerts for users who have been silent for 30 days, kept current from the event stream.

Time is cut into periods of 30 days. Two events of one period lie less than 30
days apart, so a silence can only fall between a user's last event of one
period and the first of the next one with any. The stream therefore keeps just
those two times per user and period, in Spark's own state. Alerts follow from
them, so a late event that breaks a silence also withdraws or moves its alert.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cadence.functions.columns import USER, days_ms
from cadence.operators.cleaning import CLEAN_EVENTS_SQL, clean_events
from cadence.streaming.jobs import run_to_completion, stream_folder, table_stream
from cadence.streaming.upserts import current_rows, upsert_handler

SILENCE_DAYS = 30
_KEY = [USER, "period"]
_PERIODS = f"{USER} string, period bigint, first_ts bigint, last_ts bigint"

INACTIVITY_ALERTS_SQL = """
WITH clean AS (""" + CLEAN_EVENTS_SQL + """
), gaps AS (
    SELECT userId, ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS next_ts, max(ts) OVER () AS latest
    FROM clean WHERE ts IS NOT NULL
)
SELECT userId,
    make_timestamp(ts * 1000) AS last_activity,
    make_timestamp((ts + 2592000000) * 1000) AS alert_at,
    make_timestamp(next_ts * 1000) AS returned_at
FROM gaps WHERE coalesce(next_ts, latest) - ts > 2592000000
"""


def active_periods(clean: DataFrame, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """First and last event time of each user and period; events without a time tell nothing about silence."""
    timed = clean.where(F.col("ts").isNotNull())
    period = F.floor(F.col("ts") / days_ms(silence_days)).alias("period")
    return timed.groupBy(USER, period).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def silences(periods: DataFrame, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """One row per user and silence of more than ``silence_days``; ``returned_at`` is NULL while it lasts."""
    length = days_ms(silence_days)
    latest = periods.agg(F.max("last_ts")).first()[0]
    next_ts = F.lead("first_ts").over(Window.partitionBy(USER).orderBy("period"))
    gaps = periods.select(USER, "last_ts", next_ts.alias("next_ts"))
    return gaps.where(F.coalesce("next_ts", F.lit(latest).cast("bigint")) - F.col("last_ts") > length).select(
        USER,
        F.timestamp_millis("last_ts").alias("last_activity"),
        F.timestamp_millis(F.col("last_ts") + length).alias("alert_at"),
        F.timestamp_millis("next_ts").alias("returned_at"),
    )


def watch_silences(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Take in everything that has arrived and return the alerts as they now stand."""
    table = posixpath.join(out_dir, "periods")
    handler = upsert_handler(spark, table, _PERIODS, _KEY)
    run_to_completion(active_periods(clean_events(events)), handler, posixpath.join(out_dir, "checkpoint"))
    return silences(current_rows(spark, table, _PERIODS, _KEY))


def inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the listen log who fell silent for over 30 days, and when they came back."""
    return watch_silences(spark, table_stream(spark, data_dir, "listen_events"), stream_folder(spark, data_dir, "silences"))

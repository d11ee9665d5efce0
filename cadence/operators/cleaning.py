"""Cleaning of the listen log: drop rows without a user and leaky pages.

The filters are plain predicates on scan columns, so Spark pushes
``userId IS NOT NULL`` into the Parquet reader and the rest runs in the same
code-generated stage as the scan. Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import LEAKY_PAGES, days_ms


def is_leaky_page(page: F.Column) -> F.Column:
    """True for an exact leaky page; NULL pages are not leaky."""
    return F.coalesce(page.isin(*LEAKY_PAGES), F.lit(False))


def clean_events(events: DataFrame) -> DataFrame:
    """Rows with a user and a non-leaky page, plus ``event_time`` from ``ts``.

    ``""`` is a user (guests and logged-out visitors); ``"cancel"`` and
    ``"Cancel "`` are not leaky pages. Repeated and late rows stay.
    """
    kept = events.where(F.col("userId").isNotNull() & ~is_leaky_page(F.col("page")))
    return kept.withColumn("event_time", F.timestamp_millis(F.col("ts")))


def latest_ts(clean: DataFrame) -> int | None:
    """Latest ``ts`` of cleaned events (one-row action; reads only ``ts``)."""
    row = clean.agg(F.max("ts").alias("m")).first()
    return None if row is None else row["m"]


def default_cutoff_ms(clean: DataFrame, horizon_days: float = 7) -> int | None:
    """The label cutoff: latest cleaned event time minus the horizon."""
    latest = latest_ts(clean)
    return None if latest is None else latest - days_ms(horizon_days)


def events_as_of(clean: DataFrame, cutoff_ms: int) -> DataFrame:
    """Cleaned events at or before the cutoff (inclusive).

    The cutoff is a literal on raw ``ts`` so the predicate reaches the Parquet
    scan as a pushed filter and row groups past the cutoff are skipped.
    """
    return clean.where(F.col("ts") <= F.lit(cutoff_ms))


def cleaning_report(events: DataFrame) -> DataFrame:
    """One row: rows in, rows dropped per reason, rows out, users, time range.

    A single aggregate over the log; the distinct user count is the only
    shuffle and partial aggregation bounds what each task sends.
    """
    missing = F.col("userId").isNull()
    leaky = ~missing & is_leaky_page(F.col("page"))
    kept = ~missing & ~leaky
    agg = events.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(missing).alias("dropped_missing_user"),
        F.count_if(leaky).alias("dropped_leaky_page"),
        F.count_distinct(F.when(kept, F.col("userId"))).alias("users"),
        F.min(F.when(kept, F.col("ts"))).alias("_first"),
        F.max(F.when(kept, F.col("ts"))).alias("_last"),
    )
    return agg.select(
        "rows_in",
        "dropped_missing_user",
        "dropped_leaky_page",
        (F.col("rows_in") - F.col("dropped_missing_user") - F.col("dropped_leaky_page")).alias(
            "rows_out"
        ),
        "users",
        F.timestamp_millis("_first").alias("first_event"),
        F.timestamp_millis("_last").alias("last_event"),
    )


CLEANING_REPORT_SQL = """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE userId IS NULL) AS dropped_missing_user,
       count(*) FILTER (WHERE userId IS NOT NULL AND page IN ('Cancellation Confirmation', 'Downgrade',
              'Submit Downgrade', 'Cancel', 'Unsubscribe', 'Submit Cancel')) AS dropped_leaky_page,
       count(*) FILTER (WHERE userId IS NOT NULL AND (page IS NULL OR page NOT IN ('Cancellation Confirmation',
              'Downgrade', 'Submit Downgrade', 'Cancel', 'Unsubscribe', 'Submit Cancel'))) AS rows_out,
       count(DISTINCT userId) FILTER (WHERE page IS NULL OR page NOT IN ('Cancellation Confirmation',
              'Downgrade', 'Submit Downgrade', 'Cancel', 'Unsubscribe', 'Submit Cancel')) AS users,
       make_timestamp(1000 * min(ts) FILTER (WHERE userId IS NOT NULL AND (page IS NULL OR page NOT IN
              ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade', 'Cancel', 'Unsubscribe',
               'Submit Cancel')))) AS first_event,
       make_timestamp(1000 * max(ts) FILTER (WHERE userId IS NOT NULL AND (page IS NULL OR page NOT IN
              ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade', 'Cancel', 'Unsubscribe',
               'Submit Cancel')))) AS last_event
FROM listen_events
"""

CLEAN_EVENTS_SQL = """
SELECT *, make_timestamp(1000 * ts) AS event_time
FROM listen_events
WHERE userId IS NOT NULL
  AND (page IS NULL OR page NOT IN ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade',
                                    'Cancel', 'Unsubscribe', 'Submit Cancel'))
"""

EVENTS_AS_OF_SQL = """
WITH clean AS (""" + CLEAN_EVENTS_SQL + """)
SELECT * FROM clean
WHERE ts <= (SELECT max(ts) FROM clean) - 604800000
"""

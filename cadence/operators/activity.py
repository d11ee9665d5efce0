"""Activity over time: weekly trends per user, retention by cohort, and forward-looking snapshots.

Everything about a user comes from one partial-aggregated grouping of the
events, so a user with a large share of the log sends one small row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import LABEL, MS_PER_DAY, USER, days_ms
from cadence.operators.features import busiest_hour, counted_events, feature_projection, hourly_events
from cadence.session import new_table

MS_PER_WEEK = 7 * MS_PER_DAY
ENGAGEMENT_PAGES = ("Thumbs Up", "Thumbs Down", "Add Friend", "Add to Playlist")


def activity_trend(clean: DataFrame, latest_ms: int) -> DataFrame:
    """Per user, the least-squares slopes of weekly events and weekly engagement.

    Weeks are counted back from ``latest_ms``, weeks without events count as 0,
    and a user's series starts in the week of their first event. The positions
    are consecutive integers, so both slopes follow from two sums over the
    events; no weekly series is built. They are NULL for a single week.
    """
    ago = F.floor((F.lit(latest_ms) - F.col("ts")) / F.lit(MS_PER_WEEK))
    engaged = F.coalesce(F.col("page").isin(*ENGAGEMENT_PAGES), F.lit(False))
    per_user = clean.groupBy(USER).agg(
        (F.max(ago) + 1).alias("n"),
        F.count_if(ago == 0).alias("last_week_events"),
        F.count(F.lit(1)).alias("events"),
        F.sum(ago).alias("events_ago"),
        F.count_if(engaged).alias("engaged"),
        F.sum(F.when(engaged, ago).otherwise(0)).alias("engaged_ago"),
    )
    n = F.col("n")

    def slope(total: str, total_ago: str) -> F.Column:
        return F.try_divide((6 * ((n - 1) * F.col(total) - 2 * F.col(total_ago))).cast("double"), (n * (n * n - 1)).cast("double"))

    return per_user.select(
        USER,
        n.cast("int").alias("n_weeks"),
        "last_week_events",
        (F.col("events") / n).alias("mean_weekly_events"),
        slope("events", "events_ago").alias("activity_trend"),
        slope("engaged", "engaged_ago").alias("engagement_trend"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each weekly cohort of new users that is active in every week after.

    Weeks start on Monday, UTC. After the first grouping there is one row per
    user, after the second one per cohort and week.
    """
    week = F.floor((F.floor(F.col("ts") / F.lit(MS_PER_DAY)) + 3) / 7).cast("int")  # 1970-01-01 was a Thursday
    users = clean.groupBy(USER).agg(F.min(week).alias("cohort"), F.collect_set(week).alias("weeks"))
    active = users.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").count()
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("active"), F.max("week").alias("last")
    )
    # One row per cohort reaches this window.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    rows = cohorts.select("cohort", "active", F.explode(F.sequence("cohort", "last")).alias("week"))
    n_users, n_active = F.col("active")[F.col("cohort")], F.coalesce(F.col("active")[F.col("week")], F.lit(0))
    return rows.select(
        F.date_from_unix_date(7 * F.col("cohort") - 3).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("week_number"),
        n_users.alias("n_users"),
        n_active.cast("bigint").alias("n_active"),
        (n_active / n_users).alias("retention"),
    )


def churn_snapshots(clean: DataFrame, earliest_ms: int, latest_ms: int, away_days: float = 30) -> DataFrame:
    """Weekly snapshots of active users' features, labelled by whether they then stay away.

    The last snapshot lies ``away_days`` before the latest event, so every
    outcome is known. A user is in a snapshot if active in the ``away_days``
    before it; ``churn`` is 1 if no event follows within as many days after it.

    The log is read once, and each event counts in the week in which it happened. A
    session or page counts in the week in which the user has it first, so a
    snapshot's features are sums over the weeks up to it, however many
    snapshots there are. The events with their weeks are written below the shared folder.
    """
    away = days_ms(away_days)
    last = latest_ms - away
    if last < earliest_ms:
        clean = clean.limit(0)
    # Weeks are numbered back from the last snapshot: week 0 ends with it, later events have negative numbers.
    week = F.floor((F.lit(last) - F.col("ts")) / F.lit(MS_PER_WEEK)).cast("int")
    counted = {**counted_events(), **hourly_events()}
    events = clean.select(USER, "sessionId", "page", "ts", "level", week.alias("week"))
    events = new_table(clean.sparkSession, events, "events_by_week")

    def first_seen(what: str, name: str) -> DataFrame:
        first = events.where(F.col(what).isNotNull()).groupBy(USER, what).agg(F.max("week").alias("week"))
        return first.groupBy(USER, "week").agg(F.count(F.lit(1)).alias(name))

    sums = list(counted)
    weeks = events.groupBy(USER, "week").agg(
        *[F.count_if(events_of).alias(name) for name, events_of in counted.items()],
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
    )
    weeks = weeks.join(first_seen("sessionId", "unique_sessions"), [USER, "week"], "left")
    weeks = weeks.join(first_seen("page", "session_variety"), [USER, "week"], "left")

    # One row per user and active week reaches these windows.
    in_time = Window.partitionBy(USER).orderBy(F.desc("week"))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = weeks.select(
        USER,
        "week",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in (*sums, "unique_sessions", "session_variety")],
        F.min("_first_ts").over(so_far).alias("_first_ts"),
        "_last_ts",
        F.lead("week").over(in_time).alias("_next_week"),
        F.lead("_first_ts").over(in_time).alias("_next_ts"),
    )
    # A week's totals hold for its own snapshot and those after it, until the user is active again or no longer counts as active.
    longest = math.ceil(away / MS_PER_WEEK)
    until = F.greatest(F.lit(0), F.coalesce(F.col("_next_week") + 1, F.lit(0)), F.col("week") - longest)
    rows = totals.where(until <= F.col("week")).withColumn("back", F.explode(F.sequence("week", until, F.lit(-1))))
    time = F.lit(last) - F.col("back").cast("bigint") * F.lit(MS_PER_WEEK)
    rows = rows.where(F.col("_last_ts") >= time - F.lit(away)).withColumn("peak_hour", busiest_hour())
    returns = F.coalesce(F.col("_next_ts") <= time + F.lit(away), F.lit(False))
    return rows.select(
        F.timestamp_millis(time).alias("snapshot"), USER, *feature_projection(), (~returns).cast("int").alias(LABEL)
    )


_CLEAN = """
    SELECT * FROM listen_events
    WHERE userId IS NOT NULL
      AND (page IS NULL OR page NOT IN ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade',
                                        'Cancel', 'Unsubscribe', 'Submit Cancel'))
"""

ACTIVITY_TREND_SQL = f"""
WITH clean AS ({_CLEAN}),
     e AS (SELECT userId, ((SELECT max(ts) FROM clean) - ts) // 604800000 AS ago,
                  coalesce(page IN ('Thumbs Up', 'Thumbs Down', 'Add Friend', 'Add to Playlist'), false) AS engaged FROM clean),
     weekly AS (SELECT userId, ago, count(*) AS n, count(*) FILTER (WHERE engaged) AS m FROM e GROUP BY ALL),
     series AS (SELECT userId, unnest(range(max(ago) + 1)) AS ago FROM weekly GROUP BY userId),
     filled AS (SELECT userId, ago, coalesce(n, 0) AS n, coalesce(m, 0) AS m FROM series LEFT JOIN weekly USING (userId, ago))
SELECT userId, CAST(count(*) AS INTEGER) AS n_weeks, CAST(sum(n) FILTER (WHERE ago = 0) AS BIGINT) AS last_week_events,
       avg(n) AS mean_weekly_events,
       CASE WHEN count(*) > 1 THEN regr_slope(n, -ago) END AS activity_trend,
       CASE WHEN count(*) > 1 THEN regr_slope(m, -ago) END AS engagement_trend
FROM filled GROUP BY userId
"""

COHORT_RETENTION_SQL = f"""
WITH clean AS ({_CLEAN}),
     w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(1000 * ts)) AS DATE) AS week FROM clean),
     c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
     s AS (SELECT cohort_week, count(*) AS n_users FROM c GROUP BY cohort_week),
     g AS (SELECT *, unnest(range(((SELECT max(week) FROM w) - cohort_week) // 7 + 1)) AS week_number FROM s),
     a AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(*) AS n_active FROM w JOIN c USING (userId) GROUP BY ALL)
SELECT cohort_week, CAST(week_number AS INTEGER) AS week_number, n_users, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_users AS retention
FROM g LEFT JOIN a USING (cohort_week, week_number)
"""

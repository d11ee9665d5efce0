"""Per-user behaviour features and inactivity labels.

All 19 features and the label come out of aggregations by ``userId``:

* additive counts (events, songs, page counts, paid and weekend events,
  first/last time) are partial-aggregated in every map task, so a user holding
  a large share of the log sends one row per task, not its events;
* the distinct counts (sessions, pages) are planned by Spark as a two-level
  aggregate keyed first by user and session or page, which spreads a hot user's
  sessions over all reducers before the per-user merge;
* the commonest hour comes from 24 plain counts.

Hours and weekdays are computed from epoch milliseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import (
    FEATURE_COLUMNS,
    LABEL,
    MS_PER_DAY,
    PAGE_COUNT_FEATURES,
    PAID_LEVEL,
    SONG_PAGE,
    USER,
    days_ms,
    ratio,
    utc_hour,
    utc_weekday,
)
from cadence.operators.cleaning import events_as_of

FEATURE_TYPES = {
    "total_events": "bigint",
    "unique_sessions": "bigint",
    "total_songs_played": "bigint",
    "avg_session_length": "double",
    "days_active": "bigint",
    "thumbs_up": "bigint",
    "thumbs_down": "bigint",
    "home_visits": "bigint",
    "settings_visits": "bigint",
    "help_visits": "bigint",
    "add_friend": "bigint",
    "add_playlist": "bigint",
    "engagement_ratio": "double",
    "avg_daily_events": "double",
    "paid_events_ratio": "double",
    "last_level_paid": "int",
    "weekend_activity_ratio": "double",
    "peak_hour": "int",
    "session_variety": "bigint",
}


def counted_events() -> dict[str, F.Column]:
    """Which events each plain count is about; such counts of separate periods simply add up."""
    page = F.col("page")
    return {
        "total_events": F.lit(True),
        "total_songs_played": page == SONG_PAGE,
        **{name: page == p for name, p in PAGE_COUNT_FEATURES.items()},
        "_paid_events": F.col("level") == PAID_LEVEL,
        "_weekend_events": utc_weekday(F.col("ts")) >= 5,
    }


HOURS = tuple(f"_hour_{h}" for h in range(24))


def hourly_events() -> dict[str, F.Column]:
    """Which events each hour's count is about; these counts add up like the plain ones."""
    return {name: utc_hour(F.col("ts")) == h for h, name in enumerate(HOURS)}


def busiest_hour() -> F.Column:
    """The hour with the highest count, the earliest of several; NULL if no event has a time."""
    counts = F.array(*HOURS)
    return F.when(F.array_max(counts) > 0, F.array_position(counts, F.array_max(counts)) - 1)


def _counts_and_times(with_level: bool = True) -> list[F.Column]:
    ts = F.col("ts")
    counted = counted_events()
    if not with_level:
        counted["_paid_events"] = F.lit(False)
    counts = [F.count_if(events_of).alias(name) for name, events_of in counted.items()]
    return [*counts, F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts")]


def event_aggregates() -> list[F.Column]:
    """All that the features need of a user's events except the number of sessions, without distinct counts, which streams lack."""
    return [
        *_counts_and_times(),
        F.mode(utc_hour(F.col("ts")), deterministic=True).alias("peak_hour"),
        F.size(F.collect_set("page")).cast("bigint").alias("session_variety"),
    ]


def feature_totals(events: DataFrame, *more: F.Column) -> DataFrame:
    """What the features are computed from, one row per user; ``more`` adds aggregates.

    Only counts and extremes are used: Spark keeps these in flat rows, while
    sets and histograms make it sort the events as soon as a task meets more
    than a few users. Distinct sessions and pages are counted on their own, so
    that no session carries all the other counts.
    """
    totals = events.groupBy(USER).agg(
        *_counts_and_times("level" in events.columns),
        *[F.count_if(events_of).alias(name) for name, events_of in hourly_events().items()],
        *more,
    )
    sessions = F.count_distinct(F.col("sessionId")) if "sessionId" in events.columns else F.lit(1).cast("bigint")
    distinct = events.groupBy(F.col(USER).alias("_user")).agg(
        F.count_distinct(F.col("page")).alias("session_variety"), sessions.alias("unique_sessions")
    )
    return totals.join(distinct, F.col(USER).eqNullSafe(F.col("_user"))).drop("_user").withColumn("peak_hour", busiest_hour())


def feature_projection() -> list[F.Column]:
    n = F.col("total_events")
    days_active = (F.floor((F.col("_last_ts") - F.col("_first_ts")) / F.lit(MS_PER_DAY)) + 1).cast(
        "bigint"
    )
    engaged = F.col("thumbs_up") + F.col("thumbs_down") + F.col("add_friend") + F.col("add_playlist")
    exprs = {
        "total_events": n,
        "unique_sessions": F.col("unique_sessions"),
        "total_songs_played": F.col("total_songs_played"),
        "avg_session_length": ratio(n, F.greatest(F.lit(1), F.col("unique_sessions"))),
        "days_active": days_active,
        "engagement_ratio": ratio(engaged, F.greatest(F.lit(1), n)),
        "avg_daily_events": ratio(n, F.greatest(F.lit(1), days_active)),
        "paid_events_ratio": ratio(F.col("_paid_events"), n),
        "last_level_paid": (F.col("_paid_events") > 0).cast("int"),
        "weekend_activity_ratio": ratio(F.col("_weekend_events"), n),
        "peak_hour": F.col("peak_hour"),
        "session_variety": F.col("session_variety"),
    }
    for name in PAGE_COUNT_FEATURES:
        exprs[name] = F.col(name)
    return [exprs[c].cast(FEATURE_TYPES[c]).alias(c) for c in FEATURE_COLUMNS]


def user_features(clean: DataFrame, cutoff_ms: int | None = None) -> DataFrame:
    """The 19 behaviour features per user from cleaned events.

    With ``cutoff_ms`` only events at or before it count; without it every
    cleaned event counts. Note the names: ``days_active`` is the whole-day span
    from first to last event plus one, ``avg_session_length`` counts events
    per session, and ``last_level_paid`` means "ever paid".
    """
    if cutoff_ms is not None:
        clean = events_as_of(clean, cutoff_ms)
    return feature_totals(clean).select(F.col(USER), *feature_projection())


def churn_labels(clean: DataFrame, cutoff_ms: int, threshold_days: float = 30) -> DataFrame:
    """Inactivity label per user seen at or before the cutoff.

    ``churn`` is 1 when the user's last event at or before the cutoff is
    strictly earlier than ``cutoff - threshold``. The label describes the
    past: who was already inactive at the cutoff.
    """
    boundary = cutoff_ms - days_ms(threshold_days)
    last = (
        events_as_of(clean, cutoff_ms)
        .groupBy(USER)
        .agg(F.max("ts").alias("_last_ts"))
    )
    return last.select(
        F.col(USER),
        F.timestamp_millis("_last_ts").alias("last_activity"),
        F.timestamp_millis(F.lit(cutoff_ms)).alias("cutoff"),
        (F.col("_last_ts") < F.lit(boundary)).cast("int").alias(LABEL),
    )


def training_table(
    clean: DataFrame, cutoff_ms: int | None, threshold_days: float = 30, labelled_only: bool = False
) -> DataFrame:
    """Features over all cleaned events plus the label, in one aggregation.

    Users with no event at or before the cutoff have no label of their own: they
    get ``churn`` 0, or no row with ``labelled_only``.
    """
    label_ts = (
        F.max(F.when(F.col("ts") <= F.lit(cutoff_ms), F.col("ts")))
        if cutoff_ms is not None
        else F.lit(None).cast("bigint")
    )
    agg = feature_totals(clean, label_ts.alias("_label_ts"))
    if labelled_only:
        agg = agg.where(F.col("_label_ts").isNotNull())
    if cutoff_ms is None:
        churn = F.lit(0)
    else:
        boundary = cutoff_ms - days_ms(threshold_days)
        churn = F.coalesce((F.col("_label_ts") < F.lit(boundary)).cast("int"), F.lit(0))
    return agg.select(F.col(USER), *feature_projection(), churn.cast("int").alias(LABEL))


def point_in_time_table(clean: DataFrame, cutoff_ms: int | None, threshold_days: float = 30) -> DataFrame:
    """Leak-free table: features and label only from events at or before the cutoff.

    Only users with such an event get a row. Later events matter only through
    the cutoff itself.
    """
    if cutoff_ms is None:
        return training_table(clean.limit(0), None, threshold_days)
    boundary = cutoff_ms - days_ms(threshold_days)
    past = events_as_of(clean, cutoff_ms)
    return feature_totals(past).select(
        F.col(USER),
        *feature_projection(),
        (F.col("_last_ts") < F.lit(boundary)).cast("int").alias(LABEL),
    )


def align_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Users present in both feature and label rows, with the 19 features and churn."""
    return features.join(labels.select(USER, LABEL), on=USER, how="inner").select(
        USER, *FEATURE_COLUMNS, LABEL
    )


def churn_summary(table: DataFrame) -> DataFrame:
    """Class balance of a labelled table as one row."""
    agg = table.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col(LABEL) == 1).alias("n_churned"),
        F.count_if(F.col(LABEL) == 0).alias("n_active"),
    )
    n = F.col("n_users")
    rate = F.try_divide(F.col("n_churned").cast("double"), n.cast("double"))
    return agg.select(
        "n_users",
        "n_churned",
        "n_active",
        rate.alias("churn_rate"),
        F.try_divide(F.col("n_active").cast("double"), n.cast("double")).alias("active_share"),
        (F.col("n_active") / F.greatest(F.col("n_churned"), F.lit(1))).cast("double").alias(
            "balance_ratio"
        ),
        (
            (F.col("n_churned") > 0)
            & (F.col("n_active") > 0)
            & F.coalesce(rate.between(0.05, 0.50), F.lit(False))
        ).alias("usable"),
    )


# DuckDB statement of the per-user features over a view ``clean`` of cleaned events.
_FEATURES_SQL = """
    SELECT userId,
           count(*) AS total_events,
           count(DISTINCT sessionId) AS unique_sessions,
           count(*) FILTER (WHERE page = 'NextSong') AS total_songs_played,
           count(*) / greatest(1, count(DISTINCT sessionId)) AS avg_session_length,
           (max(ts) - min(ts)) // 86400000 + 1 AS days_active,
           count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
           count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (WHERE page = 'Home') AS home_visits,
           count(*) FILTER (WHERE page = 'Settings') AS settings_visits,
           count(*) FILTER (WHERE page = 'Help') AS help_visits,
           count(*) FILTER (WHERE page = 'Add Friend') AS add_friend,
           count(*) FILTER (WHERE page = 'Add to Playlist') AS add_playlist,
           (count(*) FILTER (WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add Friend', 'Add to Playlist')))
               / greatest(1, count(*)) AS engagement_ratio,
           count(*) / greatest(1, (max(ts) - min(ts)) // 86400000 + 1) AS avg_daily_events,
           (count(*) FILTER (WHERE level = 'paid')) / count(*) AS paid_events_ratio,
           CAST((count(*) FILTER (WHERE level = 'paid')) > 0 AS INTEGER) AS last_level_paid,
           (count(*) FILTER (WHERE isodow(make_timestamp(1000 * ts)) >= 6)) / count(*) AS weekend_activity_ratio,
           CAST(arg_min(h, -hc * 100 + h) AS INTEGER) AS peak_hour,
           count(DISTINCT page) AS session_variety
    FROM (SELECT *, hour(make_timestamp(1000 * ts)) AS h,
                 count(*) OVER (PARTITION BY userId, hour(make_timestamp(1000 * ts))) AS hc
          FROM clean)
    GROUP BY userId
"""

_CLEAN_SQL = """
    SELECT * FROM listen_events
    WHERE userId IS NOT NULL
      AND (page IS NULL OR page NOT IN ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade',
                                        'Cancel', 'Unsubscribe', 'Submit Cancel'))
"""

USER_FEATURES_SQL = f"WITH clean AS ({_CLEAN_SQL}) {_FEATURES_SQL}"

CHURN_LABELS_SQL = f"""
WITH clean AS ({_CLEAN_SQL}),
     c AS (SELECT max(ts) - 604800000 AS cutoff FROM clean)
SELECT userId, make_timestamp(1000 * max(ts)) AS last_activity, make_timestamp(1000 * any_value(cutoff)) AS cutoff,
       CAST(max(ts) < any_value(cutoff) - 2592000000 AS INTEGER) AS churn
FROM clean, c WHERE ts <= cutoff
GROUP BY userId
"""

BUILD_TRAINING_TABLE_SQL = f"""
WITH clean AS ({_CLEAN_SQL}),
     c AS (SELECT max(ts) - 604800000 AS cutoff FROM clean),
     f AS ({_FEATURES_SQL}),
     l AS (SELECT userId, max(ts) AS last_ts FROM clean, c WHERE ts <= cutoff GROUP BY userId)
SELECT f.*, CAST(coalesce(l.last_ts < (SELECT cutoff FROM c) - 2592000000, false) AS INTEGER) AS churn
FROM f LEFT JOIN l USING (userId)
"""

BUILD_POINT_IN_TIME_TABLE_SQL = f"""
WITH all_clean AS ({_CLEAN_SQL}),
     c AS (SELECT max(ts) - 604800000 AS cutoff FROM all_clean),
     clean AS (SELECT * FROM all_clean WHERE ts <= (SELECT cutoff FROM c)),
     f AS ({_FEATURES_SQL}),
     l AS (SELECT userId, max(ts) AS last_ts FROM clean GROUP BY userId)
SELECT f.*, CAST(l.last_ts < (SELECT cutoff FROM c) - 2592000000 AS INTEGER) AS churn
FROM f JOIN l USING (userId)
"""

ALIGN_LABELS_SQL = f"""
WITH clean AS ({_CLEAN_SQL}),
     c AS (SELECT max(ts) - 604800000 AS cutoff FROM clean),
     f AS ({_FEATURES_SQL}),
     l AS (SELECT userId, max(ts) AS last_ts FROM clean, c WHERE ts <= cutoff GROUP BY userId)
SELECT f.*, CAST(l.last_ts < (SELECT cutoff FROM c) - 2592000000 AS INTEGER) AS churn
FROM f JOIN l USING (userId)
"""

CHURN_SUMMARY_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL})
SELECT count(*) AS n_users,
       count(*) FILTER (WHERE churn = 1) AS n_churned,
       count(*) FILTER (WHERE churn = 0) AS n_active,
       (count(*) FILTER (WHERE churn = 1)) / nullif(count(*), 0) AS churn_rate,
       (count(*) FILTER (WHERE churn = 0)) / nullif(count(*), 0) AS active_share,
       (count(*) FILTER (WHERE churn = 0)) / greatest(count(*) FILTER (WHERE churn = 1), 1) AS balance_ratio,
       coalesce(count(*) FILTER (WHERE churn = 1) > 0 AND count(*) FILTER (WHERE churn = 0) > 0
                AND (count(*) FILTER (WHERE churn = 1)) / nullif(count(*), 0) BETWEEN 0.05 AND 0.50, false) AS usable
FROM t
"""


def user_registrations(clean: DataFrame) -> DataFrame:
    """Sign-up time per user (latest non-NULL value seen; NULL if never given)."""
    return clean.groupBy(USER).agg(F.max("registration").alias("registration"))


def cohort_churn(table: DataFrame, registrations: DataFrame) -> DataFrame:
    """Churn and activity per sign-up month (UTC), users without a sign-up time in a NULL cohort.

    Both inputs have one row per user, so the join is between two tables of
    users; the result has one row per month.
    """
    month = F.date_format(F.timestamp_millis(F.col("registration")), "yyyy-MM")
    j = table.join(registrations, USER, "left").withColumn("cohort", month)
    return j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col(LABEL) == 1).alias("n_churned"),
        F.avg(F.col(LABEL).cast("double")).alias("churn_rate"),
        F.avg(F.col("total_events").cast("double")).alias("avg_total_events"),
        F.avg(F.col("days_active").cast("double")).alias("avg_days_active"),
    )


CHURN_BY_COHORT_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL}),
     r AS (WITH clean AS ({_CLEAN_SQL}) SELECT userId, max(registration) AS registration FROM clean GROUP BY userId)
SELECT strftime(make_timestamp(1000 * r.registration), '%Y-%m') AS cohort,
       count(*) AS n_users, count(*) FILTER (WHERE churn = 1) AS n_churned, avg(churn::DOUBLE) AS churn_rate,
       avg(total_events::DOUBLE) AS avg_total_events, avg(days_active::DOUBLE) AS avg_days_active
FROM t LEFT JOIN r USING (userId)
GROUP BY cohort
"""

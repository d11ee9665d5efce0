"""Names, page lists and column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pages that give a cancellation or downgrade away; events on them would leak
# the label, so cleaning drops them. Matching is exact and case-sensitive.
LEAKY_PAGES = (
    "Cancellation Confirmation",
    "Downgrade",
    "Submit Downgrade",
    "Cancel",
    "Unsubscribe",
    "Submit Cancel",
)

# The 19 behaviour features, in the order models expect them.
FEATURE_COLUMNS = (
    "total_events",
    "unique_sessions",
    "total_songs_played",
    "avg_session_length",
    "days_active",
    "thumbs_up",
    "thumbs_down",
    "home_visits",
    "settings_visits",
    "help_visits",
    "add_friend",
    "add_playlist",
    "engagement_ratio",
    "avg_daily_events",
    "paid_events_ratio",
    "last_level_paid",
    "weekend_activity_ratio",
    "peak_hour",
    "session_variety",
)

# Feature name -> the page whose events it counts.
PAGE_COUNT_FEATURES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "home_visits": "Home",
    "settings_visits": "Settings",
    "help_visits": "Help",
    "add_friend": "Add Friend",
    "add_playlist": "Add to Playlist",
}

SONG_PAGE = "NextSong"
PAID_LEVEL = "paid"
LABEL = "churn"
USER = "userId"

# Columns of the raw listen log, in table order.
EVENT_COLUMNS = (
    "ts",
    "userId",
    "sessionId",
    "page",
    "auth",
    "method",
    "status",
    "level",
    "itemInSession",
    "gender",
    "registration",
    "location",
    "userAgent",
    "artist",
    "song",
    "length",
)

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def utc_hour(ts_ms: Column) -> Column:
    """Hour of day 0-23 in UTC from epoch milliseconds."""
    return F.pmod(F.floor(ts_ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts_ms: Column) -> Column:
    """Weekday in UTC from epoch milliseconds, Monday = 0 ... Sunday = 6.

    1970-01-01 was a Thursday (weekday 3).
    """
    return F.pmod(F.floor(ts_ms / F.lit(MS_PER_DAY)) + F.lit(3), F.lit(7)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def null_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def days_ms(days: float) -> int:
    return int(round(days * MS_PER_DAY))

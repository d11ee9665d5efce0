"""Jobs over the listen log: cleaning, features, labels and training tables.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. Jobs whose output is a table of record write it
below the shared folder (``spark.checkpoint.dir``), replacing earlier runs,
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import cleaning, features
from cadence.session import publish, run_key, use_utc
from cadence.sources.tables import listen_events

HORIZON_DAYS = 7
THRESHOLD_DAYS = 30


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean_events(listen_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listen events with ``event_time``."""
    return cleaned(spark, data_dir)


def events_as_of(spark: SparkSession, data_dir: str, cutoff_ms: int | None = None) -> DataFrame:
    """Cleaned events up to the cutoff (default: latest event minus 7 days)."""
    clean = cleaned(spark, data_dir)
    if cutoff_ms is None:
        cutoff_ms = cleaning.default_cutoff_ms(clean, HORIZON_DAYS)
    if cutoff_ms is None:
        return clean.limit(0)
    return cleaning.events_as_of(clean, cutoff_ms)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cleaning.cleaning_report(listen_events(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str, cutoff_ms: int | None = None) -> DataFrame:
    """The 19 features per user over all cleaned events, or up to a cutoff."""
    return features.user_features(cleaned(spark, data_dir), cutoff_ms)


def churn_labels(
    spark: SparkSession,
    data_dir: str,
    horizon_days: float = HORIZON_DAYS,
    threshold_days: float = THRESHOLD_DAYS,
) -> DataFrame:
    clean = cleaned(spark, data_dir)
    cutoff = cleaning.default_cutoff_ms(clean, horizon_days)
    if cutoff is None:
        return features.churn_labels(clean.limit(0), 0, threshold_days)
    return features.churn_labels(clean, cutoff, threshold_days)


def training_frame(
    spark: SparkSession,
    data_dir: str,
    horizon_days: float = HORIZON_DAYS,
    threshold_days: float = THRESHOLD_DAYS,
) -> DataFrame:
    """The labelled feature table over all cleaned events, not written."""
    clean = cleaned(spark, data_dir)
    cutoff = cleaning.default_cutoff_ms(clean, horizon_days)
    return features.training_table(clean, cutoff, threshold_days)


def point_in_time_frame(
    spark: SparkSession,
    data_dir: str,
    horizon_days: float = HORIZON_DAYS,
    threshold_days: float = THRESHOLD_DAYS,
) -> DataFrame:
    """The leak-free labelled table, not written."""
    clean = cleaned(spark, data_dir)
    cutoff = cleaning.default_cutoff_ms(clean, horizon_days)
    return features.point_in_time_table(clean, cutoff, threshold_days)


def _write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish(spark, df, name)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature table (all events) as its current version."""
    return _write_table(spark, training_frame(spark, data_dir), f"training_table/{run_key(data_dir)}")


def build_point_in_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point-in-time labelled table as its current version."""
    return _write_table(spark, point_in_time_frame(spark, data_dir), f"point_in_time_table/{run_key(data_dir)}")


def align_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that have both features and a label; both come from one aggregation."""
    clean = cleaned(spark, data_dir)
    return features.training_table(clean, cleaning.default_cutoff_ms(clean, HORIZON_DAYS), THRESHOLD_DAYS, labelled_only=True)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_summary(training_frame(spark, data_dir))


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and activity per sign-up month of the labelled users."""
    clean = cleaned(spark, data_dir)
    cutoff = cleaning.default_cutoff_ms(clean, HORIZON_DAYS)
    table = features.training_table(clean, cutoff, THRESHOLD_DAYS)
    return features.cohort_churn(table, features.user_registrations(clean))

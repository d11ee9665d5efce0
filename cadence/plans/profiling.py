"""Profiling jobs over the raw listen log and the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import profiling
from cadence.plans.events import training_frame
from cadence.session import use_utc
from cadence.sources.tables import listen_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return listen_events(spark, data_dir)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_overview(_events(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    # Bucketed exact ranks: about two million distinct values per window task.
    return profiling.describe_numeric(events)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric_approx(_events(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(_events(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.level_distribution(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.user_level_history(_events(spark, data_dir))


def level_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.level_changers(profiling.user_level_history(_events(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(training_frame(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.collinear_pairs(correlation_matrix(spark, data_dir))


def top_churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_churn_correlations(correlation_matrix(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return profiling.top_pages(_events(spark, data_dir), k)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(training_frame(spark, data_dir))


def profile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling report in long format (section, item, metric, value)."""
    return profiling.profile_report(_events(spark, data_dir), training_frame(spark, data_dir))

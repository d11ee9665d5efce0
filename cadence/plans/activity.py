"""Jobs on activity over time: trends, retention by cohort, and churn snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.operators import activity
from cadence.operators.cleaning import latest_ts
from cadence.plans.backtest import walk_forward
from cadence.plans.events import cleaned
from cadence.plans.ingestion import whole_clean_history
from cadence.session import publish, run_key, use_utc


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user's weekly activity and engagement rise or fall."""
    clean = cleaned(spark, data_dir)
    return activity.activity_trend(clean, latest_ts(clean) or 0)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new users still active in the weeks after."""
    return activity.cohort_retention(cleaned(spark, data_dir))


def build_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forward-looking training table over the event log and the fresh events as its current version."""
    use_utc(spark)
    clean = whole_clean_history(spark, data_dir)
    first, last = clean.agg(F.min("ts"), F.max("ts")).first()
    snapshots = activity.churn_snapshots(clean, first or 0, last or 0)
    return publish(spark, snapshots, f"churn_snapshots/{run_key(data_dir)}")


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a churn model fitted on past snapshots predicts each later one, and keeps doing so."""
    return walk_forward(build_churn_snapshots(spark, data_dir))

"""Scoring feature rows with a stored package.

Scoring is a shuffle-free projection: align the columns to the package's
feature list, apply the ``PipelineModel``, and derive the probability, the
class and the risk level with built-in expressions. The same function serves
batch tables and micro-batches of a stream.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.evaluation import risk_level


def align_columns(df: DataFrame, feature_columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Keep ``keep`` plus the package's features as doubles, in package order;
    a feature the rows lack is 0.0."""
    present = set(df.columns)
    feats = [
        (F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c) for c in feature_columns
    ]
    return df.select(*keep, *feats)


def score_rows(
    model: PipelineModel,
    rows: DataFrame,
    model_name: str,
    feature_columns: Sequence[str],
    keep: Sequence[str],
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Predicted class, class-1 probability, risk level, model name, time and feature count.

    The probability falls back to the predicted class when the model gives
    none, and is 0.5 when the model only knows one class; the risk level is
    always derived from the reported probability.
    """
    aligned = align_columns(rows, feature_columns, keep)
    out = model.transform(aligned)
    if "probability" in out.columns:
        arr = vector_to_array(F.col("probability"))
        prob = F.coalesce(F.try_element_at(arr, F.lit(2)), F.lit(0.5))
    else:
        prob = F.col("prediction").cast("double")
    scored = out.select(
        *keep,
        F.col("prediction").cast("int").alias("churn_prediction"),
        prob.cast("double").alias("churn_probability"),
    )
    ts = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return scored.select(
        *keep,
        "churn_prediction",
        "churn_probability",
        risk_level(F.col("churn_probability")).alias("risk_level"),
        F.lit(model_name).alias("model_name"),
        ts.alias("prediction_timestamp"),
        F.lit(len(feature_columns)).cast("int").alias("feature_count"),
    )

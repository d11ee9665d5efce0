"""Walk-forward tests: fit on what was known at a time, predict what came after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import LABEL
from cadence.operators import evaluation as ev, models as mdl
from cadence.operators.preparation import attach_weights, class_weights
from cadence.plans.training import _parallel
from cadence.session import new_table

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def walk_forward(snapshots: DataFrame, family: str = "random_forest", outcome_days: int = 30) -> DataFrame:
    """Test a model on every snapshot that has training rows; one row per snapshot.

    ``snapshots`` must be a stored table. A snapshot's training rows are all
    rows of snapshots at least ``outcome_days`` earlier: only their outcomes
    were known by then. Rows are weighted by their class. With one class among
    the training rows nothing is fitted and all metrics are NULL.
    """
    spark = snapshots.sparkSession
    # One row per snapshot reaches the driver.
    counts = snapshots.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("churned"))
    times = sorted((r["snapshot"], r["n"], r["churned"]) for r in counts.collect())
    rows = []
    for at, n_test, test_churned in times:
        known = [t for t in times if t[0] <= at - dt.timedelta(days=outcome_days)]
        if known:
            rows.append((at, sum(t[1] for t in known), sum(t[2] for t in known), n_test, test_churned))

    def predicted(row: tuple) -> DataFrame:
        at, n_train, churned, *_ = row
        past = snapshots.where(F.col("snapshot") <= F.lit(at - dt.timedelta(days=outcome_days))).withColumn("split", F.lit("train"))
        model, _ = mdl.fit(mdl.Config(family, "class_weighted"), attach_weights(past, class_weights(past)))
        return mdl.score(model, snapshots.where(F.col("snapshot") == F.lit(at)), ["snapshot", LABEL])

    scored = _parallel(predicted, [r for r in rows if 0 < r[2] < r[1]]) if rows else []
    table = spark.createDataFrame(rows, "snapshot timestamp, n_train bigint, train_churned bigint, n_test bigint, test_churned bigint")
    if not scored:
        return table.select("*", *[F.lit(None).cast("double").alias(m) for m in METRICS])
    union = scored[0]
    for s in scored[1:]:
        union = union.unionByName(s)
    union = new_table(spark, union.select("snapshot", F.col(LABEL).alias("label"), "prediction", F.col("probability").alias("score")), "backtest_scores")
    metrics = ev.binary_metrics(union, "snapshot").join(ev.roc_auc(union, "snapshot").withColumnRenamed("auc", "roc_auc"), "snapshot", "left")
    return table.join(metrics.select("snapshot", *METRICS), "snapshot", "left")

"""Walk-forward tests of the churn model on made-up histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import activity
from cadence.plans.backtest import walk_forward
from cadence.session import new_table

D = 86_400_000
START = 1_772_323_200_000  # 2026-03-01
SCHEMA = "ts bigint, userId string, sessionId bigint, page string, level string"


def history(changed_after=None):
    """Made-up events of 150 users over 120 days; a third leave at a random time, and play less before they do."""
    rnd, rows = random.Random(1), []
    for k in range(150):
        end = rnd.randint(10, 80) if k % 3 == 0 else 120
        for _ in range(end // 2 if k % 3 == 0 else 2 * end):
            day = rnd.random() * end
            page = "NextSong" if changed_after is None or day <= changed_after else "Thumbs Down"
            if changed_after is None or day <= changed_after or k % 2:
                rows.append((int(START + day * D), f"u{k}", int(day), page, "free"))
    return rows + [(START, "first", 1, "Home", "free"), (START + 120 * D, "last", 1, "Home", "free")]


def backtest(spark, rows):
    clean = spark.createDataFrame(rows, SCHEMA)
    snapshots = new_table(spark, activity.churn_snapshots(clean, START, START + 120 * D), "test_backtest")
    return snapshots, {r.snapshot: r for r in walk_forward(snapshots, "decision_tree").collect()}


def test_each_snapshot_is_predicted_from_outcomes_known_by_then(spark):
    snapshots, found = backtest(spark, history())
    counts = {r.snapshot: r for r in snapshots.groupBy("snapshot").agg(F.count("*").alias("n"), F.sum("churn").alias("c")).collect()}
    for at, row in counts.items():
        known = [r for t, r in counts.items() if t <= at - dt.timedelta(days=30)]
        assert (at in found) == bool(known)
        if known:
            assert tuple(found[at])[1:5] == (sum(r.n for r in known), sum(r.c for r in known), row.n, row.c)
            assert found[at].accuracy is not None
    last = found[max(found)]
    assert last.roc_auc is None or last.roc_auc > 0.5
    assert sum(r.accuracy for r in found.values()) / len(found) > 0.7


def test_later_events_leave_earlier_rows_alone(spark):
    _, before = backtest(spark, history())
    _, after = backtest(spark, history(changed_after=80))
    settled = dt.datetime(2026, 3, 1) + dt.timedelta(days=80 - 30)
    early = [t for t in before if t <= settled]
    assert early and all(before[t] == after[t] for t in early)
    assert any(before[t] != after[t] for t in before)


def test_one_class_gives_counts_without_metrics(spark):
    times = [dt.datetime(2026, 3, 1) + dt.timedelta(days=7 * k) for k in range(6)]
    rows = [(t, f"u{k}", *[1.0] * len(FEATURE_COLUMNS), 0) for t in times for k in range(3)]
    table = spark.createDataFrame(rows, "snapshot timestamp, userId string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", churn int")
    assert [tuple(r) for r in walk_forward(table).collect()] == [(times[5], 3, 0, 3, 0) + (None,) * 5]
    assert walk_forward(table.limit(0)).count() == 0

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import activity, features
from cadence.operators.activity import ACTIVITY_TREND_SQL, COHORT_RETENTION_SQL
from cadence.plans import activity as jobs
from tests.oracle import assert_same

D = 86_400_000
MON = 1_767_571_200_000  # 2026-01-05 00:00 UTC, a Monday
SCHEMA = "ts bigint, userId string, sessionId bigint, page string, level string"


@pytest.mark.parametrize("job,sql", [(jobs.activity_trend, ACTIVITY_TREND_SQL), (jobs.cohort_retention, COHORT_RETENTION_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_falling_activity_has_a_negative_slope(spark):
    end = MON + 21 * D
    rows = [(end - 15 * D, "a", 1, "Home", None)] * 8 + [(end - 7 * D, "a", 1, None, None)] * 4 + [(end, "b", 1, "Thumbs Up", None)]
    out = {r.userId: r for r in activity.activity_trend(spark.createDataFrame(rows, SCHEMA), end).collect()}
    assert tuple(out["a"])[1:] == (3, 0, 4.0, -4.0, 0.0)
    assert tuple(out["b"])[1:] == (1, 1, 1.0, None, None)


def test_snapshots_equal_features_at_each_cutoff(spark):
    days = {"a": [0, 10, 20, 44, 80], "b": [5, 14, 44.5], "": [0, 50, 50, 79], "late": [75]}
    rows = [(int(MON + d * D), u, int(d) % 3, "NextSong", "paid") for u, ds in days.items() for d in ds]
    clean = spark.createDataFrame(rows, SCHEMA)
    first, last = MON, MON + 80 * D
    found = {(r.snapshot, r.userId): tuple(r)[2:] for r in activity.churn_snapshots(clean, first, last).collect()}
    expected = {}
    at = last - 30 * D
    while at >= first:
        when = dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc).replace(tzinfo=None)
        for r in features.user_features(clean, at).select("userId", *FEATURE_COLUMNS).collect():
            times = [t for t, u, *_ in rows if u == r.userId]
            if any(at - 30 * D <= t <= at for t in times):
                expected[when, r.userId] = (*tuple(r)[1:], int(not any(at < t <= at + 30 * D for t in times)))
        at -= 7 * D
    assert found == expected and {v[-1] for v in found.values()} == {0, 1}


def test_no_events_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert activity.activity_trend(empty, 0).count() == 0
    assert activity.cohort_retention(empty).count() == 0
    assert activity.churn_snapshots(empty, 0, 0).count() == 0


def test_snapshot_table_has_one_row_per_user_and_snapshot(spark, odd):
    table = jobs.build_churn_snapshots(spark, odd)
    assert table.count() == table.select("snapshot", "userId").distinct().count() > 0
    assert table.where(F.col("churn").isNull()).count() == 0


def test_snapshots_are_counted_without_sorting_events(spark, monkeypatch):
    monkeypatch.setattr(activity, "new_table", lambda spark, df, name: df)
    table = activity.churn_snapshots(spark.createDataFrame([(MON, "a", 1, "Home", "free")], SCHEMA), MON, MON + 60 * D)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan

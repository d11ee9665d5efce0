import pytest
from pyspark.sql import Row

from cadence.operators import cleaning, features
from cadence.operators.cleaning import CLEAN_EVENTS_SQL, CLEANING_REPORT_SQL, EVENTS_AS_OF_SQL
from cadence.operators.features import (
    ALIGN_LABELS_SQL,
    BUILD_POINT_IN_TIME_TABLE_SQL,
    BUILD_TRAINING_TABLE_SQL,
    CHURN_BY_COHORT_SQL,
    CHURN_LABELS_SQL,
    CHURN_SUMMARY_SQL,
    USER_FEATURES_SQL,
)
from cadence.plans import events as jobs
from tests.oracle import assert_same

EVENT_SCHEMA = (
    "ts bigint, userId string, sessionId bigint, page string, level string"
)
H = 3_600_000
D = 24 * H
MON = 1_767_571_200_000  # 2026-01-05 00:00 UTC, a Monday


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.clean_events, CLEAN_EVENTS_SQL),
        (jobs.events_as_of, EVENTS_AS_OF_SQL),
        (jobs.cleaning_report, CLEANING_REPORT_SQL),
        (jobs.user_features, USER_FEATURES_SQL),
        (jobs.churn_labels, CHURN_LABELS_SQL),
        (jobs.build_training_table, BUILD_TRAINING_TABLE_SQL),
        (jobs.build_point_in_time_table, BUILD_POINT_IN_TIME_TABLE_SQL),
        (jobs.align_labels, ALIGN_LABELS_SQL),
        (jobs.churn_summary, CHURN_SUMMARY_SQL),
        (jobs.churn_by_cohort, CHURN_BY_COHORT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_cleaning_keeps_empty_user_and_case_variants(spark):
    rows = [
        (1, None, 1, "Home", "free"),
        (2, "", 1, "Home", "free"),
        (3, "u", 1, None, "free"),
        (4, "u", 1, "Cancel", "free"),
        (5, "u", 1, "cancel", "free"),
        (6, "u", 1, "Cancel ", "free"),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    kept = sorted(r.ts for r in cleaning.clean_events(df).collect())
    assert kept == [2, 3, 5, 6]
    report = cleaning.cleaning_report(df).first()
    assert (report.rows_in, report.dropped_missing_user, report.dropped_leaky_page, report.rows_out) == (6, 1, 1, 4)
    assert report.users == 2


def test_feature_edge_cases(spark):
    rows = [
        # 23:00 Monday and 01:00 Tuesday: one whole-day span, days_active 1
        (MON + 23 * H, "a", None, "Home", "paid"),
        (MON + D + H, "a", None, "Home", "free"),
        # exactly 24 hours apart: days_active 2
        (MON, "b", 7, "NextSong", "free"),
        (MON + D, "b", 7, "Thumbs Up", "free"),
        # hours 9, 9, 3, 3, 20, 20 -> peak hour 3
        (MON + 9 * H, "c", 1, "Home", None),
        (MON + 9 * H, "c", 1, "Home", None),
        (MON + 3 * H, "c", 2, "Home", None),
        (MON + 3 * H, "c", 2, "Home", None),
        (MON + 20 * H, "c", 3, None, None),
        (MON + 20 * H, "c", 3, None, None),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    out = {r.userId: r for r in features.user_features(cleaning.clean_events(df)).collect()}
    assert out["a"].days_active == 1
    assert out["a"].unique_sessions == 0 and out["a"].avg_session_length == 2.0
    assert out["a"].last_level_paid == 1 and out["a"].paid_events_ratio == 0.5
    assert out["b"].days_active == 2 and out["b"].total_songs_played == 1 and out["b"].thumbs_up == 1
    assert out["b"].engagement_ratio == 0.5
    assert out["c"].peak_hour == 3
    assert out["c"].session_variety == 1  # NULL page is not a page
    assert out["c"].unique_sessions == 3 and out["c"].avg_session_length == 2.0


def test_absent_session_column_counts_one_session(spark):
    df = spark.createDataFrame([(MON, "a", "Home"), (MON + 1, "a", "Home"), (MON + 2, "a", "Home")], "ts bigint, userId string, page string")
    r = features.user_features(df).first()
    assert r.unique_sessions == 1 and r.avg_session_length == 3.0
    assert r.paid_events_ratio == 0.0 and r.last_level_paid == 0


def test_weekend_is_utc_saturday_and_sunday(spark):
    sat = MON + 5 * D
    rows = [(sat, "a", 1, "Home", "free"), (sat + D, "a", 1, "Home", "free"), (sat + 2 * D, "a", 1, "Home", "free"), (sat - 1, "a", 1, "Home", "free")]
    r = features.user_features(spark.createDataFrame(rows, EVENT_SCHEMA)).first()
    assert r.weekend_activity_ratio == 0.5


def test_label_boundary_and_point_in_time(spark):
    cutoff = MON + 40 * D
    boundary = cutoff - 30 * D
    rows = [
        (boundary, "at_boundary", 1, "Home", "free"),
        (boundary - 1, "just_before", 1, "Home", "free"),
        (cutoff + D, "late_user", 1, "Home", "free"),
        (cutoff + 7 * D, "x", 1, "Home", "free"),  # sets latest ts -> cutoff
        (cutoff, "x", 1, "Home", "free"),
    ]
    clean = cleaning.clean_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert cleaning.default_cutoff_ms(clean) == cutoff
    labels = {r.userId: r.churn for r in features.churn_labels(clean, cutoff).collect()}
    assert labels == {"at_boundary": 0, "just_before": 1, "x": 0}
    table = {r.userId: r.churn for r in features.training_table(clean, cutoff).collect()}
    assert table["late_user"] == 0 and len(table) == 4
    pit = features.point_in_time_table(clean, cutoff)
    assert sorted(r.userId for r in pit.collect()) == ["at_boundary", "just_before", "x"]
    x = [r for r in pit.collect() if r.userId == "x"][0]
    assert x.total_events == 1  # the event after the cutoff is not counted


def test_point_in_time_ignores_later_events(spark):
    cutoff = MON + 40 * D
    base = [
        (MON, "a", 1, "Home", "free"),
        (cutoff, "b", 2, "NextSong", "paid"),
        (cutoff + 7 * D, "c", 3, "Home", "free"),
    ]
    extra = base + [(cutoff + D, "a", 4, "Home", "free")]
    one = features.point_in_time_table(cleaning.clean_events(spark.createDataFrame(base, EVENT_SCHEMA)), cutoff)
    two = features.point_in_time_table(cleaning.clean_events(spark.createDataFrame(extra, EVENT_SCHEMA)), cutoff)
    assert sorted(one.collect()) == sorted(two.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    one = sorted(jobs.training_frame(spark, sf001).collect())
    events = jobs.cleaned(spark, sf001).repartition(3, "page")
    two = sorted(features.training_table(events, cleaning.default_cutoff_ms(events)).collect())
    assert one == two


def test_churn_summary_empty_and_usable(spark):
    t = spark.createDataFrame([Row(userId="a", churn=0)] * 9 + [Row(userId="b", churn=1)])
    r = features.churn_summary(t).first()
    assert (r.n_users, r.n_churned, r.n_active, r.churn_rate, r.balance_ratio, r.usable) == (10, 1, 9, 0.1, 9.0, True)
    e = features.churn_summary(t.limit(0)).first()
    assert e.n_users == 0 and e.churn_rate is None and e.usable is False


def test_features_are_counted_without_sorting_events(spark):
    table = features.user_features(spark.createDataFrame([(MON, "a", 1, "Home", "free")], EVENT_SCHEMA))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan

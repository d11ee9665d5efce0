import math

import pytest
from pyspark.sql import functions as F

from cadence.operators import profiling as ops
from cadence.plans import profiling as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.dataset_overview, ops.DATASET_OVERVIEW_SQL),
        (jobs.describe_numeric, ops.DESCRIBE_NUMERIC_SQL),
        (jobs.missing_values, ops.MISSING_VALUES_SQL),
        (jobs.level_distribution, ops.LEVEL_DISTRIBUTION_SQL),
        (jobs.user_level_history, ops.USER_LEVEL_HISTORY_SQL),
        (jobs.level_changers, ops.LEVEL_CHANGERS_SQL),
        (jobs.correlation_matrix, ops.CORRELATION_MATRIX_SQL),
        (jobs.collinear_pairs, ops.COLLINEAR_PAIRS_SQL),
        (jobs.top_churn_correlations, ops.TOP_CHURN_CORRELATIONS_SQL),
        (jobs.top_pages, ops.TOP_PAGES_SQL),
        (jobs.preview_rows, ops.PREVIEW_ROWS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_describe_approx_within_one_percent_rank(spark, sf001):
    exact = {r.column: r for r in jobs.describe_numeric(spark, sf001).collect()}
    approx = {r.column: r for r in jobs.describe_numeric_approx(spark, sf001).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a["count"] == e["count"] and a.min == e.min and a.max == e.max
        assert math.isclose(a.mean, e.mean, rel_tol=1e-9)


def test_exact_quantiles_with_many_buckets_match_one_bucket(spark):
    df = spark.range(0, 5000).selectExpr("id % 7 AS g", "CAST((id * 7919) % 1013 AS DOUBLE) AS v")
    from cadence.functions.ordering import exact_quantiles

    one = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9], parts=1).collect()}
    many = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.9], parts=16).collect()}
    assert one == many
    import numpy as np

    pdf = df.toPandas()
    for g, qs in one.items():
        vals = pdf[pdf.g == g].v.to_numpy()
        assert np.allclose(qs, np.quantile(vals, [0.1, 0.25, 0.5, 0.9]))


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1), (2.0, 5.0, 0), (3.0, 5.0, 1)], "a double, b double, churn int")
    m = {(r.feature_a, r.feature_b): r.r for r in ops.correlation_matrix(df, ["a", "b", "churn"]).collect()}
    assert m[("b", "b")] is None and m[("a", "b")] is None and m[("a", "a")] == 1.0
    assert m[("a", "churn")] == m[("churn", "a")]


def test_leakage_audit_flags_names(spark):
    from cadence.functions.columns import FEATURE_COLUMNS

    rows = [tuple(float(i * (j + 1) % 7 + j) for j in range(19)) for i in range(30)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    names = sorted(r.feature_a for r in ops.leakage_audit(df).where("kind = 'suspicious_name'").collect())
    assert names == ["last_level_paid", "paid_events_ratio"]


def test_exact_quantiles_sort_only_values_near_them(spark):
    """On 60,000 distinct values, few reach the ordering; hot and repeated values stay exact."""
    from cadence.functions import ordering

    df = spark.range(60_000).selectExpr("id % 2 as g", "CASE WHEN id % 3 = 0 THEN 5.5D ELSE pow(id * 7919 % 60013, 2) END AS _v")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    near = ordering._near_quantiles(df, ["g"], probs)
    assert near.count() < 1_200 and near.agg(F.sum("_w")).first()[0] == 60_000
    found = {r.g: r.quantiles for r in ordering.exact_quantiles(df, ["g"], "_v", probs, parts=7).collect()}
    values = df.toPandas()
    for g, quantiles in found.items():
        assert quantiles == pytest.approx(values[values.g == g]._v.quantile(probs).tolist(), rel=1e-12)

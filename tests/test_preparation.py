import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import preparation as prep
from cadence.plans import preparation as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.ordered_split, jobs.ORDERED_SPLIT_SQL),
        (jobs.class_weights, jobs.CLASS_WEIGHTS_SQL),
        (jobs.split_overlap, jobs.SPLIT_OVERLAP_SQL),
        (jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
        (jobs.leakage_audit, jobs.LEAKAGE_AUDIT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_split_sizes():
    assert prep.split_sizes(449) == (288, 72, 89)
    assert prep.split_sizes(3) == (3, 0, 0)


def test_split_orders_ids_as_text(spark):
    df = spark.createDataFrame([(str(i), 0) for i in range(1, 11)], "userId string, churn int")
    got = {r.userId: r.split for r in prep.ordered_split(df).collect()}
    assert [u for u in ["1", "10", "2", "3", "4", "5", "6"] if got[u] == "train"] == ["1", "10", "2", "3", "4", "5", "6"]
    assert got["7"] == "validation" and got["8"] == "test" and got["9"] == "test"


def test_split_with_many_buckets(spark):
    from cadence.functions import ordering

    df = spark.range(0, 3000).selectExpr("CAST(id * 37 % 3001 AS STRING) AS userId", "0 AS churn")
    assert ordering.in_ranges(df, ["userId"], 12).select("_part").distinct().count() == 12
    positioned, n = ordering.global_positions(df, "userId", parts=12)
    assert n == 3000
    pdf = positioned.toPandas().sort_values("_pos")
    assert list(pdf.userId) == sorted(pdf.userId)


def test_weights_and_balanced_sample(spark):
    rows = [(f"n{i}", 0) for i in range(8)] + [("p0", 1), ("p1", 1)]
    train = spark.createDataFrame(rows, "userId string, churn int")
    w = {r.churn: (r.weight, r.pos_scale) for r in prep.class_weights(train).collect()}
    assert w[0] == (0.625, 4.0) and w[1] == (2.5, 4.0)
    s = prep.balanced_sample(train).collect()
    assert sorted(r.churn for r in s) == [0, 0, 1, 1]
    assert len({r.userId for r in s}) == 4
    again = prep.balanced_sample(train).collect()
    assert sorted(s) == sorted(again)


def test_balanced_sample_many_buckets_exact(spark):
    df = spark.range(0, 20000).selectExpr("CAST(id AS STRING) AS userId", "CAST(id % 5 = 0 AS INT) AS churn")
    from cadence.functions import ordering

    hashed = df.withColumn("_h", F.xxhash64(F.lit("42"), F.col("userId"))).withColumn("_one", F.lit(1))
    ranked = ordering.running_sums(hashed, ["churn"], "_h", ["_one"], parts=9)
    counts = {r.churn: r.n for r in ranked.where("cum__one <= 4000").groupBy("churn").agg(F.count("*").alias("n")).collect()}
    assert counts == {0: 4000, 1: 4000}
    mx = ranked.groupBy("churn").agg(F.max("cum__one").alias("m")).collect()
    assert sorted(r.m for r in mx) == [4000, 16000]


def test_small_or_single_class_is_not_rebalanced(spark):
    one = spark.createDataFrame([(f"u{i}", 0) for i in range(20)], "userId string, churn int")
    assert prep.balanced_sample(one).count() == 20
    few = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], "userId string, churn int")
    assert prep.balanced_sample(few).count() == 3


def test_prepared_table_invariants(spark, sf001):
    t = jobs.prepare_training_data(spark, sf001).toPandas()
    train = t[t.split == "train"]
    assert (train.weight * 1.0).sum() == pytest.approx(len(train))
    assert t[t.split != "train"].weight.isna().all()
    flagged = train[train.in_balanced_sample]
    assert flagged.churn.value_counts().nunique() == 1
    assert not t[t.split != "train"].in_balanced_sample.any()
    assert list(t.columns[: 1 + len(FEATURE_COLUMNS)]) == ["userId", *FEATURE_COLUMNS]


def test_standardized_train_has_zero_mean(spark, sf001):
    s = jobs.standardize_features(spark, sf001).toPandas()
    tr = s[s.split == "train"]
    for c in FEATURE_COLUMNS:
        assert abs(tr[c].mean()) < 1e-9

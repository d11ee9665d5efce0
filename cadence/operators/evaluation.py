"""Evaluation of scored rows: metrics, curves, calibration and error slices.

Input is a scored table with a group column (usually the model), the
observed ``label`` (0/1), the hard ``prediction`` (0/1) and optionally a
``score``. Counts are one partial aggregate per group; curves group rows by
``(group, score)`` and turn them into running sums with the bucketed helper
in :mod:`cadence.functions.ordering`, so a model with a very large share of
the rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS, ratio
from cadence.functions.ordering import exact_quantiles, running_sums

G = "model_name"


def confusion_counts(scored: DataFrame, group: str = G) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _class_metrics(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    return c.select(
        "*",
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision_1"),
        ratio(tp, tp + fn).alias("recall_1"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1_1"),
        ratio(tn, tn + fn).alias("precision_0"),
        ratio(tn, tn + fp).alias("recall_0"),
        ratio(2 * tn, 2 * tn + fn + fp).alias("f1_0"),
        (tp + fn).alias("support_1"),
        (tn + fp).alias("support_0"),
    )


def binary_metrics(scored: DataFrame, group: str = G) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 (0 on a zero denominator)."""
    m = _class_metrics(confusion_counts(scored, group))
    return m.select(
        group,
        "n",
        "accuracy",
        F.col("precision_1").alias("precision"),
        F.col("recall_1").alias("recall"),
        F.col("f1_1").alias("f1"),
    )


def _weighted(metric: str) -> F.Column:
    return ratio(
        F.col("support_0") * F.col(f"{metric}_0") + F.col("support_1") * F.col(f"{metric}_1"), F.col("n")
    )


def weighted_metrics(scored: DataFrame, auc: DataFrame, group: str = G) -> DataFrame:
    """Accuracy, support-weighted precision, recall and F1, and ROC AUC."""
    m = _class_metrics(confusion_counts(scored, group))
    out = m.select(
        group,
        "accuracy",
        _weighted("precision").alias("weighted_precision"),
        _weighted("recall").alias("weighted_recall"),
        _weighted("f1").alias("weighted_f1"),
    )
    return out.join(auc.select(group, F.col("auc").alias("roc_auc")), group, "left")


def confusion_matrix(scored: DataFrame, group: str = G) -> DataFrame:
    """Four cells per group, empty cells as 0."""
    c = confusion_counts(scored, group)
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("n"))
        for a, p, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ]
    return c.select(group, F.explode(F.array(*cells)).alias("_c")).select(group, "_c.*")


def classification_report(scored: DataFrame, group: str = G) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    m = _class_metrics(confusion_counts(scored, group))

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = [
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy"), F.col("n")),
        row(
            "macro avg",
            (F.col("precision_0") + F.col("precision_1")) / 2,
            (F.col("recall_0") + F.col("recall_1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", _weighted("precision"), _weighted("recall"), _weighted("f1"), F.col("n")),
    ]
    return m.select(group, F.explode(F.array(*rows)).alias("_r")).select(group, "_r.*")


def _cumulative(scored: DataFrame, group: str, descending: bool, inclusive: bool, parts: int | None) -> DataFrame:
    steps = (
        scored.where(F.col("score").isNotNull())
        .groupBy(group, "score")
        .agg(
            F.count_if(F.col("label") == 1).alias("pos"),
            F.count_if(F.col("label") == 0).alias("neg"),
        )
    )
    cum = running_sums(steps, [group], "score", ["pos", "neg"], descending=descending, parts=parts, inclusive=inclusive)
    totals = steps.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, group)


def pr_curve(scored: DataFrame, group: str = G, parts: int | None = None) -> DataFrame:
    """Precision and recall of ``score >= t`` for every distinct score, plus the end point."""
    c = _cumulative(scored, group, descending=True, inclusive=True, parts=parts)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    points = c.select(
        group,
        F.col("score").alias("threshold"),
        ratio(tp, tp + fp).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).cast("double").alias("recall"),
        (tp + fp).alias("_predicted_positive"),
    )
    ends = (
        scored.where(F.col("score").isNotNull())
        .select(group)
        .distinct()
        .select(
            group,
            F.lit(None).cast("double").alias("threshold"),
            F.lit(1.0).alias("precision"),
            F.lit(0.0).alias("recall"),
            F.lit(None).cast("bigint").alias("_predicted_positive"),
        )
    )
    return points.unionByName(ends)


def roc_curve(scored: DataFrame, group: str = G, parts: int | None = None) -> DataFrame:
    """False- and true-positive rates of ``score >= t``, from the origin; collinear points kept."""
    c = _cumulative(scored, group, descending=True, inclusive=True, parts=parts)
    points = c.select(
        group,
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).cast("double").alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).cast("double").alias("tpr"),
    )
    starts = (
        scored.where(F.col("score").isNotNull())
        .select(group)
        .distinct()
        .select(group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    )
    return points.unionByName(starts)


def roc_auc(scored: DataFrame, group: str = G, parts: int | None = None) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half.

    ``sum(pos_s * (neg_below_s + neg_s / 2)) / (P * N)`` over distinct scores;
    NULL when a class is absent.
    """
    c = _cumulative(scored, group, descending=False, inclusive=False, parts=parts)
    agg = c.groupBy(group).agg(
        F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / 2.0)).alias("_num"),
        F.first("P").alias("n_pos"),
        F.first("N").alias("n_neg"),
    )
    return agg.select(
        group,
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
    )


def best_f1_threshold(curve: DataFrame, models: DataFrame, group: str = G, default: float = 0.5) -> DataFrame:
    """Threshold with the highest ``2PR / (P + R + 1e-12)``, lowest on ties; 0.5 without points."""
    pts = curve.where(F.col("threshold").isNotNull())
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-12))
    pts = pts.withColumn("f1", f1)
    key = F.struct(F.coalesce(F.col("f1"), F.lit(float("-inf"))), -F.col("threshold"))
    best = pts.groupBy(group).agg(
        F.max_by(
            F.struct("threshold", "precision", "recall", "f1", "_predicted_positive"), key
        ).alias("_b")
    )
    out = models.select(group).distinct().join(best, group, "left")
    return out.select(
        group,
        F.coalesce(F.col("_b.threshold"), F.lit(default)).alias("threshold"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
        F.col("_b.f1").alias("f1"),
        F.coalesce(F.col("_b._predicted_positive"), F.lit(0)).cast("bigint").alias("n_predicted_positive"),
    )


def calibration_curve(scored: DataFrame, group: str = G, n_bins: int = 10, parts: int | None = None) -> DataFrame:
    """Mean score and observed rate per quantile bin; an edge score goes to the lower bin."""
    s = scored.where(F.col("score").isNotNull())
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = exact_quantiles(s, [group], "score", probs, parts=parts)
    binned = s.join(edges, group).withColumn(
        "bin", F.size(F.filter(F.col("quantiles"), lambda e: e < F.col("score"))).cast("int")
    )
    return binned.groupBy(group, "bin").agg(
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
        F.count(F.lit(1)).alias("n"),
    )


def error_slices(
    scored: DataFrame, features: DataFrame, group: str = G, k: int = 15, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Feature means among wrong and right predictions per group; top ``k`` by the wrong mean.

    Scored rows are first reduced to counts per ``(group, user, wrong)`` so the
    join to the one-row-per-user feature table moves counts, not log rows.
    """
    counted = (
        scored.withColumn("_wrong", F.col("prediction") != F.col("label"))
        .groupBy(group, "userId", "_wrong")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    joined = counted.join(features.select("userId", *columns), "userId")
    pairs = [
        F.struct(F.lit(i).alias("ord"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)
    ]
    long = joined.select(group, "_wrong", "_c", F.explode(F.array(*pairs)).alias("_f")).select(
        group, "_wrong", "_c", "_f.*"
    )
    agg = long.groupBy(group, "feature", "ord").agg(
        F.try_divide(
            F.sum(F.when(F.col("_wrong"), F.col("_c") * F.col("v"))),
            F.sum(F.when(F.col("_wrong"), F.col("_c"))).cast("double"),
        ).alias("mean_wrong"),
        F.try_divide(
            F.sum(F.when(~F.col("_wrong"), F.col("_c") * F.col("v"))),
            F.sum(F.when(~F.col("_wrong"), F.col("_c"))).cast("double"),
        ).alias("mean_right"),
    )
    # At most 19 rows per group reach this window.
    w = Window.partitionBy(group).orderBy(F.col("mean_wrong").desc_nulls_last(), F.col("ord").asc())
    ranked = agg.select(
        group,
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        "mean_wrong",
        "mean_right",
        (F.col("mean_wrong") - F.col("mean_right")).alias("shift"),
    )
    return ranked.where(F.col("rank") <= k)


def normalize_scores(log: DataFrame) -> DataFrame:
    """A [0, 1] score per logged prediction: probability, else run-scaled margin, else class.

    A run is the model plus the UTC date of the prediction time; margin
    bounds are one aggregate per run joined back.
    """
    run_date = F.to_date(F.col("prediction_timestamp"))
    with_run = log.withColumn("_run_date", run_date)
    bounds = with_run.groupBy("model_name", "_run_date").agg(
        F.min("raw_score").alias("_lo"), F.max("raw_score").alias("_hi")
    )
    j = with_run.join(bounds, ["model_name", "_run_date"], "left")
    margin = (F.col("raw_score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-12))
    score = (
        F.when(F.col("churn_probability").isNotNull(), F.col("churn_probability"))
        .when(F.col("raw_score").isNotNull(), margin)
        .otherwise(F.col("churn_prediction").cast("double"))
    )
    source = (
        F.when(F.col("churn_probability").isNotNull(), F.lit("probability"))
        .when(F.col("raw_score").isNotNull(), F.lit("margin"))
        .otherwise(F.lit("prediction"))
    )
    return j.select("prediction_id", "model_name", score.alias("score"), source.alias("source"))


def risk_level(score: F.Column) -> F.Column:
    """Low below 0.3, Medium below 0.7, else High."""
    return F.when(score < 0.3, F.lit("Low")).when(score < 0.7, F.lit("Medium")).otherwise(F.lit("High"))

"""Evaluation jobs over the prediction log: logged scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import evaluation as ev
from cadence.operators.features import USER_FEATURES_SQL
from cadence.plans.events import cleaned
from cadence.operators.features import user_features as features_of
from cadence.session import use_utc
from cadence.sources.tables import prediction_log


def outcomes(log: DataFrame) -> DataFrame:
    """Logged predictions with a known outcome as ``(model_name, userId, label, prediction, score)``."""
    return log.where(F.col("churned").isNotNull()).select(
        "model_name",
        "userId",
        F.col("churned").cast("int").alias("label"),
        F.col("churn_prediction").cast("int").alias("prediction"),
        F.col("churn_probability").alias("score"),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return prediction_log(spark, data_dir)


def auc_scores(scored: DataFrame) -> DataFrame:
    """Probability as the score; a model that logged none is scored by its class."""
    has_prob = scored.groupBy("model_name").agg(F.max(F.col("score").isNotNull()).alias("_has_prob"))
    j = scored.join(has_prob, "model_name")
    return j.withColumn(
        "score", F.when(F.col("_has_prob"), F.col("score")).otherwise(F.col("prediction").cast("double"))
    ).drop("_has_prob")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(outcomes(_log(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(outcomes(_log(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(outcomes(_log(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ev.roc_auc(auc_scores(outcomes(log)))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    scored = outcomes(log)
    return ev.weighted_metrics(scored, ev.roc_auc(auc_scores(scored)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ev.pr_curve(outcomes(log)).drop("_predicted_positive")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ev.roc_curve(outcomes(log))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    scored = outcomes(log)
    return ev.best_f1_threshold(ev.pr_curve(scored), scored)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ev.calibration_curve(outcomes(log))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features_of(cleaned(spark, data_dir))
    return ev.error_slices(outcomes(_log(spark, data_dir)), feats)


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.normalize_scores(_log(spark, data_dir))


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    n = ev.normalize_scores(_log(spark, data_dir))
    return n.select("prediction_id", "score", ev.risk_level(F.col("score")).alias("risk_level"))


# DuckDB statements of the same results.
_OUTCOMES = """
SELECT model_name, userId, churned AS label, churn_prediction AS prediction, churn_probability AS score
FROM prediction_log WHERE churned IS NOT NULL
"""

_COUNTS = f"""
SELECT model_name, count(*) AS n,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM ({_OUTCOMES}) GROUP BY model_name
"""

_METRICS = f"""
SELECT *, coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_1,
       coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
       coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f1_0,
       tp + fn AS s1, tn + fp AS s0
FROM ({_COUNTS})
"""

BINARY_METRICS_SQL = f"SELECT model_name, n, accuracy, p1 AS precision, r1 AS recall, f1_1 AS f1 FROM ({_METRICS})"

CONFUSION_MATRIX_SQL = f"""
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS n FROM ({_COUNTS})
UNION ALL SELECT model_name, 0, 1, fp FROM ({_COUNTS})
UNION ALL SELECT model_name, 1, 0, fn FROM ({_COUNTS})
UNION ALL SELECT model_name, 1, 1, tp FROM ({_COUNTS})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH m AS ({_METRICS})
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM m
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1 FROM m
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, n FROM m
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
UNION ALL SELECT model_name, 'weighted avg', (s0 * p0 + s1 * p1) / n, (s0 * r0 + s1 * r1) / n, (s0 * f1_0 + s1 * f1_1) / n, n FROM m
"""

ROC_AUC_SQL = f"""
WITH o AS ({_OUTCOMES}),
     hp AS (SELECT model_name, bool_or(score IS NOT NULL) AS has_prob FROM o GROUP BY model_name),
     s AS (SELECT o.model_name, o.label,
                  CASE WHEN hp.has_prob THEN o.score ELSE o.prediction::DOUBLE END AS score
           FROM o JOIN hp USING (model_name)),
     pos AS (SELECT * FROM s WHERE label = 1 AND score IS NOT NULL),
     neg AS (SELECT * FROM s WHERE label = 0 AND score IS NOT NULL),
     pairs AS (SELECT p.model_name,
                      sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
               FROM pos p JOIN neg n USING (model_name) GROUP BY p.model_name),
     c AS (SELECT model_name, count(*) FILTER (WHERE label = 1 AND score IS NOT NULL) AS n_pos,
                  count(*) FILTER (WHERE label = 0 AND score IS NOT NULL) AS n_neg
           FROM s GROUP BY model_name)
SELECT c.model_name, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM c LEFT JOIN pairs USING (model_name)
"""

WEIGHTED_METRICS_SQL = f"""
WITH m AS ({_METRICS}), a AS ({ROC_AUC_SQL})
SELECT m.model_name, accuracy, (s0 * p0 + s1 * p1) / n AS weighted_precision,
       (s0 * r0 + s1 * r1) / n AS weighted_recall, (s0 * f1_0 + s1 * f1_1) / n AS weighted_f1, a.auc AS roc_auc
FROM m LEFT JOIN a USING (model_name)
"""

_CURVE_POINTS = f"""
WITH o AS (SELECT * FROM ({_OUTCOMES}) WHERE score IS NOT NULL),
     t AS (SELECT DISTINCT model_name, score AS threshold FROM o),
     tot AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM o GROUP BY model_name)
SELECT t.model_name, t.threshold, tot.P, tot.N,
       count(*) FILTER (WHERE o.label = 1) AS tp, count(*) FILTER (WHERE o.label = 0) AS fp
FROM t JOIN o ON o.model_name = t.model_name AND o.score >= t.threshold
JOIN tot ON tot.model_name = t.model_name
GROUP BY t.model_name, t.threshold, tot.P, tot.N
"""

PR_CURVE_SQL = f"""
SELECT model_name, threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall
FROM ({_CURVE_POINTS})
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 1.0, 0.0 FROM ({_OUTCOMES}) WHERE score IS NOT NULL
"""

ROC_CURVE_SQL = f"""
SELECT model_name, threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM ({_CURVE_POINTS})
UNION ALL
SELECT DISTINCT model_name, NULL::DOUBLE, 0.0, 0.0 FROM ({_OUTCOMES}) WHERE score IS NOT NULL
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH p AS (SELECT model_name, threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
                  CASE WHEN P > 0 THEN tp / P END AS recall, tp + fp AS npp
           FROM ({_CURVE_POINTS})),
     f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM p),
     b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY model_name
                  ORDER BY coalesce(f1, '-inf'::DOUBLE) DESC, threshold ASC) = 1),
     m AS (SELECT DISTINCT model_name FROM ({_OUTCOMES}))
SELECT m.model_name, coalesce(b.threshold, 0.5) AS threshold, b.precision, b.recall, b.f1,
       coalesce(b.npp, 0) AS n_predicted_positive
FROM m LEFT JOIN b USING (model_name)
"""

CALIBRATION_CURVE_SQL = f"""
WITH o AS (SELECT * FROM ({_OUTCOMES}) WHERE score IS NOT NULL),
     e AS (SELECT model_name, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
           FROM o GROUP BY model_name),
     b AS (SELECT o.*, CAST(len(list_filter(e.edges, lambda x: x < o.score)) AS INTEGER) AS bin
           FROM o JOIN e USING (model_name))
SELECT model_name, bin, avg(score) AS mean_score, avg(label::DOUBLE) AS observed_rate, count(*) AS n
FROM b GROUP BY model_name, bin
"""

_FEATURE_ORDER = "[" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS) + "]"
_FEATURE_DOUBLES = ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_COLUMNS)
ERROR_SLICES_SQL = f"""
WITH f AS ({USER_FEATURES_SQL}),
     fd AS (SELECT userId, {_FEATURE_DOUBLES} FROM f),
     fl AS (UNPIVOT fd ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE v),
     o AS ({_OUTCOMES}),
     j AS (SELECT o.model_name, o.prediction <> o.label AS wrong, fl.feature, fl.v FROM o JOIN fl USING (userId)),
     a AS (SELECT model_name, feature, avg(v) FILTER (WHERE wrong) AS mean_wrong, avg(v) FILTER (WHERE NOT wrong) AS mean_right
           FROM j GROUP BY model_name, feature)
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY mean_wrong DESC NULLS LAST,
            list_position({_FEATURE_ORDER}, feature)) AS INTEGER) AS rank,
       feature, mean_wrong, mean_right, mean_wrong - mean_right AS shift
FROM a QUALIFY rank <= 15
"""

NORMALIZE_SCORES_SQL = """
WITH r AS (SELECT *, CAST(prediction_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM prediction_log),
     b AS (SELECT model_name, d, min(raw_score) AS lo, max(raw_score) AS hi FROM r GROUP BY model_name, d)
SELECT prediction_id, r.model_name,
       CASE WHEN churn_probability IS NOT NULL THEN churn_probability
            WHEN raw_score IS NOT NULL THEN (raw_score - lo) / (hi - lo + 1e-12)
            ELSE churn_prediction::DOUBLE END AS score,
       CASE WHEN churn_probability IS NOT NULL THEN 'probability'
            WHEN raw_score IS NOT NULL THEN 'margin' ELSE 'prediction' END AS source
FROM r JOIN b USING (model_name, d)
"""

RISK_LEVEL_SQL = f"""
SELECT prediction_id, score,
       CASE WHEN score < 0.3 THEN 'Low' WHEN score < 0.7 THEN 'Medium' ELSE 'High' END AS risk_level
FROM ({NORMALIZE_SCORES_SQL})
"""

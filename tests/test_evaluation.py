import pytest

from cadence.operators import evaluation as ev
from cadence.plans import evaluation as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.binary_metrics, jobs.BINARY_METRICS_SQL),
        (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
        (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
        (jobs.roc_auc, jobs.ROC_AUC_SQL),
        (jobs.weighted_metrics, jobs.WEIGHTED_METRICS_SQL),
        (jobs.pr_curve, jobs.PR_CURVE_SQL),
        (jobs.roc_curve, jobs.ROC_CURVE_SQL),
        (jobs.best_f1_threshold, jobs.BEST_F1_THRESHOLD_SQL),
        (jobs.calibration_curve, jobs.CALIBRATION_CURVE_SQL),
        (jobs.error_slices, jobs.ERROR_SLICES_SQL),
        (jobs.normalize_scores, jobs.NORMALIZE_SCORES_SQL),
        (jobs.risk_level, jobs.RISK_LEVEL_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_name string, userId string, label int, prediction int, score double")


def test_saved_report_confusion_matrix(spark):
    rows = [("m", "u", 1, 1, None)] * 3 + [("m", "u", 0, 1, None)] * 3 + [("m", "u", 1, 0, None)] * 5 + [("m", "u", 0, 0, None)] * 78
    s = _scored(spark, rows)
    b = ev.binary_metrics(s).first()
    assert b.accuracy == pytest.approx(0.9101123595505618, abs=1e-12)
    assert (b.precision, b.recall) == (0.5, 0.375) and b.f1 == pytest.approx(0.42857142857, abs=1e-9)
    w = ev.weighted_metrics(s, ev.roc_auc(s)).first()
    assert w.weighted_precision == pytest.approx(0.9002301340192229, abs=1e-12)
    assert w.weighted_recall == pytest.approx(0.9101123595505618, abs=1e-12)
    assert w.weighted_f1 == pytest.approx(0.9042399091727675, abs=1e-12)


def test_auc_ties_count_half(spark):
    s = _scored(spark, [("m", "a", 0, 0, 0.1), ("m", "b", 0, 1, 0.5), ("m", "c", 1, 1, 0.5), ("m", "d", 1, 1, 0.9)])
    assert ev.roc_auc(s).first().auc == 0.875
    assert ev.roc_auc(s, parts=3).first().auc == 0.875


def test_auc_single_class_is_null(spark):
    s = _scored(spark, [("m", "a", 0, 0, 0.1), ("m", "b", 0, 1, 0.5)])
    r = ev.roc_auc(s).first()
    assert r.auc is None and r.n_pos == 0 and r.n_neg == 2


def test_curves_monotone_with_buckets(spark):
    import random

    rnd = random.Random(3)
    rows = [("m", str(i), rnd.randint(0, 1), 0, round(rnd.random(), 2)) for i in range(2000)]
    s = _scored(spark, rows)
    one = sorted(ev.roc_curve(s).collect(), key=lambda r: (r.threshold is not None, -(r.threshold or 0)))
    many = sorted(ev.roc_curve(s, parts=7).collect(), key=lambda r: (r.threshold is not None, -(r.threshold or 0)))
    assert one == many
    pts = [r for r in one if r.threshold is not None]
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(pts, pts[1:]))
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0


def test_risk_level_boundaries(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.69,), (0.7,)], "s double")
    from pyspark.sql import functions as F

    assert [r[0] for r in df.select(ev.risk_level(F.col("s"))).collect()] == ["Low", "Medium", "Medium", "High"]

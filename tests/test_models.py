import random

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import models as mdl
from cadence.plans import training
from cadence.plans.preparation import prepare_table
from cadence.plans.training import _leaderboard_rows, config_metrics, grid_points, permutation_importance_table, range_points


@pytest.fixture(scope="module")
def separable(spark):
    """Made-up users whose label is exactly ``total_events < 20``."""
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        feats = {c: float(rnd.randint(0, 50)) for c in FEATURE_COLUMNS}
        feats["total_events"] = float(rnd.choice([rnd.randint(1, 19), rnd.randint(20, 60)]))
        rows.append((f"u{i:04d}", *[feats[c] for c in FEATURE_COLUMNS], int(feats["total_events"] < 20)))
    schema = "userId string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", churn int"
    table = spark.createDataFrame(rows, schema)
    return prepare_table(spark, table, name="test_separable")


@pytest.mark.parametrize("family", mdl.FAMILIES)
@pytest.mark.parametrize("variant", mdl.VARIANTS)
def test_separable_data_is_learned(spark, separable, family, variant):
    model, facts = mdl.fit(mdl.Config(family, variant), separable)
    counts = separable.where("split = 'train'").groupBy("churn").count().collect()
    assert all(r["count"] >= 30 for r in counts)
    val = mdl.score(model, separable.where("split = 'validation'"), ["churn"])
    acc = val.agg(F.avg((F.col("prediction") == F.col("churn")).cast("double"))).first()[0]
    assert acc >= 0.9, (family, variant, acc)
    assert facts["classes_in_training"] == 2


def test_failed_fit_becomes_a_row(spark, separable):
    configs = [mdl.Config("decision_tree", "balanced"), mdl.Config("decision_tree", "balanced", {"impurity": "nonsense"})]
    results, metrics = config_metrics(spark, separable, configs)
    rows = _leaderboard_rows(results, metrics)
    assert rows[0][2] == "Success" and rows[1][2] == "Failed" and rows[1][3] is None


def test_search_spaces_are_seeded_and_bounded():
    assert grid_points("random_forest") == grid_points("random_forest")
    assert len(grid_points("random_forest")) == 50 and len(grid_points("logistic_regression")) == 9
    pts = range_points("gradient_boosting")
    assert len(pts) == 50 and all(0.001 <= p["stepSize"] <= 0.3 for p in pts)
    assert range_points("decision_tree") == [{}] * 50


def test_permutation_importance_ranks_the_label_feature_first(spark, separable):
    model, _ = mdl.fit(mdl.Config("decision_tree", "class_weighted"), separable)
    test = separable.where("split = 'test'")
    imp = permutation_importance_table(model, test, repeats=3).collect()
    assert sorted(r.rank for r in imp) == list(range(1, 20)) and all(r.mean_drop == 0 for r in imp[1:])
    assert len(imp) == 19 and imp[0].feature == "total_events" and imp[0].mean_drop > 0.2


def test_score_stream_equals_batch_across_restart(spark, separable, sf001):
    import os
    import tempfile

    from cadence.streaming import jobs

    model, _ = mdl.fit(mdl.Config("decision_tree", "class_weighted"), separable)
    work = tempfile.mkdtemp(prefix="score-stream-")
    src = os.path.join(work, "src")
    records = spark.read.parquet(os.path.join(sf001, "feature_records.parquet"))
    # three deliveries; the last repeats part of the first (redelivered requests)
    parts = [records.where("record_id % 3 = 0"), records.where("record_id % 3 = 1"), records.where("record_id % 3 <> 1")]
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(work, "staged", f"part{i}"))
    os.makedirs(src)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    out = os.path.join(work, "out")
    # the first run sees one delivery and stops; the rest arrive before the restart
    os.replace(os.path.join(work, "staged", "part0"), os.path.join(src, "part0"))
    jobs.score_stream_from(spark, stream, model, "m", FEATURE_COLUMNS, out)
    for i in (1, 2):
        os.replace(os.path.join(work, "staged", f"part{i}"), os.path.join(src, f"part{i}"))
    got = jobs.score_stream_from(spark, stream, model, "m", FEATURE_COLUMNS, out)
    want, bad = jobs.score_records(model, "m", FEATURE_COLUMNS, records)
    cols = ["record_id", "churn_prediction", "churn_probability", "risk_level"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
    assert got.count() == got.select("record_id").distinct().count()
    quarantined = jobs.read_batches(spark, os.path.join(out, "quarantine"), jobs.QUARANTINE_SCHEMA)
    assert sorted(r.record_id for r in quarantined.collect()) == sorted(r.record_id for r in bad.collect())


def test_leakage_rules_follow_the_row_values(spark, separable):
    from cadence.plans import training

    configs = [mdl.Config("decision_tree", "class_weighted"), mdl.Config("decision_tree", "balanced", {"impurity": "nonsense"})]
    results, metrics = config_metrics(spark, separable, configs)
    table = spark.createDataFrame(_leaderboard_rows(results, metrics), training.LEADERBOARD_SCHEMA)
    rows = training.flag_leakage(table).collect()
    assert len(rows) == 2
    ok, failed = rows
    t, v, tf, vf = ok.train_accuracy, ok.val_accuracy, ok.train_f1, ok.val_f1
    expect = t >= 0.98 or v >= 0.98 or tf >= 0.98 or vf >= 0.98 or v > t + 0.02 or (t - v < 0.01 and t > 0.8)
    assert ok.leakage_suspected == expect
    assert failed.train_accuracy is None and failed.leakage_suspected is False


def test_forests_remember_the_node_of_each_row():
    for family, depth in (("random_forest", 10), ("random_forest", 3), ("decision_tree", 8)):
        forest = mdl.build_pipeline(mdl.Config(family, "class_weighted", {"maxDepth": depth}), 1.0).getStages()[-1]
        assert forest.getCacheNodeIds()


@pytest.mark.parametrize("family, size", [("random_forest", {"numTrees": 3}), ("gradient_boosting", {"maxIter": 3})])
def test_trees_are_wrapped_only_when_asked_for(separable, monkeypatch, family, size):
    wrapped = []
    for tree in (DecisionTreeClassificationModel, DecisionTreeRegressionModel):
        monkeypatch.setattr(tree, "__init__", lambda self, java, init=tree.__init__: wrapped.append(1) or init(self, java))
    model, _ = mdl.fit(mdl.Config(family, "class_weighted", size), separable)
    assert mdl.score(model, separable, ["userId"]).count() == 400 and not wrapped
    assert len(model.stages[-1].trees) == 3 == len(wrapped)


def test_fits_with_the_most_steps_start_first(spark, separable, monkeypatch):
    started, try_fit = [], training._try_fit
    monkeypatch.setattr(training, "_try_fit", lambda args: started.append(args[0].family) or try_fit(args))
    monkeypatch.setattr(training, "_parallel", lambda fn, items, *_: [fn(item) for item in items])
    configs = [
        mdl.Config("decision_tree", "balanced"), mdl.Config("random_forest", "balanced", {"numTrees": 3}),
        mdl.Config("gradient_boosting", "balanced", {"maxIter": 4}),
    ]
    results, metrics = config_metrics(spark, separable, configs)
    assert started == ["gradient_boosting", "random_forest", "decision_tree"]
    assert [r[0] for r in results] == configs
    assert sorted((r["_cfg"], r["_part"]) for r in metrics.collect()) == [(i, part) for i in range(3) for part in ("train", "validation")]

"""The long training jobs on small made-up folders, with two or three trials each."""

import random

import pytest

from cadence.functions.columns import FEATURE_COLUMNS
from cadence.operators import models as mdl
from cadence.plans import training
from cadence.plans.preparation import prepared_table

DAY = 86_400_000
START = 1_772_323_200_000  # 2026-03-01
EVENTS = (
    "ts bigint, userId string, sessionId bigint, page string, auth string, method string, status int, level string, itemInSession int, "
    "gender string, registration bigint, location string, userAgent string, artist string, song string, length double"
)


def write_folder(spark, folder, seed):
    """Made-up events of 160 users over 90 days; a third of them stop in the first weeks. Fresh lines go on for 14 days."""
    rnd, log, lines = random.Random(seed), [], []
    for k in range(160):
        leaves = k % 3 == 0
        for _ in range(rnd.randint(4, 12) if leaves else rnd.randint(20, 40)):
            at = START + rnd.randrange(30 * DAY if leaves else 90 * DAY)
            log.append((at, f"u{k:03d}", at // DAY, rnd.choice(["NextSong", "Home", "Thumbs Up"]), "Logged In", "GET", 200, rnd.choice(["free", "paid"]), 1) + (None,) * 7)
        if not leaves:
            for _ in range(12):
                at = START + 90 * DAY + rnd.randrange(14 * DAY)
                lines.append(f'{{"ts": {at}, "userId": "u{k:03d}", "sessionId": {at // DAY}, "page": "{rnd.choice(["NextSong", "Home"])}", "level": "free"}}')
    spark.createDataFrame(log, EVENTS).write.parquet(f"{folder}/listen_events.parquet")
    rows = [("a.json", k, line) for k, line in enumerate([*lines, "junk"], 1)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(f"{folder}/fresh_event_lines.parquet")
    good = {"accuracy": 0.1, "precision": 0.1, "recall": 0.1, "f1": 0.1, "roc_auc": 0.1}
    package = [("Decision Tree (Class Weighted)", "decision_tree", "2026-06-01T00:00:00", good, list(FEATURE_COLUMNS), 19, "nowhere")]
    schema = "model_name string, model_type string, training_timestamp string, performance map<string,double>, feature_columns array<string>, feature_count int, package_path string"
    spark.createDataFrame(package, schema).write.parquet(f"{folder}/model_packages.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("training")), 3)


@pytest.fixture(autouse=True)
def few_families(monkeypatch):
    monkeypatch.setattr(mdl, "FAMILIES", ("decision_tree", "logistic_regression"))


def test_searches_skip_what_cannot_be_fitted(spark, folder, monkeypatch):
    monkeypatch.setitem(training.GRIDS, "decision_tree", {"impurity": ["gini", "nonsense", "entropy"]})
    rows = training.grid_search(spark, folder, "decision_tree", n_trials=3).collect()
    assert [r.trial for r in rows] == [1, 3] and sum(r.is_best for r in rows) == 1
    assert next(r for r in rows if r.is_best).val_f1 == max(r.val_f1 for r in rows)
    ranged = training.range_search(spark, folder, "logistic_regression", n_trials=2).collect()
    assert [r.trial for r in ranged] == [1, 2] and sum(r.is_best for r in ranged) == 1


def test_a_fit_does_not_depend_on_how_its_rows_are_stored(spark, folder):
    prepared = prepared_table(spark, folder)
    config = mdl.Config("random_forest", "class_weighted", {"numTrees": 5, "maxDepth": 12})
    one, many = (mdl.fit(config, rows)[0].stages[-1] for rows in (prepared.coalesce(1), prepared.repartition(7)))
    trees = [model.toDebugString.partition("\n")[2] for model in (one, many)]  # the first line names the model
    assert trees[0] == trees[1] and "Tree 4" in trees[0]


def test_trials_are_measured_together(spark, folder, monkeypatch):
    measured, measure = [], training.validation_metrics
    monkeypatch.setattr(training, "validation_metrics", lambda scored: measured.append(len(scored)) or measure(scored))
    prepared = prepared_table(spark, folder)
    trials, best = training.run_trials(prepared, "decision_tree", [{"maxDepth": 1}, {"impurity": "nonsense"}, {"maxDepth": 4}])
    assert measured == [2] and "nonsense" in trials[1].error and best in trials
    for trial in (trials[0], trials[2]):
        model, _ = mdl.fit(mdl.Config("decision_tree", "class_weighted", trial.params), prepared)
        alone = mdl.f1_of(mdl.score(model, prepared.where("split = 'validation'"), ["churn"])).first()
        assert trial.val_f1 == alone.f1 and trial.val_auc is not None


def test_trials_share_their_training_rows_and_the_longest_start_first(spark, folder, monkeypatch):
    made, started, training_set, fit_on = [], [], mdl.training_set, mdl.fit_on
    monkeypatch.setattr(mdl, "training_set", lambda *args: made.append(args) or training_set(*args))
    monkeypatch.setattr(mdl, "fit_on", lambda config, rows: started.append(config.params["maxDepth"]) or fit_on(config, rows))
    monkeypatch.setattr(training, "fits_in_flight", lambda cores, tasks: 1)
    trials, _ = training.run_trials(prepared_table(spark, folder), "decision_tree", [{"maxDepth": d} for d in (2, 5, 3)])
    assert len(made) == 1 and started == [5, 3, 2]
    assert [(t.number, t.params["maxDepth"]) for t in trials] == [(1, 2), (2, 5), (3, 3)]


def test_small_fits_fill_the_cores():
    assert training.fits_in_flight(cores=12, tasks=1) == 24
    assert training.fits_in_flight(cores=12, tasks=5) == training.PARALLEL_FITS

"""Training jobs: fit, compare, tune, explain and package churn classifiers.

Fits are distributed MLlib jobs. Independent fits (the twelve
configurations, search trials) are submitted from a small thread pool so
that Spark schedules them concurrently. Every model's predictions are
unioned and evaluated with one aggregation instead of a job per model.
Models, packages, leaderboards, trial tables and the experiment log are
written below the shared folder.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS, LABEL, USER, ratio
from cadence.functions.ordering import global_positions
from cadence.operators import evaluation as ev
from cadence.operators import models as mdl
from cadence.plans.experiments import Fit, Run, params_map
from cadence.plans.preparation import log_key, prepared_table
from cadence.session import new_table, run_key, work_path

#: Fits in flight at least; more if their tasks leave cores idle.
PARALLEL_FITS = 8
N_TRIALS = 50
#: How the rows of trials and refits are weighted, whichever variant is tuned.
TUNING_WEIGHTS = "class_weighted"


def _slug(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name).strip("_")


# ---------------------------------------------------------------------------
# Fitting and scoring


def fit_config(config: mdl.Config, prepared: DataFrame) -> tuple[PipelineModel, dict]:
    return mdl.fit(config, prepared)


def save_model(
    spark: SparkSession, model: PipelineModel, config: mdl.Config, path: str, row_weights: str | None = None
) -> None:
    """Store a model and how it was fitted; ``row_weights`` names the weighting if it is not the variant's own."""
    model.write().overwrite().save(path)
    meta = {
        "family": config.family, "variant": config.variant, "params": config.merged(), "seed": mdl.SEED,
        "row_weights": row_weights or config.variant,
    }
    spark.createDataFrame([(json.dumps(meta, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path + "_params")


def _eval_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("split").isin("validation", "test"))


def train_family(
    spark: SparkSession, data_dir: str, family: str, variant: str = "class_weighted"
) -> DataFrame:
    """Fit one family on the training split; score validation and test users."""
    prepared = prepared_table(spark, data_dir)
    config = mdl.Config(family, variant)
    model, _ = fit_config(config, prepared)
    save_model(spark, model, config, work_path(spark, "models", run_key(data_dir), _slug(config.name)))
    return mdl.score(model, _eval_rows(prepared), [USER, "split", LABEL]).select(
        USER, "split", LABEL, "prediction", "probability"
    )


def fits_in_flight(cores: int, tasks: int) -> int:
    """How many fits of so many tasks each keep the cores busy; a fit waits about half of its time between tasks."""
    return max(PARALLEL_FITS, 2 * cores // tasks)


def _parallel(fn: Callable, items: Sequence, workers: int = PARALLEL_FITS) -> list:
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def all_configs() -> list[mdl.Config]:
    return [mdl.Config(f, v) for f in mdl.FAMILIES for v in mdl.VARIANTS]


def _try_fit(args):
    config, prepared = args
    try:
        model, facts = fit_config(config, prepared)
        return config, model, facts, None
    except Exception as exc:  # a failed fit becomes a leaderboard row
        return config, None, None, f"{type(exc).__name__}: {exc}"


def _scored_parts(number: int, config: mdl.Config, model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Store a model's predictions for its fitted rows and the validation rows under its number."""
    fitted = mdl.training_rows(prepared, config.variant, config.family).select(*prepared.columns)
    validation = prepared.where(F.col("split") == "validation")
    rows = fitted.withColumn("_part", F.lit("train")).unionByName(validation.withColumn("_part", F.lit("validation")))
    scored = mdl.score(model, rows, [USER, LABEL, "_part"]).withColumn("_cfg", F.lit(number))
    return new_table(prepared.sparkSession, scored, "configuration_scores")


def config_metrics(spark: SparkSession, prepared: DataFrame, configs: Sequence[mdl.Config]):
    """Fit every configuration and measure it on its fitted rows and validation rows.

    Fits with the most steps start first, as they take longest however many
    cores are free. Each model is applied as soon as it is fitted, while others
    are still growing.

    Returns ``(results, metrics)``. ``metrics`` has one row per configuration
    and part (fitted rows, validation rows) with accuracy, precision, recall
    and F1, computed in one aggregation over all predictions, and for the
    validation part the ROC AUC.
    """
    def fitted(i: int):
        result = _try_fit((configs[i], prepared))
        return result, None if result[1] is None else _scored_parts(i, configs[i], result[1], prepared)

    order = sorted(range(len(configs)), key=lambda i: -mdl.rounds(configs[i]))
    done = dict(zip(order, _parallel(fitted, order)))
    results = [done[i][0] for i in range(len(configs))]
    scored = [done[i][1] for i in range(len(configs)) if done[i][1] is not None]
    schema = "_cfg int, _part string, accuracy double, precision double, recall double, f1 double, auc double"
    if not scored:
        return results, spark.createDataFrame([], schema)
    union = reduce(DataFrame.unionByName, scored)
    metrics = mdl.f1_of(union, by=["_cfg", "_part"])
    validation = union.where(F.col("_part") == "validation")
    auc = ev.roc_auc(validation.select("_cfg", F.col(LABEL).alias("label"), F.col("probability").alias("score")), "_cfg")
    auc = auc.select("_cfg", F.lit("validation").alias("_part"), "auc")
    # Two rows per configuration reach the driver; whoever reads them does not measure again.
    return results, spark.createDataFrame(metrics.join(F.broadcast(auc), ["_cfg", "_part"], "left").collect(), schema)


def _leaderboard_rows(results, metrics: DataFrame) -> list[tuple]:
    m = {(r["_cfg"], r["_part"]): r for r in metrics.collect()}
    rows = []
    for i, (config, model, facts, err) in enumerate(results):
        tr, va = m.get((i, "train")), m.get((i, "validation"))
        ok = model is not None
        train_acc = tr["accuracy"] if (ok and tr) else None
        val = va if (ok and va) else None
        rows.append(
            (
                config.family,
                config.variant,
                "Success" if ok else "Failed",
                train_acc,
                val["accuracy"] if val else None,
                val["precision"] if val else None,
                val["recall"] if val else None,
                val["f1"] if val else None,
                facts["training_samples"] if ok else None,
                facts["classes_in_training"] if ok else None,
                (train_acc - val["accuracy"] > 0.15) if (train_acc is not None and val) else None,
                tr["f1"] if (ok and tr) else None,
                i,
            )
        )
    return rows


LEADERBOARD_SCHEMA = (
    "family string, variant string, status string, train_accuracy double, val_accuracy double, "
    "val_precision double, val_recall double, val_f1 double, training_samples bigint, "
    "classes_in_training bigint, overfit_warning boolean, train_f1 double, position int"
)


def leaderboard_table(
    spark: SparkSession, prepared: DataFrame, configs: Sequence[mdl.Config] | None = None
) -> tuple[DataFrame, list[Fit]]:
    """Fit the twelve configurations, or those given; returns the full table and what to log."""
    results, metrics = config_metrics(spark, prepared, configs or all_configs())
    rows = _leaderboard_rows(results, metrics)
    auc = {r["_cfg"]: r["auc"] for r in metrics.where(F.col("_part") == "validation").collect()}
    fits = [
        Fit("configuration", config.family, config.variant, config.merged(), row[7], auc.get(i), error)
        for i, (row, (config, _, _, error)) in enumerate(zip(rows, results))
    ]
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA), fits


LEADERBOARD_COLUMNS = (
    "family",
    "variant",
    "status",
    "train_accuracy",
    "val_accuracy",
    "val_precision",
    "val_recall",
    "val_f1",
    "training_samples",
    "classes_in_training",
    "overfit_warning",
)


# Leaderboards built by this session and what to log of them, by the event log they come from.
_BUILT: dict[tuple, tuple[DataFrame, list[Fit]]] = {}


def fitted_leaderboard(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[Fit]]:
    """The full leaderboard of this folder, fitting it unless this session did so for the same events."""
    key = log_key(spark, data_dir)
    if key not in _BUILT:
        table, fits = leaderboard_table(spark, prepared_table(spark, data_dir))
        _BUILT[key] = new_table(spark, table, f"leaderboard/{run_key(data_dir)}"), fits
    return _BUILT[key]


def leaderboard_for(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_leaderboard(spark, data_dir)[0]


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_for(spark, data_dir).select(*LEADERBOARD_COLUMNS)


def pick_best(leaderboard: DataFrame) -> DataFrame:
    """Highest validation F1 among successful fits; earlier configurations win ties."""
    return (
        leaderboard.where(F.col("status") == "Success")
        .orderBy(F.col("val_f1").desc_nulls_last(), F.col("position").asc())
        .limit(1)
        .select("family", "variant", "val_f1")
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_best(leaderboard_for(spark, data_dir))


def leakage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_leakage(leaderboard_for(spark, data_dir))


def flag_leakage(table: DataFrame) -> DataFrame:
    """Flag configurations of a leaderboard whose scores look too good or too alike to be honest.

    One row per configuration; a failed fit has NULL scores and no flag.
    """
    t, v = F.col("train_accuracy"), F.col("val_accuracy")
    tf, vf = F.col("train_f1"), F.col("val_f1")
    flag = (t >= 0.98) | (v >= 0.98) | (tf >= 0.98) | (vf >= 0.98) | (v > t + 0.02) | (((t - v) < 0.01) & (t > 0.8))
    return table.orderBy("position").select(
        "family", "variant", "train_accuracy", "val_accuracy", "train_f1", "val_f1",
        F.coalesce(flag, F.lit(False)).alias("leakage_suspected"),
    )


# ---------------------------------------------------------------------------
# Hyperparameter search

UNLIMITED_DEPTH = 30  # MLlib's deepest tree

GRIDS = {
    "random_forest": {
        "numTrees": [50, 100, 200],
        "maxDepth": [3, 5, 10, UNLIMITED_DEPTH],
        "minInstancesPerNode": [1, 2, 4],
        "featureSubsetStrategy": ["sqrt", "log2", "all"],
    },
    "gradient_boosting": {"maxIter": [50, 100, 200], "stepSize": [0.01, 0.1, 0.2], "maxDepth": [3, 5, 7]},
    "weighted_boosting": {
        "maxIter": [50, 100, 200],
        "stepSize": [0.01, 0.1, 0.2],
        "maxDepth": [3, 5, 7],
        "minInstancesPerNode": [1, 3, 5],
        "subsamplingRate": [0.8, 0.9, 1.0],
        "featureSubsetStrategy": ["0.8", "0.9", "1.0"],
    },
    "logistic_regression": {"C": [0.1, 1.0, 10.0], "maxIter": [200, 500, 1000]},
    "decision_tree": {
        "maxDepth": [3, 5, 10, UNLIMITED_DEPTH],
        "minInstancesPerNode": [1, 2, 4],
        "impurity": ["gini", "entropy"],
    },
    "neural_network": {"maxIter": [40, 100], "hidden": [(64, 32, 16), (32, 16, 8)]},
}


def grid_points(family: str, max_points: int = N_TRIALS, seed: int = mdl.SEED) -> list[dict]:
    grid = GRIDS[family]
    keys = list(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    if len(combos) > max_points:
        combos = random.Random(seed).sample(combos, max_points)
    return combos


def _log_uniform(rnd: random.Random, lo: float, hi: float) -> float:
    return math.exp(rnd.uniform(math.log(lo), math.log(hi)))


def range_points(family: str, n_trials: int = N_TRIALS, seed: int = mdl.SEED) -> list[dict]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n_trials):
        if family == "random_forest":
            p = {"numTrees": rnd.randint(50, 400), "maxDepth": rnd.randint(3, 20), "minInstancesPerNode": rnd.randint(1, 10)}
        elif family == "gradient_boosting":
            p = {
                "maxIter": rnd.randint(50, 400),
                "stepSize": _log_uniform(rnd, 0.001, 0.3),
                "maxDepth": rnd.randint(2, 10),
                "minInstancesPerNode": rnd.randint(1, 10),
            }
        elif family == "logistic_regression":
            p = {"C": _log_uniform(rnd, 0.01, 100.0), "maxIter": rnd.randint(100, 2000)}
        elif family == "weighted_boosting":
            p = {
                "maxIter": rnd.randint(50, 600),
                "stepSize": _log_uniform(rnd, 0.001, 0.3),
                "maxDepth": rnd.randint(2, 10),
                "minInstancesPerNode": rnd.randint(1, 10),
                "subsamplingRate": rnd.uniform(0.5, 1.0),
                "featureSubsetStrategy": str(round(rnd.uniform(0.5, 1.0), 4)),
                "minInfoGain": rnd.uniform(0.0, 5.0),
            }
        elif family == "neural_network":
            p = {"maxIter": rnd.randint(20, 200)}
        else:
            p = {}
        out.append(p)
    return out


def scored_validation(number: int, model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Store a model's predictions for the validation users under its number."""
    scored = mdl.score(model, prepared.where(F.col("split") == "validation"), [LABEL]).withColumn("number", F.lit(number))
    return new_table(prepared.sparkSession, scored, "validation_scores")


def validation_metrics(scored: Sequence[DataFrame]) -> dict[int, tuple[float | None, float | None]]:
    """Positive-class F1 and ROC AUC by model number, for all models at once; the latter is None with one class."""
    if not scored:
        return {}
    union = reduce(DataFrame.unionByName, scored)
    auc = ev.roc_auc(union.select("number", F.col(LABEL).alias("label"), F.col("probability").alias("score")), "number")
    # One row per model reaches the driver.
    rows = mdl.f1_of(union, by=["number"]).join(F.broadcast(auc), "number", "left").select("number", "f1", "auc").collect()
    return {r["number"]: (r["f1"], r["auc"]) for r in rows}


@dataclass(frozen=True)
class Trial:
    number: int
    params: dict
    val_f1: float | None = None
    val_auc: float | None = None
    error: str | None = None


def _trial(number: int, config: mdl.Config, training: mdl.TrainingSet, prepared: DataFrame) -> DataFrame | str:
    try:
        return scored_validation(number, mdl.fit_on(config, training), prepared)
    except Exception as error:  # the trial stays in the log, with the reason
        return f"{type(error).__name__}: {error}"[:500]


def run_trials(prepared: DataFrame, family: str, points: Sequence[dict]) -> tuple[list[Trial], Trial | None]:
    """Fit each parameter point on the weighted training rows; returns all trials and the first of the best.

    All trials share one training set, and the longest start first, so that
    none is left running alone at the end. A trial only stores its predictions.
    All trials are measured together, and no model outlives its trial.
    """
    configs = dict(enumerate((mdl.Config(family, TUNING_WEIGHTS, p) for p in points), 1))
    order = sorted(configs, key=lambda i: -mdl.effort(configs[i]))
    with mdl.training_set(prepared, TUNING_WEIGHTS, family) as training:
        workers = fits_in_flight(prepared.sparkSession.sparkContext.defaultParallelism, mdl.tasks_for(training.n))
        results = dict(zip(order, _parallel(lambda i: _trial(i, configs[i], training, prepared), order, workers)))
    metrics = validation_metrics([results[i] for i in configs if not isinstance(results[i], str)])
    trials = [
        Trial(i, c.params, error=results[i]) if isinstance(results[i], str) else Trial(i, c.params, *metrics.get(i, (None, None)))
        for i, c in configs.items()
    ]
    valid = [t for t in trials if t.val_f1 is not None]
    return trials, max(valid, key=lambda t: (t.val_f1, -t.number), default=None)


def _search(spark: SparkSession, prepared: DataFrame, family: str, points: Sequence[dict]) -> tuple[list[tuple], Trial | None]:
    """Run and log a search; returns (trial, params, val_f1, val_auc, is_best) of the valid trials, and the best."""
    trials, best = run_trials(prepared, family, points)
    Run(spark).log(Fit("trial", family, "class_weighted", t.params, t.val_f1, t.val_auc, t.error) for t in trials)
    return [(t.number, params_map(t.params), t.val_f1, t.val_auc, t is best) for t in trials if t.val_f1 is not None], best


def grid_search(spark: SparkSession, data_dir: str, family: str = "random_forest", n_trials: int = N_TRIALS) -> DataFrame:
    """Score a family's parameter grid, or a seeded sample of ``n_trials`` of it; combinations that cannot be fitted are skipped."""
    rows, _ = _search(spark, prepared_table(spark, data_dir), family, grid_points(family, n_trials))
    return spark.createDataFrame(
        rows, "trial int, params map<string,string>, val_f1 double, val_auc double, is_best boolean"
    ).drop("val_auc")


def range_search(spark: SparkSession, data_dir: str, family: str = "random_forest", n_trials: int = N_TRIALS) -> DataFrame:
    """Score ``n_trials`` random draws from a family's parameter ranges, and refit and store the best."""
    prepared = prepared_table(spark, data_dir)
    rows, best = _search(spark, prepared, family, range_points(family, n_trials))
    if best is not None:
        config = mdl.Config(family, "class_weighted", best.params)
        model, _ = fit_config(config, prepared)
        save_model(spark, model, config, work_path(spark, "models", run_key(data_dir), f"range_{family}"))
    return spark.createDataFrame(
        rows, "trial int, params map<string,string>, val_f1 double, val_auc double, is_best boolean"
    )


@dataclass(frozen=True)
class Tuned:
    """A tuned model: the best configuration with the parameters found, and every fit on the way."""

    config: mdl.Config
    model: PipelineModel
    method: str
    val_f1: float | None
    fits: list[Fit]


def tune(prepared: DataFrame, family: str, variant: str, n_trials: int = N_TRIALS) -> Tuned:
    """Range search, else grid search, else defaults.

    Trials and the refit use every training row with its class weight and
    the fixed seed; the result keeps the ``variant`` that is tuned. A search
    without one good trial gives way to the next method.
    """
    method, params, fits = "default", {}, []
    for kind, points in (("range", range_points), ("grid", grid_points)):
        trials, best = run_trials(prepared, family, points(family, n_trials))
        fits += [Fit("trial", family, variant, t.params, t.val_f1, t.val_auc, t.error) for t in trials]
        if best is not None:
            method, params = kind, best.params
            break
    model, _ = fit_config(mdl.Config(family, TUNING_WEIGHTS, params), prepared)
    val_f1, val_auc = validation_metrics([scored_validation(0, model, prepared)]).get(0, (None, None))
    fits.append(Fit("refit", family, variant, params, val_f1, val_auc))
    return Tuned(mdl.Config(family, variant, params), model, method, val_f1, fits)


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "models", run_key(data_dir), "tuned")


# Tuning results of this session, by the event log they come from and the number of trials.
_TUNED: dict[tuple, Tuned] = {}


def tune_best(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS) -> Tuned:
    """Tune the leaderboard's best configuration (once per session for the same events)."""
    key = (*log_key(spark, data_dir), n_trials)
    if key not in _TUNED:
        best = pick_best(leaderboard_for(spark, data_dir)).first()
        if best is None:
            raise RuntimeError("no configuration could be fitted")
        tuned = tune(prepared_table(spark, data_dir), best["family"], best["variant"], n_trials)
        save_model(spark, tuned.model, tuned.config, tuned_model_path(spark, data_dir), TUNING_WEIGHTS)
        _TUNED[key] = tuned
    return _TUNED[key]


def tune_best_model(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS) -> DataFrame:
    tuned = tune_best(spark, data_dir, n_trials)
    return spark.createDataFrame(
        [(tuned.config.family, tuned.config.variant, tuned.method, params_map(tuned.config.params), tuned.val_f1)],
        "family string, variant string, method string, best_params map<string,string>, val_f1 double",
    )


# ---------------------------------------------------------------------------
# Permutation importance


def permutation_importance_table(
    model: PipelineModel, test: DataFrame, repeats: int = 10, seed: int = mdl.SEED, top: int = 20,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Drop in positive-class F1 when one feature's values are shuffled among test rows.

    Rows are numbered once. For each feature and repeat, a seeded one-to-one
    mapping of the numbers says which row lends its value, so nothing is
    sorted, and every row lends once. All permuted copies are scored in one
    pass of the model.
    """
    base_f1 = mdl.f1_of(mdl.score(model, test, [LABEL])).first()["f1"]
    positioned, n = global_positions(test.select(USER, LABEL, *columns), USER)
    rnd, mappings = random.Random(seed), []
    for i, c in enumerate(columns):
        for repeat in range(repeats):
            step = next(k for k in iter(lambda: rnd.randrange(1, max(n, 2)), None) if math.gcd(k, n) == 1 or n < 2)
            mappings.append((i, c, repeat, step, rnd.randrange(max(n, 1))))
    mapping = F.explode(
        F.array(*[F.struct(*(F.lit(v).alias(k) for k, v in zip(("_fi", "_f", "_rep", "_step", "_start"), m))) for m in mappings])
    )
    lender = (F.col("_pos") * F.col("_m._step").cast("bigint") + F.col("_m._start")) % F.lit(max(n, 1))
    copies = positioned.select("*", mapping.alias("_m")).withColumn("_lender", lender)
    lent = positioned.select(F.col("_pos").alias("_lender"), F.struct(*columns).alias("_lent"))
    permuted = copies.join(lent, "_lender").select(
        LABEL,
        "_m._f",
        "_m._fi",
        "_m._rep",
        *[F.when(F.col("_m._f") == c, F.col(f"_lent.{c}")).otherwise(F.col(c)).cast("double").alias(c) for c in columns],
    )
    scored = mdl.score(model, permuted, [LABEL, "_f", "_fi", "_rep"])
    y, p = F.col(LABEL), F.col("prediction")
    per_rep = scored.groupBy("_f", "_fi", "_rep").agg(
        ratio(2 * F.count_if((y == 1) & (p == 1)), 2 * F.count_if((y == 1) & (p == 1)) + F.count_if(y != p)).alias("f1")
    )
    per_feature = per_rep.groupBy("_f", "_fi").agg(
        F.avg(F.lit(base_f1) - F.col("f1")).alias("mean_drop"),
        F.stddev_pop(F.lit(base_f1) - F.col("f1")).alias("std_drop"),
    )
    # One row per feature reaches this ranking window.
    rw = Window.orderBy(F.col("mean_drop").desc(), F.col("_fi").asc())
    ranked = per_feature.select(
        F.row_number().over(rw).cast("int").alias("rank"), F.col("_f").alias("feature"), "mean_drop", "std_drop"
    )
    return ranked.where(F.col("rank") <= top)


def permutation_importance(spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS) -> DataFrame:
    tuned = tune_best(spark, data_dir, n_trials)
    return permutation_importance_table(tuned.model, prepared_table(spark, data_dir).where(F.col("split") == "test"))


def train_random_forest(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """Random forest, 50 trees of depth at most 10."""
    return train_family(spark, data_dir, "random_forest", variant)


def train_logistic_regression(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """L2 logistic regression, C = 1 on unscaled features, at most 200 iterations."""
    return train_family(spark, data_dir, "logistic_regression", variant)


def train_gradient_boosting(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """Gradient-boosted trees, 50 trees of depth at most 5, rate 0.1, class weights passed."""
    return train_family(spark, data_dir, "gradient_boosting", variant)


def train_decision_tree(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """One decision tree of depth at most 8."""
    return train_family(spark, data_dir, "decision_tree", variant)


def train_weighted_boosting(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """Boosted trees (50 of depth 6, rate 0.1) with positive rows weighted by the class scale."""
    return train_family(spark, data_dir, "weighted_boosting", variant)


def train_neural_classifier(spark: SparkSession, data_dir: str, variant: str = "class_weighted") -> DataFrame:
    """Perceptron with hidden layers 64, 32, 16 on standardised features; weights by row replication."""
    return train_family(spark, data_dir, "neural_network", variant)

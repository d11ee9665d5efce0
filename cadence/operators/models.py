"""Churn classifiers as MLlib pipelines, with their training data variants.

Six families, each fitted in two variants:

* ``class_weighted`` — every training row, weighted by its balanced class
  weight (boosting with positive rows weighted by ``w1 / w0`` instead);
* ``balanced`` — only the rows of the balanced sample, unweighted.

Each fitted model is a ``PipelineModel`` (feature assembly, optional
scaling, classifier) so that it can be saved, reloaded and applied to a
batch or streaming DataFrame unchanged. All estimators are seeded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS, LABEL, ratio

SEED = 42
#: Training rows in one task. A tree learner hands on statistics of every node from every
#: task, so small tasks cost more than they save.
ROWS_PER_TASK = 100_000
FAMILIES = (
    "random_forest",
    "logistic_regression",
    "gradient_boosting",
    "decision_tree",
    "weighted_boosting",
    "neural_network",
)
VARIANTS = ("class_weighted", "balanced")

# Library defaults of each family.
DEFAULT_PARAMS = {
    "random_forest": {"numTrees": 50, "maxDepth": 10},
    "logistic_regression": {"C": 1.0, "maxIter": 200},
    "gradient_boosting": {"maxIter": 50, "maxDepth": 5, "stepSize": 0.1},
    "decision_tree": {"maxDepth": 8},
    "weighted_boosting": {"maxIter": 50, "maxDepth": 6, "stepSize": 0.1},
    "neural_network": {"hidden": (64, 32, 16), "maxIter": 40, "blockSize": 32},
}

DISPLAY_NAMES = {
    "random_forest": "Random Forest",
    "logistic_regression": "Logistic Regression",
    "gradient_boosting": "Gradient Boosting",
    "decision_tree": "Decision Tree",
    "weighted_boosting": "Weighted Boosting",
    "neural_network": "Neural Network",
}


def display_name(family: str, variant: str) -> str:
    suffix = "Class Weighted" if variant == "class_weighted" else "Balanced Data"
    return f"{DISPLAY_NAMES[family]} ({suffix})"


@dataclass
class Config:
    family: str
    variant: str
    params: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return display_name(self.family, self.variant)

    def merged(self) -> dict:
        p = dict(DEFAULT_PARAMS[self.family])
        p.update(self.params)
        return p


# PySpark reads a cached ``trees`` whenever it lists a model's parameters, and wraps every tree
# in Python for it, call by call. As a plain property, ``trees`` is only read by who asks for it.
class ForestModel(RandomForestClassificationModel):
    trees = property(RandomForestClassificationModel.trees.func)


class BoostedModel(GBTClassificationModel):
    trees = property(GBTClassificationModel.trees.func)


class ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


class BoostedClassifier(GBTClassifier):
    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)


def training_rows(prepared: DataFrame, variant: str, family: str, label: str = LABEL) -> DataFrame:
    """The rows a configuration fits on, with a ``_w`` weight column.

    The positive-class scale is a one-row aggregate applied as a literal.
    """
    train = prepared.where(F.col("split") == "train")
    if variant == "balanced":
        return train.where(F.col("in_balanced_sample")).withColumn("_w", F.lit(1.0))
    if family == "weighted_boosting":
        scale = train.agg(
            F.try_divide(
                F.max(F.when(F.col(label) == 1, F.col("weight"))),
                F.max(F.when(F.col(label) == 0, F.col("weight"))),
            ).alias("s")
        ).first()["s"]
        scale = 1.0 if scale is None else float(scale)
        return train.withColumn("_w", F.when(F.col(label) == 1, F.lit(scale)).otherwise(F.lit(1.0)))
    return train.withColumn("_w", F.col("weight").cast("double"))


def _scaler(stats: dict[str, tuple[float, float]], columns: Sequence[str]) -> SQLTransformer:
    """Centre and scale with fixed training statistics (population deviation, 0 -> 1)."""
    exprs = []
    for c in columns:
        mean, sd = stats[c]
        sd = 1.0 if not sd else sd
        exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({sd!r}) AS `_z_{c}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def scaling_stats(rows: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature (one aggregate row)."""
    r = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (r[f"m_{i}"] or 0.0, r[f"s_{i}"] or 0.0) for i, c in enumerate(columns)}


def effort(config: Config) -> int:
    """Rough cost of a fit next to others of its family: levels of trees to grow, else iterations."""
    p = config.merged()
    return int(p.get("numTrees", p.get("maxIter", 1))) * int(p.get("maxDepth", 1))


def rounds(config: Config) -> int:
    """How many steps of a fit follow one another: levels of trees that grow one by one, levels of a forest, or iterations."""
    p = config.merged()
    return int(p.get("maxIter", 1)) * int(p.get("maxDepth", 1))


def build_pipeline(
    config: Config,
    n_weighted_rows: float,
    scaling: dict | None = None,
    columns: Sequence[str] = FEATURE_COLUMNS,
    label: str = LABEL,
    seed: int = SEED,
) -> Pipeline:
    p = config.merged()
    fam = config.family
    weighted = config.variant == "class_weighted"
    stages = []
    input_cols = list(columns)
    if fam == "neural_network":
        stages.append(_scaler(scaling, columns))
        input_cols = [f"_z_{c}" for c in columns]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="_features", handleInvalid="keep"))
    common = {"featuresCol": "_features", "labelCol": label}
    if fam == "random_forest":
        est = ForestClassifier(
            numTrees=int(p["numTrees"]),
            maxDepth=int(p["maxDepth"]),
            minInstancesPerNode=int(p.get("minInstancesPerNode", 1)),
            featureSubsetStrategy=str(p.get("featureSubsetStrategy", "auto")),
            cacheNodeIds=True,  # else every row walks down every tree again at each level
            seed=seed,
            **common,
        )
    elif fam == "logistic_regression":
        # sklearn-style C (inverse strength on the summed loss) in MLlib's mean-loss form.
        reg = 1.0 / (float(p["C"]) * max(n_weighted_rows, 1.0))
        est = LogisticRegression(
            maxIter=int(p["maxIter"]), regParam=reg, elasticNetParam=0.0, standardization=False, **common
        )
    elif fam in ("gradient_boosting", "weighted_boosting"):
        est = BoostedClassifier(
            maxIter=int(p["maxIter"]),
            maxDepth=int(p["maxDepth"]),
            stepSize=float(p["stepSize"]),
            minInstancesPerNode=int(p.get("minInstancesPerNode", 1)),
            subsamplingRate=float(p.get("subsamplingRate", 1.0)),
            featureSubsetStrategy=str(p.get("featureSubsetStrategy", "all")),
            minInfoGain=float(p.get("minInfoGain", 0.0)),
            seed=seed,
            **common,
        )
    elif fam == "decision_tree":
        est = DecisionTreeClassifier(
            maxDepth=int(p["maxDepth"]),
            minInstancesPerNode=int(p.get("minInstancesPerNode", 1)),
            impurity=str(p.get("impurity", "gini")),
            cacheNodeIds=True,
            seed=seed,
            **common,
        )
    elif fam == "neural_network":
        est = MultilayerPerceptronClassifier(
            layers=[len(columns), *[int(h) for h in p["hidden"]], 2],
            maxIter=int(p["maxIter"]),
            blockSize=int(p["blockSize"]),
            solver="l-bfgs",
            seed=seed,
            **common,
        )
    else:
        raise ValueError(f"unknown family {fam!r}")
    if weighted and fam != "neural_network":
        est.setWeightCol("_w")
    stages.append(est)
    return Pipeline(stages=stages)


def replicate_by_weight(rows: DataFrame) -> DataFrame:
    """Repeat each row ``round(_w / min _w)`` times (for estimators without weights)."""
    low = rows.agg(F.min("_w").alias("m")).first()["m"] or 1.0
    reps = F.greatest(F.lit(1), F.round(F.col("_w") / F.lit(float(low))).cast("int"))
    return rows.withColumn("_r", F.explode(F.array_repeat(F.lit(1), reps))).drop("_r")


def tasks_for(n: int) -> int:
    """How many tasks ``n`` training rows fill."""
    return max(1, math.ceil(n / ROWS_PER_TASK))


def in_tasks(rows: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` rows to as many tasks as they fill, in an order of their own.

    Seeded draws go by task and place, so they no longer depend on how the
    table's files are cut or on the size of the cluster.
    """
    return rows.repartition(tasks_for(n), *rows.columns).sortWithinPartitions(*rows.columns)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows that are kept while models are fitted on them, with what every fit needs to know of them."""

    rows: DataFrame
    n: int
    classes: int
    weight: float
    scaling: dict | None


@contextmanager
def training_set(prepared: DataFrame, variant: str, family: str, label: str = LABEL) -> Iterator[TrainingSet]:
    """The training rows of a family and variant, dealt to tasks once for all fits made inside the ``with`` block."""
    rows = training_rows(prepared, variant, family, label)
    facts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(label).alias("k"),
        F.sum("_w").alias("sw"),
    ).first()
    scaling = scaling_stats(prepared.where(F.col("split") == "train")) if family == "neural_network" else None
    rows = in_tasks(rows, facts["n"]).persist()
    try:
        yield TrainingSet(rows, int(facts["n"]), int(facts["k"]), float(facts["sw"] or 0.0), scaling)
    finally:
        rows.unpersist()


def fit_on(config: Config, training: TrainingSet, label: str = LABEL, seed: int = SEED) -> PipelineModel:
    """Fit a configuration on a training set of its family and variant."""
    if training.n == 0:
        raise ValueError("no training rows")
    pipeline = build_pipeline(config, training.weight, training.scaling, label=label, seed=seed)
    weighted_by_copies = config.family == "neural_network" and config.variant == "class_weighted"
    return pipeline.fit(replicate_by_weight(training.rows) if weighted_by_copies else training.rows)


def fit(config: Config, prepared: DataFrame, label: str = LABEL, seed: int = SEED) -> tuple[PipelineModel, dict]:
    """Fit a configuration on its training rows; returns the model and fit facts."""
    with training_set(prepared, config.variant, config.family, label) as training:
        model = fit_on(config, training, label, seed)
    return model, {"training_samples": training.n, "classes_in_training": training.classes}


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Class-1 probability and the class it implies (``probability > 0.5``)."""
    out = model.transform(rows)
    cols = out.columns
    if "probability" in cols:
        # A model fitted on one class has a one-element probability vector.
        prob = F.coalesce(F.try_element_at(vector_to_array(F.col("probability")), F.lit(2)), F.lit(0.5))
    else:
        prob = F.col("prediction").cast("double")
    return out.select(
        *keep,
        (prob > 0.5).cast("int").alias("prediction"),
        prob.cast("double").alias("probability"),
    )


def f1_of(scored: DataFrame, label: str = LABEL, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and positive-class precision, recall, F1 of ``prediction`` against ``label``, per group of ``by``."""
    y, p = F.col(label), F.col("prediction")
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return agg.select(
        *by,
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )

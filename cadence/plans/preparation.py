"""Jobs that split, weight, rebalance and standardise the point-in-time table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS, LABEL, USER
from cadence.operators import preparation as prep
from cadence.operators.features import BUILD_POINT_IN_TIME_TABLE_SQL
from cadence.operators.profiling import leakage_audit as audit_findings
from cadence.plans.events import point_in_time_frame
from cadence.session import input_key, new_table, run_key
from cadence.sources.tables import listen_events

ORDERED_SPLIT_SQL = prep.ORDERED_SPLIT_SQL_TEMPLATE.format(table=BUILD_POINT_IN_TIME_TABLE_SQL)

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({ORDERED_SPLIT_SQL}),
     c AS (SELECT churn, count(*) AS n_class FROM s WHERE split = 'train' GROUP BY churn),
     w AS (SELECT churn, n_class, (SELECT sum(n_class) FROM c) / ((SELECT count(*) FROM c) * n_class) AS weight FROM c)
SELECT CAST(churn AS INTEGER) AS churn, n_class, weight,
       (SELECT max(weight) FILTER (WHERE churn = 1) / max(weight) FILTER (WHERE churn = 0) FROM w) AS pos_scale
FROM w
"""

SPLIT_OVERLAP_SQL = f"""
WITH s AS ({ORDERED_SPLIT_SQL})
SELECT 'train-validation' AS pair, (SELECT count(*) FROM (SELECT userId FROM s WHERE split = 'train' INTERSECT SELECT userId FROM s WHERE split = 'validation')) AS n_common
UNION ALL
SELECT 'train-test', (SELECT count(*) FROM (SELECT userId FROM s WHERE split = 'train' INTERSECT SELECT userId FROM s WHERE split = 'test'))
UNION ALL
SELECT 'validation-test', (SELECT count(*) FROM (SELECT userId FROM s WHERE split = 'validation' INTERSECT SELECT userId FROM s WHERE split = 'test'))
"""
SPLIT_OVERLAP_SQL = f"SELECT pair, n_common, n_common = 0 AS ok FROM ({SPLIT_OVERLAP_SQL})"

_MEANS = ", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in FEATURE_COLUMNS)
_SCALED = ", ".join(
    f"({c}::DOUBLE - m_{c}) / CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1.0 ELSE s_{c} END AS {c}" for c in FEATURE_COLUMNS
)
STANDARDIZE_FEATURES_SQL = f"""
WITH t AS ({BUILD_POINT_IN_TIME_TABLE_SQL}),
     s AS ({ORDERED_SPLIT_SQL}),
     j AS (SELECT t.*, s.split FROM t JOIN s USING (userId)),
     st AS (SELECT {_MEANS} FROM j WHERE split = 'train')
SELECT userId, split, {_SCALED} FROM j, st
"""

_MODEL_ORDER = "[" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS) + "]"
_DOUBLE_COLS = ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_COLUMNS)
LEAKAGE_AUDIT_SQL = f"""
WITH t AS ({BUILD_POINT_IN_TIME_TABLE_SQL}),
     s AS ({ORDERED_SPLIT_SQL}),
     tr AS (SELECT t.* FROM t JOIN s USING (userId) WHERE s.split = 'train'),
     d AS (SELECT row_number() OVER () AS rid, {_DOUBLE_COLS} FROM tr),
     long AS (UNPIVOT d ON {", ".join(FEATURE_COLUMNS)} INTO NAME f VALUE v),
     m AS (SELECT a.f AS feature_a, b.f AS feature_b,
                  CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
                       THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
           FROM long a JOIN long b USING (rid) GROUP BY a.f, b.f)
SELECT 'high_correlation' AS kind, feature_a, feature_b, r FROM m
WHERE list_position({_MODEL_ORDER}, feature_a) < list_position({_MODEL_ORDER}, feature_b)
  AND r IS NOT NULL AND abs(r) > 0.99
UNION ALL SELECT 'suspicious_name', 'paid_events_ratio', NULL, NULL
UNION ALL SELECT 'suspicious_name', 'last_level_paid', NULL, NULL
"""


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-in-time table with a ``split`` column."""
    return prep.ordered_split(point_in_time_frame(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir).select(USER, "split", LABEL)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir).where(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.class_weights(_train_rows(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.balanced_sample(_train_rows(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.split_overlap(ordered_split(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_findings(_train_rows(spark, data_dir))


def prepare_table(spark: SparkSession, table: DataFrame, name: str = "prepared_training_data") -> DataFrame:
    """Clean, split, audit, weight and flag a labelled table, then persist it.

    The audit findings are written beside the prepared table; the prepared
    table is written below the shared folder and read back, so later model
    fits start from it instead of recomputing the event aggregation.
    """
    cleaned = prep.zero_unusable(prep.drop_incomplete(table))
    split = prep.ordered_split(cleaned)  # checkpoints its input once
    split = new_table(spark, split, name + "_split")
    train = split.where(F.col("split") == "train")
    new_table(spark, audit_findings(train), name + "_audit")
    weighted = prep.attach_weights(split, prep.class_weights(train))
    flags = prep.balanced_flags(train).select(USER, "in_balanced_sample")
    out = weighted.join(flags, USER, "left").select(
        USER,
        *FEATURE_COLUMNS,
        LABEL,
        "split",
        "weight",
        F.coalesce(F.col("in_balanced_sample"), F.lit(False)).alias("in_balanced_sample"),
    )
    return new_table(spark, out, name)


# Prepared tables of this session, by the event log they come from.
_PREPARED: dict[tuple, DataFrame] = {}


def log_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names what a session derives from this folder's event log; changes when the log is written anew."""
    return id(spark), run_key(data_dir), input_key(listen_events(spark, data_dir))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the prepared table for this data folder."""
    name, key = f"prepared_training_data/{run_key(data_dir)}", log_key(spark, data_dir)
    _PREPARED[key] = prepare_table(spark, point_in_time_frame(spark, data_dir), name=name)
    return _PREPARED[key]


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table, built only if this session has none for the same event log."""
    return _PREPARED.get(log_key(spark, data_dir)) or prepare_training_data(spark, data_dir)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.standardize(prepared_table(spark, data_dir))

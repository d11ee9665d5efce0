"""Splitting, class weights, rebalancing and standardisation of the labelled table.

* The split orders users by id as text. Positions come from
  :func:`cadence.functions.ordering.global_positions` (ranges of ids plus
  the size of the ranges before them), never from a single-partition window.
* The balanced sample ranks users within each class by a seeded 64-bit hash
  of the id; per-class ranks are running counts over ranges, so even a class of
  hundreds of millions of users is ranked by many tasks.
* Class weights (one row per class) and standardisation statistics (one
  aggregate row) are read on the driver and applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import FEATURE_COLUMNS, LABEL, USER
from cadence.functions.ordering import global_positions, running_sums

SPLITS = ("train", "validation", "test")
SEED = 42


def split_sizes(n: int, test_size: float = 0.2, val_size: float = 0.2) -> tuple[int, int, int]:
    """(n_train, n_validation, n_test); the remainder stays in train."""
    n_test = int(n * test_size)
    n_val = int((n - n_test) * val_size)
    return n - n_test - n_val, n_val, n_test


def ordered_split(
    table: DataFrame, test_size: float = 0.2, val_size: float = 0.2, order_col: str = USER
) -> DataFrame:
    """Add ``split``: head of the id order is train, then validation, then test."""
    positioned, n = global_positions(table, order_col)
    n_train, n_val, _ = split_sizes(n, test_size, val_size)
    split = (
        F.when(F.col("_pos") < n_train, F.lit("train"))
        .when(F.col("_pos") < n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return positioned.withColumn("split", split).drop("_pos")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight ``n / (k * n_class)`` per class, and ``w1 / w0``.

    The class counts (one row per class) are read on the driver.
    """
    counts = {r[label]: r["n_class"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n_class")).collect()}
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * m) for c, m in counts.items()}
    scale = weights[1] / weights[0] if 0 in weights and 1 in weights else None
    rows = [(int(c), int(counts[c]), float(weights[c]), scale) for c in sorted(counts)]
    return train.sparkSession.createDataFrame(
        rows, f"{label} int, n_class bigint, weight double, pos_scale double"
    )


def balanced_flags(
    train: DataFrame, seed: int = SEED, label: str = LABEL, key: str = USER, min_rows: int = 10
) -> DataFrame:
    """Add ``in_balanced_sample`` to the training rows.

    Exactly ``m`` (the smaller class count) users of each class are flagged,
    chosen by the smallest seeded hash of the id. With one class or fewer
    than ``min_rows`` rows every row is flagged.
    """
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if len(counts) < 2 or n < min_rows:
        return train.withColumn("in_balanced_sample", F.lit(True))
    m = min(counts.values())
    hashed = train.withColumn("_h", F.xxhash64(F.lit(str(seed)), F.col(key))).withColumn("_one", F.lit(1))
    ranked = running_sums(hashed, [label], "_h", ["_one"])
    return ranked.withColumn("in_balanced_sample", F.col("cum__one") <= F.lit(m)).drop(
        "_h", "_one", "cum__one"
    )


def balanced_sample(train: DataFrame, seed: int = SEED, label: str = LABEL, key: str = USER) -> DataFrame:
    """Exactly the minority count of distinct users from each class."""
    return (
        balanced_flags(train, seed, label, key)
        .where(F.col("in_balanced_sample"))
        .select(key, label)
    )


def drop_incomplete(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, label: str = LABEL) -> DataFrame:
    """Drop rows with a missing feature or label; the label becomes an int."""
    return table.na.drop(subset=list(columns) + [label]).withColumn(label, F.col(label).cast("int"))


def zero_unusable(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Set NULL, NaN and infinite feature values to 0, keeping types (one projection)."""
    types = dict(table.dtypes)
    out = []
    for c in table.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        v = F.col(c)
        if types[c] in ("double", "float"):
            bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
            out.append(F.when(bad, F.lit(0.0)).otherwise(v).cast(types[c]).alias(c))
        else:
            out.append(F.coalesce(v, F.lit(0).cast(types[c])).alias(c))
    return table.select(*out)


def attach_weights(split_table: DataFrame, weights: DataFrame, label: str = LABEL) -> DataFrame:
    """Class weight on train rows, NULL elsewhere (a join to at most two rows)."""
    w = F.broadcast(weights.select(F.col(label).alias("_wl"), F.col("weight").alias("_w")))
    joined = split_table.join(w, split_table[label] == w["_wl"], "left")
    return joined.withColumn(
        "weight", F.when(F.col("split") == "train", F.col("_w"))
    ).drop("_wl", "_w")


def split_overlap(split_table: DataFrame, key: str = USER) -> DataFrame:
    """Users shared by each pair of splits (one aggregate by user)."""
    per_user = split_table.groupBy(key).agg(
        *[F.max((F.col("split") == s).cast("int")).alias(s) for s in SPLITS]
    )
    pairs = [("train", "validation"), ("train", "test"), ("validation", "test")]
    counts = per_user.agg(
        *[F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}-{b}") for a, b in pairs]
    )
    rows = [F.struct(F.lit(f"{a}-{b}").alias("pair"), F.col(f"`{a}-{b}`").alias("n_common")) for a, b in pairs]
    return counts.select(F.explode(F.array(*rows)).alias("_p")).select(
        "_p.pair", "_p.n_common", (F.col("_p.n_common") == 0).alias("ok")
    )


def standardize(
    prepared: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, fit_split: str = "train"
) -> DataFrame:
    """Centre and scale with the fitting split's mean and population deviation.

    A deviation of 0 is replaced by 1. The statistics are one aggregate row,
    applied to every row as literals.
    """
    stats = prepared.where(F.col("split") == fit_split).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{i}") for i, c in enumerate(columns)],
    ).first()
    scaled = []
    for i, c in enumerate(columns):
        mean = stats[f"_m_{i}"]
        sd = stats[f"_s_{i}"]
        sd = 1.0 if sd is None or sd == 0 else sd
        centred = F.col(c).cast("double") - F.lit(mean).cast("double")
        scaled.append((centred / F.lit(sd)).alias(c))
    return prepared.select(USER, "split", *scaled)


ORDERED_SPLIT_SQL_TEMPLATE = """
WITH t AS ({table}),
     n AS (SELECT count(*) AS n, floor(count(*) * 0.2) AS n_test FROM t),
     s AS (SELECT n, n_test, floor((n - n_test) * 0.2) AS n_val FROM n),
     r AS (SELECT userId, churn, row_number() OVER (ORDER BY userId) - 1 AS pos FROM t)
SELECT userId,
       CASE WHEN pos < n - n_test - n_val THEN 'train'
            WHEN pos < n - n_test THEN 'validation' ELSE 'test' END AS split,
       churn
FROM r, s
"""

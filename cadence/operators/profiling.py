"""Profiling and audit of the listen log and the labelled feature table.

Per-column statistics are computed for all columns in one pass: columns are
unpivoted into ``(column, value)`` rows and aggregated by column, so adding a
column never adds a job. Correlations come from one aggregate of sample
covariances and deviations over every pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import EVENT_COLUMNS, FEATURE_COLUMNS, LABEL, USER
from cadence.functions.ordering import exact_quantiles
from cadence.operators.features import BUILD_TRAINING_TABLE_SQL, churn_summary

NUMERIC_EVENT_COLUMNS = ("ts", "sessionId", "status", "itemInSession", "registration", "length")
QUARTILES = (0.25, 0.5, 0.75)

# Lower-cased name fragments that suggest a feature was computed from time
# near or after the label (advisory leakage check).
SUSPICIOUS_NAME_PARTS = ("date", "time", "ts_", "_at", "last_", "first_", "recent", "future")


def dataset_overview(events: DataFrame) -> DataFrame:
    """Rows, columns and distinct non-NULL users of the raw log."""
    return events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(events.columns)).cast("int").alias("n_columns"),
        F.count_distinct(USER).alias("n_users"),
    )


def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value")


def _column_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _ord int")


def describe_numeric(events: DataFrame, columns: Sequence[str] = NUMERIC_EVENT_COLUMNS, parts: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max per column."""
    long = _unpivot(events, columns).where(F.col("value").isNotNull())
    base = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, ["column"], "value", QUARTILES, parts=parts)
    return _finish_describe(events, columns, base.join(quart.withColumnRenamed("quantiles", "_q"), "column", "left"))


def describe_numeric_approx(events: DataFrame, columns: Sequence[str] = NUMERIC_EVENT_COLUMNS) -> DataFrame:
    """As :func:`describe_numeric` with quartiles from a bounded sketch (rank error <= 1e-4)."""
    long = _unpivot(events, columns).where(F.col("value").isNotNull())
    base = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES), 10_000).alias("_q"),
    )
    return _finish_describe(events, columns, base)


def _finish_describe(events: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    out = _column_list(events, columns).join(stats, "column", "left")
    return out.orderBy("_ord").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        "max",
    )


def missing_values(df: DataFrame, nan_columns: Sequence[str] = ("length",)) -> DataFrame:
    """NULL count per column (plus NaN where floating), only columns that have any."""
    checks = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in nan_columns:
            miss = miss | F.isnan(F.col(c))
        checks.append(F.count_if(miss).alias(c))
    counts = df.agg(*checks)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("n_missing")) for c in df.columns]
    return (
        counts.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p.column", "_p.n_missing")
        .where(F.col("n_missing") > 0)
    )


def level_distribution(events: DataFrame) -> DataFrame:
    """Events and share per exact non-NULL level value."""
    counts = events.where(F.col("level").isNotNull()).groupBy("level").agg(F.count(F.lit(1)).alias("n_events"))
    # One row per level value, so the total is taken over a small table.
    total = F.sum("n_events").over(Window.partitionBy())
    return counts.select("level", "n_events", (F.col("n_events") / total).alias("share"))


def user_level_history(events: DataFrame) -> DataFrame:
    """First and last level (by time, text order breaking ties) and distinct levels per user."""
    level = F.col("level")
    key = F.when(level.isNotNull(), F.struct(F.col("ts"), level))
    return (
        events.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.min_by(level, key).alias("first_level"),
            F.max_by(level, key).alias("last_level"),
            F.count_distinct(level).alias("n_levels"),
        )
    )


def level_changers(history: DataFrame) -> DataFrame:
    agg = history.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("n_levels") > 1).alias("n_changers"),
    )
    return agg.select(
        "n_users",
        "n_changers",
        F.try_divide(100.0 * F.col("n_changers"), F.col("n_users").cast("double")).alias("pct_changers"),
    )


def correlation_matrix(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS + (LABEL,)) -> DataFrame:
    """Pearson r for every ordered pair of columns; NULL when either is constant.

    MLlib's ``Correlation`` computes the whole matrix with one tree
    aggregate over dense vectors (centred, two-pass covariance); only the
    ``d x d`` matrix and each column's min and max reach the driver. The
    matrix is symmetric, so r(a, b) and r(b, a) are the same number.
    """
    cols = list(columns)
    spark = table.sparkSession
    complete = table.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop().persist()
    try:
        ranges = complete.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                              *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
                              F.count(F.lit(1)).alias("n")).first()
        n = ranges["n"] if ranges else 0
        varies = [n >= 2 and ranges[f"lo{i}"] != ranges[f"hi{i}"] for i in range(len(cols))]
        if n >= 2:
            vectors = complete.select(array_to_vector(F.array(*[F.col(c) for c in cols])).alias("_v"))
            matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
        else:
            matrix = None
    finally:
        complete.unpersist()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if varies[i] and varies[j]:
                r = 1.0 if i == j else float(matrix[min(i, j)][max(i, j)])
                if math.isnan(r):
                    r = None
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


def _with_order(df: DataFrame, col: str, columns: Sequence[str], out: str) -> DataFrame:
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return df.withColumn(out, F.element_at(order, F.col(col)))


def collinear_pairs(matrix: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS + (LABEL,), threshold: float = 0.8) -> DataFrame:
    m = _with_order(_with_order(matrix, "feature_a", columns, "_ia"), "feature_b", columns, "_ib")
    return m.where(
        (F.col("_ia") < F.col("_ib")) & F.col("r").isNotNull() & ~F.isnan("r") & (F.abs("r") > threshold)
    ).select("feature_a", "feature_b", "r")


def top_churn_correlations(matrix: DataFrame, k: int = 10, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    m = matrix.where((F.col("feature_b") == LABEL) & (F.col("feature_a") != LABEL))
    m = _with_order(m, "feature_a", columns, "_ord")
    # At most one row per feature, so the ranking runs over a tiny table.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("_ord").asc())
    return (
        m.select(F.row_number().over(w).cast("int").alias("rank"), F.col("feature_a").alias("feature"), F.abs("r").alias("abs_r"))
        .where(F.col("rank") <= k)
    )


def leakage_audit(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, threshold: float = 0.99) -> DataFrame:
    """Advisory findings: near-duplicate feature pairs and time-suggestive names."""
    matrix = correlation_matrix(train, columns)
    high = collinear_pairs(matrix, columns, threshold).select(
        F.lit("high_correlation").alias("kind"), "feature_a", "feature_b", "r"
    )
    spark = train.sparkSession
    flagged = [c for c in columns if any(p in c.lower() for p in SUSPICIOUS_NAME_PARTS)]
    names = spark.createDataFrame(
        [("suspicious_name", c, None, None) for c in flagged],
        "kind string, feature_a string, feature_b string, r double",
    )
    return high.unionByName(names)


def top_pages(events: DataFrame, k: int = 15) -> DataFrame:
    """Most visited exact page values, with the number of distinct pages."""
    counts = events.where(F.col("page").isNotNull()).groupBy("page").agg(F.count(F.lit(1)).alias("n_events"))
    # One row per distinct page: the ranking window runs over the small count table.
    w = Window.orderBy(F.col("n_events").desc(), F.col("page").asc())
    ranked = counts.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "page",
        "n_events",
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_distinct_pages"),
    )
    return ranked.where(F.col("rank") <= k)


def preview_rows(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``userId`` (code-point order)."""
    return table.orderBy(F.col(USER).asc()).limit(n)


def profile_report(events: DataFrame, table: DataFrame) -> DataFrame:
    """Long-format profile of the log and the labelled table.

    Rows ``(section, item, metric, value)`` gather the overview, numeric
    statistics, missing values, pages, levels, class balance and the
    strongest correlations with churn.
    """
    def long(df: DataFrame, section: str, item_col: str | None, metrics: Sequence[str]) -> DataFrame:
        item = F.col(item_col).cast("string") if item_col else F.lit(section)
        pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(F.array(*pairs)).alias("_m")).select(
            "section", "item", "_m.metric", "_m.value"
        )

    parts = [
        long(dataset_overview(events), "overview", None, ["n_rows", "n_columns", "n_users"]),
        long(describe_numeric_approx(events), "numeric", "column", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(missing_values(events), "missing", "column", ["n_missing"]),
        long(top_pages(events), "pages", "page", ["rank", "n_events", "n_distinct_pages"]),
        long(level_distribution(events), "levels", "level", ["n_events", "share"]),
        long(level_changers(user_level_history(events)), "level_changes", None, ["n_users", "n_changers", "pct_changers"]),
        long(churn_summary(table), "class_balance", None, ["n_users", "n_churned", "n_active", "churn_rate", "balance_ratio"]),
        long(top_churn_correlations(correlation_matrix(table)), "churn_correlation", "feature", ["rank", "abs_r"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used as test oracles.


_MODEL_ORDER = "[" + ", ".join(f"'{c}'" for c in FEATURE_COLUMNS + (LABEL,)) + "]"

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, CAST(16 AS INTEGER) AS n_columns, count(DISTINCT userId) AS n_users
FROM listen_events
"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max
FROM listen_events"""
    for c in NUMERIC_EVENT_COLUMNS
)

MISSING_VALUES_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL{' OR isnan("length")' if c == 'length' else ''}) AS n_missing FROM listen_events"""
        for c in EVENT_COLUMNS
    )
    + "\n) WHERE n_missing > 0"
)

LEVEL_DISTRIBUTION_SQL = """
SELECT level, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share
FROM listen_events WHERE level IS NOT NULL GROUP BY level
"""

USER_LEVEL_HISTORY_SQL = """
WITH t AS (
  SELECT userId, level, ts,
         min(ts) FILTER (WHERE level IS NOT NULL) OVER (PARTITION BY userId) AS mn,
         max(ts) FILTER (WHERE level IS NOT NULL) OVER (PARTITION BY userId) AS mx
  FROM listen_events WHERE userId IS NOT NULL)
SELECT userId,
       min(level) FILTER (WHERE ts = mn AND level IS NOT NULL) AS first_level,
       max(level) FILTER (WHERE ts = mx AND level IS NOT NULL) AS last_level,
       count(DISTINCT level) AS n_levels
FROM t GROUP BY userId
"""

LEVEL_CHANGERS_SQL = f"""
WITH h AS ({USER_LEVEL_HISTORY_SQL})
SELECT count(*) AS n_users, count(*) FILTER (WHERE n_levels > 1) AS n_changers,
       100.0 * (count(*) FILTER (WHERE n_levels > 1)) / nullif(count(*), 0) AS pct_changers
FROM h
"""

_DOUBLE_COLS = ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURE_COLUMNS + (LABEL,))
_UNPIVOT_COLS = ", ".join(FEATURE_COLUMNS + (LABEL,))


def _correlation_sql(table_sql: str) -> str:
    return f"""
WITH t AS ({table_sql}),
     d AS (SELECT row_number() OVER () AS rid, {_DOUBLE_COLS} FROM t),
     long AS (UNPIVOT d ON {_UNPIVOT_COLS} INTO NAME f VALUE v)
SELECT a.f AS feature_a, b.f AS feature_b,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM long a JOIN long b USING (rid)
GROUP BY a.f, b.f
"""


CORRELATION_MATRIX_SQL = _correlation_sql(BUILD_TRAINING_TABLE_SQL)

COLLINEAR_PAIRS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT feature_a, feature_b, r FROM m
WHERE list_position({_MODEL_ORDER}, feature_a) < list_position({_MODEL_ORDER}, feature_b)
  AND r IS NOT NULL AND abs(r) > 0.8
"""

TOP_CHURN_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, list_position({_MODEL_ORDER}, feature_a)) AS INTEGER) AS rank,
       feature_a AS feature, abs(r) AS abs_r
FROM m WHERE feature_b = 'churn' AND feature_a <> 'churn'
QUALIFY rank <= 10
"""

TOP_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page) AS INTEGER) AS rank, page,
       count(*) AS n_events, count(*) OVER () AS n_distinct_pages
FROM listen_events WHERE page IS NOT NULL GROUP BY page
QUALIFY rank <= 15
"""

PREVIEW_ROWS_SQL = f"""
WITH t AS ({BUILD_TRAINING_TABLE_SQL})
SELECT * FROM t ORDER BY userId LIMIT 5
"""

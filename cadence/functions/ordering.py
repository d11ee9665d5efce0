"""Distributed ranks, running sums and exact quantiles.

A window over a whole table, or over a handful of models or columns, would run
in a single task. Here Spark first deals the rows to ranges of their order;
each range is totalled, and the totals of the ranges before it are all that a
row needs beside its own range. The dealt rows are written once, so that every
later step sees the same ranges. Only totals, one row per range and group, are
ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir

#: Approximate quantiles are off by at most one row in so many.
SKETCH_ACCURACY = 10_000
#: Share of rows on each side of a quantile that is sorted to find it; in groups of up to so many rows, all are.
MARGIN, SMALL_GROUP = 0.002, 1_000


def in_ranges(df: DataFrame, keys: Sequence[str], parts: int | None = None) -> DataFrame:
    """Deal rows to ranges of ``keys`` and add each one's number as ``_part``.

    Spark picks the number of ranges by size unless ``parts`` is given.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(parts, *keys) if parts else df.repartitionByRange(*keys)
    return dealt.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
    parts: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` for each ``c``: the sum over rows ordered before (and, if
    ``inclusive``, at) the current row within ``group_cols``.

    ``order_col`` should be unique within a group (aggregate ties first) so
    that tied values form one step.
    """
    groups = list(group_cols)
    ranged = in_ranges(df, [*groups, order_col], parts)

    def before(keys: list[str], order: str, last: int) -> Window:
        by = F.col(order).desc() if descending else F.col(order).asc()
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, last)

    totals = ranged.groupBy(*groups, "_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    earlier = before(groups, "_part", -1)
    offsets = totals.select(*groups, "_part", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    within = before([*groups, "_part"], order_col, 0 if inclusive else -1)
    sums = [(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"cum_{c}") for c in sum_cols]
    return ranged.join(offsets, [*groups, "_part"]).select(*df.columns, *sums)


def _position(q: float | Column) -> Column:
    """Where quantile ``q`` of ``_n`` ordered values lies; whole positions stay whole, as 0.7 * 90 = 63."""
    return F.round((F.col("_n") - 1) * q, 9)


def _near_quantiles(rows: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    """Value counts (``_v``, ``_w``) that are exact near the wanted quantiles and lumped together between them.

    A sketch gives a narrow range of values around each quantile that surely
    holds it. Values in a range are counted one by one, all others only by the
    gap they lie in.
    """
    sides = [min(max(q + side, 0.0), 1.0) for q in probs for side in (-MARGIN, MARGIN)]
    # One small row for each group.
    edges = rows.groupBy(*groups).agg(
        F.percentile_approx("_v", sides, SKETCH_ACCURACY).alias("_edges"), (F.count(F.lit(1)) <= SMALL_GROUP).alias("_small")
    )
    v, e = F.col("_v"), F.col("_edges")
    wanted = F.col("_small")
    for i in range(len(probs)):
        wanted = wanted | ((v >= e[2 * i]) & (v <= e[2 * i + 1]))
    gap = F.size(F.filter(e, lambda edge: edge < v))
    near = rows.join(F.broadcast(edges), groups).select(*groups, "_v", F.when(wanted, v).alias("_own"), F.when(~wanted, gap).alias("_gap"))
    return near.groupBy(*groups, "_own", "_gap").agg(F.max("_v").alias("_v"), F.count(F.lit(1)).alias("_w")).drop("_own", "_gap")


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float], parts: int | None = None
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at ``(count - 1) * q``.

    NULL values are ignored. Returns ``group_cols`` plus ``quantiles``
    (array<double>, one per ``probs``); groups with no values are absent. Only
    values close to a quantile are ever sorted.
    """
    groups = list(group_cols)
    if not groups:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, probs, parts).drop("_all")
    rows = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).cast("double").alias("_v"))
    cum = running_sums(_near_quantiles(rows, groups, probs), groups, "_v", ["_w"], parts=parts)
    totals = cum.groupBy(*groups).agg(F.max("cum__w").alias("_n"))
    # The values at the whole positions below and above each quantile's own position.
    targets = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(q).alias("q"), side(_position(q)).alias("k"), F.lit(hi).alias("hi"))
          for i, q in enumerate(probs) for hi, side in enumerate((F.floor, F.ceil))]
    )
    start = F.col("cum__w") - F.col("_w")
    hits = cum.join(F.broadcast(totals.withColumn("_targets", targets)), groups).select(
        *groups, "_v", "_n", F.explode(F.filter("_targets", lambda t: (start <= t["k"]) & (t["k"] < F.col("cum__w")))).alias("_t")
    )
    per_q = hits.groupBy(*groups, F.col("_t.i").alias("i"), F.col("_t.q").alias("q")).agg(
        F.max(F.when(F.col("_t.hi") == 0, F.col("_v"))).alias("lo_v"),
        F.max(F.when(F.col("_t.hi") == 1, F.col("_v"))).alias("hi_v"),
        F.first("_n").alias("_n"),
    )
    pos = _position(F.col("q"))
    value = F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * (pos - F.floor(pos))
    return per_q.groupBy(*groups).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("i"), value.alias("v")))), lambda s: s["v"]).alias("quantiles")
    )


def global_positions(df: DataFrame, order_col: str, parts: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_pos``, the 0-based position of each row in ``order_col`` order
    (text compared by code point), and return the total row count.

    Ties get distinct positions in an unspecified order.
    """
    ranked = running_sums(df.withColumn("_one", F.lit(1)), [], order_col, ["_one"], parts=parts)
    return ranked.select(*df.columns, (F.col("cum__one") - 1).cast("bigint").alias("_pos")), ranked.count()

"""Quality rules: two fixed limits, then boosted trees over the text's counts.

Trees learn where limits lie and how they combine. For counts that can only speak
against a text, such as repeated words, they are held to one direction: more of it
never raises the score. All trees are kept in flat arrays, so a whole batch of
documents walks down every tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.storage import saved
from cadence.llm.text_stats import COUNTS, FEATURES, count_texts, features, labelled_sample
from cadence.sources.tables import read_table

#: Labelled documents that the trees are fitted on at most.
SAMPLE = 20_000
TREES, DEPTH, RATE, BINS = 40, 3, 0.3, 64
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: feature and limit of each inner node, value of each leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray, least_rows: int = 20) -> Trees:
    """Fit by second-order boosting; ``direction`` is -1, 0 or 1 for each feature.

    A split that would break a feature's direction is not made, and the middle
    of its two values bounds all values below it. One class only gives no trees.
    """
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    if len(set(y)) < 2:
        return Trees(1.0 if len(y) == 0 or y[0] else -1.0, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    base = float(np.log(y.mean() / (1 - y.mean())))
    score, grown = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, limit, value = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(leaves)
        todo = [(0, np.arange(len(y)), -np.inf, np.inf)]
        while todo:
            node, rows, low, high = todo.pop()
            best = lambda g, h: np.clip(g / (h + 1), low, high)
            own = best(slope[rows].sum(), bend[rows].sum())
            if node >= inner:
                value[node - inner] = RATE * own
                score[rows] += RATE * own
                continue
            most, split = 1e-3, None
            for f, sign in enumerate(direction):
                g, h, n = (np.bincount(binned[rows, f], w, len(edges[f]) + 1).cumsum() for w in (slope[rows], bend[rows], None))
                left, right = best(g, h), best(g[-1] - g, h[-1] - h)
                worth = lambda v, g, h: g * v - (h + 1) * v * v / 2
                gain = worth(left, g, h) + worth(right, g[-1] - g, h[-1] - h) - worth(own, g[-1], h[-1])
                gain[(n < least_rows) | (n[-1] - n < least_rows) | (sign * (right - left) < 0)] = 0
                at = int(gain[:-1].argmax()) if len(gain) > 1 else 0
                if len(gain) > 1 and gain[at] > most:
                    most, split = gain[at], (f, at, left[at], right[at], sign)
            if split is None:  # all rows go left, down to one leaf
                todo.append((2 * node + 1, rows, low, high))
                continue
            f, at, left, right, sign = split
            feature[node], limit[node] = f, edges[f][at]
            goes_left, middle = binned[rows, f] <= at, (left + right) / 2
            lows, highs = {0: ((low, low), (high, high)), 1: ((low, middle), (middle, high)), -1: ((middle, low), (high, middle))}[int(sign)]
            todo.append((2 * node + 1, rows[goes_left], lows[0], highs[0]))
            todo.append((2 * node + 2, rows[~goes_left], lows[1], highs[1]))
        grown.append((feature, limit, value))
    return Trees(base, *map(np.stack, zip(*grown)))


def apply_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Counts and verdict for every whole text of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or more than half of them inside
    repeated three-word windows. ``kept``: not failed, and the trees fitted on
    ``labels`` (doc_id, quality) score the text at least ``LEAST_SCORE``. Null
    and empty texts have no words, so they fail.
    """
    counted = saved(count_texts(docs), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    x, y = labelled_sample(counted.where(~failed), labels, sample)
    shared = docs.sparkSession.sparkContext.broadcast(fit_trees(x, y, np.array(list(FEATURES.values()))))
    shown = ["doc_id", *COUNTS[:5]]

    def score(batches):
        for batch in batches:
            odds = shared.value.log_odds(features(batch))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in shown), pa.array(1 / (1 + np.exp(-odds)))], [*shown, "score"])

    scored = counted.mapInArrow(score, ", ".join(f"{c} long" for c in shown) + ", score double")
    return scored.select(*shown, failed.alias("base_failed"), (~failed & (F.col("score") >= LEAST_SCORE)).alias("kept"), "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to the folder's ``documents``, with trees fitted on its ``labels``."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

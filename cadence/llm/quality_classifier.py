"""Quality classifier that weighs a document's text together with the site it comes from.

The text gives a first probability of good quality. The labels of a site's
documents then tell how far they are better or worse than their texts suggest.
A host or path with few labels proves little. So each host's shift is drawn
towards none, and each path's towards its host's, the more the fewer labels it
has (empirical Bayes). The path's shift is added to the odds of its documents.

Toxic texts can be well written, so their words are judged apart: words and
stems that labelled toxic texts use and others do not. A good site does not excuse them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cadence.llm.storage import saved
from cadence.llm.text_stats import COUNTS, FEATURES, count_texts, features, known_labels, labelled_sample, sampled_labels, word_stems
from cadence.sources.tables import read_table

#: Labelled documents that the text model is fitted on at most.
SAMPLE = 20_000
#: Labelled documents that toxic words are learnt from at most.
TOXIC_SAMPLE = 10_000
#: A toxic word occurs in at least this many toxic texts, and in this many times more of them than of others.
_LEAST_TOXIC, _MORE_TOXIC = 5, 20
_MARKS = 3
#: Log odds of one text are held within this range, so that a site's record can still count.
_MOST_ODDS = 8.0
LEAST_QUALITY = 0.5


@dataclass(frozen=True)
class TextModel:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale]) @ self.weights, -_MOST_ODDS, _MOST_ODDS)


def fit_text_model(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> TextModel:
    """Fit by Newton steps. With one class only, or no rows, every text gets even odds or better."""
    if len(set(y)) < 2:
        return TextModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES) + 1))
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    z, w = np.column_stack([np.ones(len(x)), (x - mean) / scale]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), z.T @ (y - p) - ridge * w)
    return TextModel(mean, scale, w)


def telling_words(words: pa.ListArray, toxic: np.ndarray) -> frozenset[bytes]:
    """Words that set toxic texts apart, from the distinct ``words`` (or stems) of each text.

    The word that marks most toxic texts is taken first. A text that has
    ``_MARKS`` of the words taken is laid aside, so that words which merely
    accompany them, as in near copies, are not learnt.
    """
    if not len(words):
        return frozenset()
    coded = words.flatten().dictionary_encode()
    word, text = coded.indices.to_numpy(), np.repeat(np.arange(len(words), dtype=np.int32), np.diff(words.offsets.to_numpy()))
    others = np.bincount(word[~toxic[text]], minlength=len(coded.dictionary))
    wanted, found = np.where(toxic, _MARKS, 0), []
    while len(word):
        marked = np.bincount(word[wanted[text] > 0], minlength=len(others))
        marked[found] = 0
        marked[marked < _MORE_TOXIC * others] = 0
        best = int(marked.argmax())
        if marked[best] < _LEAST_TOXIC:
            break
        found.append(best)
        wanted[text[word == best]] -= 1
    return frozenset(coded.dictionary[k].as_py() for k in found)


def toxic_words(docs: DataFrame, labels: DataFrame, sample: int = TOXIC_SAMPLE) -> frozenset[bytes]:
    """Learn toxic words from ``labels`` (doc_id, toxic 0 or 1); copies of a text count once."""

    def scan(batches):
        for batch in batches:
            words = pa.array([list(word_stems(t)) for t in batch["text"].to_pylist()], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["copy"], words], ["toxic", "copy", "words"])

    text = F.col("text").cast("string")
    known = docs.select("doc_id", text.alias("text")).join(sampled_labels(labels, "toxic", sample), "doc_id")
    known = known.select(F.col("toxic").cast("int"), F.xxhash64("text").alias("copy"), "text")
    rows = known.mapInArrow(scan, "toxic int, copy long, words array<binary>").toArrow().combine_chunks()
    _, first = np.unique(rows["copy"].to_numpy(), return_index=True)
    rows = rows.take(pa.array(first)).combine_chunks()
    if not len(rows):
        return frozenset()
    return telling_words(rows["words"].chunk(0), rows["toxic"].to_numpy() == 1)


def _shift(groups: DataFrame) -> Column:
    """How far the labels of each group move its odds, given the groups' ``surplus`` and ``chance``.

    ``surplus`` is the number of good documents beyond what is expected, and
    ``chance`` its variance if groups did not differ. What the surpluses vary
    beyond that tells how much groups do differ, and so how far to trust one.
    """
    row = groups.agg(F.sum(F.col("surplus") ** 2 - F.col("chance")).alias("excess"), F.sum(F.col("chance") ** 2).alias("scale")).first()
    if not row["scale"] or row["excess"] <= 0:
        return F.lit(0.0)
    return F.col("surplus") / (F.col("chance") + row["scale"] / row["excess"])


def site_shifts(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(host, host_shift) and (host, path, path_shift) from labelled rows of host, path, text_quality and quality."""
    p = F.col("text_quality")
    paths = known.groupBy("host", "path").agg(F.sum(F.col("quality") - p).alias("surplus"), F.sum(p * (1 - p)).alias("chance"))
    paths = saved(paths, "labelled-paths")
    hosts = paths.groupBy("host").agg(F.sum("surplus").alias("surplus"), F.sum("chance").alias("chance"))
    hosts = hosts.select("host", _within_range(_shift(hosts)).alias("host_shift"))
    paths = paths.join(hosts, "host").withColumn("surplus", F.col("surplus") - F.col("chance") * F.col("host_shift"))
    return hosts, paths.select("host", "path", _within_range(F.col("host_shift") + _shift(paths)).alias("path_shift"))


def _within_range(odds: Column) -> Column:
    return F.greatest(F.lit(-_MOST_ODDS), F.least(F.lit(_MOST_ODDS), odds))


def judge_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, sample: int = SAMPLE) -> DataFrame:
    """Probability of good quality for every row of ``docs``, which needs doc_id, text and two site columns.

    ``labels`` (doc_id, quality 0 or 1, toxic 0 or 1) teach the text model and
    the toxic words, and all of them the sites. Returns doc_id, host, path,
    text_quality, site_shift (what the site adds to the log odds), quality, toxic
    and kept: quality at least ``LEAST_QUALITY`` and not toxic. Null hosts and
    paths form one group each. A path without labels counts as its host does.
    Texts without words are judged like others, by their counts.
    """
    sites = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    counted = saved(count_texts(sites, "host", "path", listed=toxic_words(docs, labels)), "text-counts")
    shared = docs.sparkSession.sparkContext.broadcast(fit_text_model(*labelled_sample(counted, labels, sample)))
    shown = ["doc_id", "host", "path", "n_listed"]

    def score(batches):
        for batch in batches:
            odds = pa.array(shared.value.log_odds(features(batch)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in shown), odds], [*shown, "odds"])

    scored = counted.select(*shown, *COUNTS).mapInArrow(score, "doc_id long, host string, path string, n_listed long, odds double")
    scored = scored.withColumn("text_quality", 1 / (1 + F.exp(-F.col("odds"))))
    hosts, paths = site_shifts(scored.join(known_labels(labels, "quality"), "doc_id"))
    shift = F.coalesce("path_shift", "host_shift", F.lit(0.0))
    judged = scored.join(hosts, "host", "left").join(paths, ["host", "path"], "left").withColumn("site_shift", shift)
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-(F.col("odds") + F.col("site_shift")))))
    toxic = F.col("n_listed") > 0
    kept = (F.col("quality") >= LEAST_QUALITY) & ~toxic
    return judged.select("doc_id", "host", "path", "text_quality", "site_shift", "quality", toxic.alias("toxic"), kept.alias("kept"))


def judge_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge a table of documents whose sites are its ``source`` and, within it, ``lang``."""
    return judge_quality(docs, labels, "source", "lang")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the folder's ``documents`` by its ``labels``."""
    return judge_table(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

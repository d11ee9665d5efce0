"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text's vector is the mean embedding of the 2- to 4-byte pieces of its lower-case
words. As the softmax is linear in that mean, scoring a text takes one count of its
pieces and one product with the table of class scores.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.sources.tables import read_table

BUCKETS, WIDTH = 8192, 16
#: Texts per language that the model is fitted on; the only rows it learns from.
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
#: Bytes that end a word: all of ASCII but letters.
_ENDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often the pieces of each bucket occur in a text; None for a text without a letter."""
    if not text or not any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text)):
        return None
    data = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_ENDS) + b"    "
    codes = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    inside = np.frombuffer(data, np.uint8) != 32
    counts = np.zeros(BUCKETS, np.int64)
    # A piece may begin or end with the mark of a word's end, but holds none inside.
    middles = (inside[:-3] | inside[1:-2], inside[1:-2], inside[1:-2] & inside[2:-1])
    for size, middle in zip((2, 3, 4), middles):
        piece = codes & np.uint32((1 << 8 * size) - 1) if size < 4 else codes
        hashed = (piece * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(32 - 13)
        counts += np.bincount(hashed[middle], minlength=BUCKETS)
    return counts


class LanguageModel:
    """Class scores by subword, a temperature that makes them probabilities, and the least score to trust."""

    def __init__(self, languages: list[str], scores: np.ndarray, bias: np.ndarray, temperature: float, least: float):
        self.languages, self.scores, self.bias = languages, scores, bias
        self.temperature, self.least = temperature, least

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = subword_counts(text)
        if counts is None:
            return UNKNOWN, 0.0
        odds = (counts @ self.scores / counts.sum() + self.bias) / self.temperature
        odds = np.exp(odds - odds.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _fit(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 30, rate: float = 20.0, batch: int = 32):
    """Stochastic gradient descent on the embeddings and the softmax together."""
    random = np.random.default_rng(7)
    embed = random.normal(0, 0.1, (x.shape[1], WIDTH)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (WIDTH, classes)).astype(np.float32), np.zeros(classes, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(x)), max(len(x) // batch, 1)):
            mean = x[rows] @ embed
            scores = mean @ weights + bias
            wrong = np.exp(scores - scores.max(1, keepdims=True))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= len(rows)
            back = wrong @ weights.T
            weights -= step / 20 * mean.T @ wrong
            bias -= step / 20 * wrong.sum(0)
            embed -= step * x[rows].T @ back
    return embed @ weights, bias


def _temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the scores under which held-back texts are likeliest."""
    def loss(t):
        z = scores / t
        z = z - z.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(1)) - z[np.arange(len(y)), y]))

    return min((2.0**k for k in np.arange(-6, 6.1, 0.25)), key=loss)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a repeatable sample of ``labelled`` (doc_id, text, lang), about ``per_language`` texts of each.

    A fifth of the sample is held back to set the temperature and the least
    score at which 99 in 100 predictions are right. None without usable rows.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(per_language / n, 1.0))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def count(batches):
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                counts = subword_counts(text)
                out.append(None if counts is None else (counts / counts.sum()).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(out, pa.binary())], ["doc_id", "lang", "shares"])

    sample = rows.where(draw < share[F.col("lang")]).mapInArrow(count, "doc_id long, lang string, shares binary")
    got = sorted((r for r in sample.collect() if r["shares"]), key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["lang"]))
    if not got:
        return None
    languages = sorted({r["lang"] for r in got})
    x = np.stack([np.frombuffer(r["shares"], "<f4") for r in got])
    y = np.array([languages.index(r["lang"]) for r in got])
    held = np.arange(len(x)) % 5 == 4
    scores, bias = _fit(x[~held], y[~held], len(languages))
    temperature, least = 1.0, 0.0
    if held.any():
        own = x[held] @ scores + bias
        temperature = _temperature(own, y[held])
        odds = np.exp((own - own.max(1, keepdims=True)) / temperature)
        best, right = (odds / odds.sum(1, keepdims=True)).max(1), own.argmax(1) == y[held]
        order = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(order) + 1))
        least = float(best[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, scores.astype(np.float64), bias.astype(np.float64), temperature, least)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every whole text of ``docs`` (doc_id, text).

    Null texts and texts without a letter are ``und`` with score 0. ``accepted``
    is false where the score is below the model's calibrated least score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = shared.value
        for batch in batches:
            found = [model.predict(t) if model else (UNKNOWN, 0.0) for t in batch["text"].to_pylist()]
            lang, score = [f[0] for f in found], [f[1] for f in found]
            accepted = [model is not None and l != UNKNOWN and s >= model.least for l, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of the folder's ``documents``, learning from three of four checksum classes."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")

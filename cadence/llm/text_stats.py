"""Counts that describe a document's text, for rules and models of quality."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_STEM_BYTES = (5, 7)
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
    "n_upper", "n_digits", "n_exclaims", "n_same_next", "n_distinct",
)
_SPACE, _SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``, over the whole text; a null text has none.

    Words end at ASCII white space. n_dup_lines counts lines with a word that
    equal an earlier line; n_repeat_words the words inside any three-word window
    that occurs twice or more, first occurrences included.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeats = 0
    if len(seen := set(windows)) < len(windows):
        often = {w for w, n in Counter(windows).items() if n > 1}
        starts = np.fromiter(map(often.__contains__, windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(windows)] |= starts
        repeats = int(covered.sum())
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        len(lines),
        len(data) - len(data.translate(None, _UPPER)),
        len(data) - len(data.translate(None, _DIGITS)),
        text.count("!"),
        sum(map(eq, words, words[1:])),
        len(set(words)),
    )


def word_stems(text: str | None) -> set[bytes]:
    """The distinct words of a text and their beginnings, which inflected forms share, in UTF-8.

    A to Z are in lower case, and every other ASCII character ends a word.
    """
    words = set((text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    return words.union(*({word[:size] for word in words} for size in _STEM_BYTES))


def count_texts(docs: DataFrame, *carried: str, listed: frozenset[bytes] = frozenset()) -> DataFrame:
    """doc_id, the ``carried`` columns as strings, ``COUNTS`` and ``n_listed``, for every row of ``docs``.

    ``n_listed`` says how many of the ``listed`` word stems a text has.
    """
    names = ["doc_id", *carried, *COUNTS, "n_listed"]

    def scan(batches):
        for batch in batches:
            rows = [(*text_counts(t), len(listed & word_stems(t)) if listed else 0) for t in batch["text"].to_pylist()]
            if rows:
                counts = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[: 1 + len(carried)]), *counts], names)

    fields = ["doc_id long", *(f"`{c}` string" for c in carried), *(f"{c} long" for c in (*COUNTS, "n_listed"))]
    chosen = [F.col("doc_id").cast("long"), F.col("text").cast("string"), *(F.col(c).cast("string") for c in carried)]
    return docs.select(*chosen).mapInArrow(scan, ", ".join(fields))


#: What models see of a text, whatever its length; the sign says how quality may change as the value grows.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
    "upper": 0, "digits": 0, "exclaims": -1, "same_next": -1, "distinct": 0,
}


def features(batch) -> np.ndarray:
    """One row of ``FEATURES`` per row of a batch or table that has ``COUNTS``."""
    c = {name: np.asarray(batch[name].to_numpy(), float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
            c["n_upper"] / chars, c["n_digits"] / chars, c["n_exclaims"] / words, c["n_same_next"] / words, c["n_distinct"] / words,
        ],
        axis=1,
    )


def known_labels(labels: DataFrame, kind: str) -> DataFrame:
    """doc_id and the 0/1 label ``kind`` of every document that has one; of several the lower counts."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(kind).isin(0, 1)).groupBy("doc_id").agg(F.min(kind).alias(kind))


def sampled_labels(labels: DataFrame, kind: str, most: int) -> DataFrame:
    """The known labels of about ``most`` documents at most, chosen by a hash of doc_id."""
    known = known_labels(labels, kind)
    share = min(1.0, most / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def labelled_sample(counted: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 quality of about ``most`` labelled rows at most."""
    table = counted.join(sampled_labels(labels, "quality", most), "doc_id").select("doc_id", *COUNTS, "quality").toArrow().sort_by("doc_id")
    return features(table), table["quality"].to_numpy().astype(float)

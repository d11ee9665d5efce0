"""Ranked lexical search: the best documents for each of many queries, by exact integer scores.

All queries are known before the documents are read, so one pass keeps postings
of searched terms only, in shards of neighbouring documents. For terms that are
searched together, each shard also keeps how much a document can gain from both
(their intersection's joint maximum), which is less than the sum of what each
term can give. With these bounds most postings of common terms are never added
up: a document that could not reach the best ones is dropped early.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cadence.llm.storage import saved
from cadence.sources.tables import read_table

_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLD = bytes.maketrans(_BREAKS + _LETTERS, b" " * len(_BREAKS) + _LETTERS.lower())
#: Words in one shard, and bytes of queries that are searched in one pass over the documents.
SHARD_WORDS, QUERY_BYTES = 1 << 22, 1 << 23


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Queries:
    """Queries as numbers of their distinct terms, and the pairs of terms whose joint maxima are kept."""

    vocabulary: dict[bytes, int]
    terms: list[list[int]]
    pairs: dict[tuple[int, int], int]
    units: list[list[tuple[int, ...]]]

    @classmethod
    def of(cls, texts: list[list[str | None]]) -> "Queries":
        vocabulary: dict[bytes, int] = {}
        terms = [sorted({vocabulary.setdefault(t, len(vocabulary)) for text in query for t in terms_of(text)}) for query in texts]
        return cls(vocabulary, terms, {}, [])

    def pair_up(self, frequency: np.ndarray) -> None:
        """Pair the terms of each query by frequency: common terms have long lists and gain most from a tight bound."""
        for terms in self.terms:
            order = sorted(terms, key=lambda t: (-frequency[t], t))
            self.units.append([tuple(order[k : k + 2]) for k in range(0, len(order), 2)])
            for unit in self.units[-1]:
                if len(unit) == 2:
                    self.pairs.setdefault(unit, len(self.pairs))


def find_postings(docs: DataFrame, queries, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Shards of documents: ids, word counts, and for each searched term the documents that hold it and how often.

    Documents in a shard are in the order of their rows; lists are packed as
    little-endian integers, one term's after the other's.
    """

    def scan(batches):
        get = queries.value.vocabulary.get
        ids, found, size = [], [], 0

        def shard():
            lengths = np.array([len(f) for f in found], np.int64)
            term = np.concatenate(found)
            row = np.repeat(np.arange(len(found)), lengths)[term >= 0]
            keys, times = np.unique(term[term >= 0].astype(np.int64) * len(found) + row, return_counts=True)
            terms, sizes = np.unique(keys // len(found), return_counts=True)
            columns = {
                "doc_ids": ids,
                "lengths": lengths.tobytes(),
                "terms": terms.tolist(),
                "sizes": sizes.tolist(),
                "rows": (keys % len(found)).astype("<i4").tobytes(),
                "times": times.astype("<i4").tobytes(),
                "n_docs": int((lengths > 0).sum()),
                "n_words": int(lengths.sum()),
            }
            return pa.RecordBatch.from_pylist([columns], schema=kinds)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms_of(text.as_py())
                ids.append(doc_id)
                found.append(np.fromiter(map(get, words, repeat(-1)), np.int32, len(words)))
                size += len(words) + 1
                if size > shard_words:
                    yield shard()
                    ids, found, size = [], [], 0
        if ids:
            yield shard()

    numbers = pa.list_(pa.int64())
    kinds = pa.schema(
        [("doc_ids", numbers), ("lengths", pa.binary()), ("terms", numbers), ("sizes", numbers)]
        + [("rows", pa.binary()), ("times", pa.binary()), ("n_docs", pa.int64()), ("n_words", pa.int64())]
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan,
        "doc_ids array<long>, lengths binary, terms array<long>, sizes array<long>, rows binary, times binary, n_docs long, n_words long",
    )


def _lists(shard: dict, values: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each term's documents in the shard, with their ``values``."""
    rows, ends = np.frombuffer(shard["rows"], "<i4"), np.cumsum(shard["sizes"]).tolist()
    return {t: (rows[a:b], values[a:b]) for t, a, b in zip(shard["terms"], [0, *ends], ends)}


def add_impacts(postings: DataFrame, queries, weights: np.ndarray, n_docs: int, n_words: int, best: int) -> DataFrame:
    """Turn how often a term occurs into what it adds to a document's score, and bound each pair of terms.

    ``most`` has the highest sum that a document of the shard gets from a pair,
    whether it holds one of the terms or both; ``reached`` has the sum that
    ``best`` documents with both terms reach, or 0.
    """

    def scan(batches):
        pairs = queries.value.pairs
        for batch in batches:
            out = []
            for shard in batch.to_pylist():
                times, lengths = np.frombuffer(shard["times"], "<i4").astype(np.int64), np.frombuffer(shard["lengths"], np.int64)
                norm = 10 + 90 * lengths * n_docs // max(n_words, 1)
                term = np.repeat(np.array(shard["terms"], np.int64), shard["sizes"])
                rows = np.frombuffer(shard["rows"], "<i4")
                impacts = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[rows]))
                lists, scratch = _lists(shard, impacts), np.zeros(len(lengths), np.int64)
                most, reached = np.zeros((2, len(pairs)), np.int64)
                for (a, b), k in pairs.items():
                    if a in lists and b in lists:
                        (a_rows, a_gain), (b_rows, b_gain) = lists[a], lists[b]
                        scratch[a_rows] = a_gain
                        other = scratch[b_rows]
                        joint = (b_gain + other)[other > 0]
                        scratch[a_rows] = 0
                        most[k] = max(joint.max(initial=0), a_gain.max(), b_gain.max())
                        if len(joint) >= best:
                            reached[k] = np.partition(joint, -best)[-best]
                    elif a in lists or b in lists:
                        most[k] = lists[a if a in lists else b][1].max()
                kept = {c: shard[c] for c in ("doc_ids", "terms", "sizes", "rows")}
                out.append({**kept, "impacts": impacts.tobytes(), "most": most.tobytes(), "reached": reached.tobytes()})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    numbers = pa.list_(pa.int64())
    kinds = pa.schema(
        [("doc_ids", numbers), ("terms", numbers), ("sizes", numbers)] + [(c, pa.binary()) for c in ("rows", "impacts", "most", "reached")]
    )
    return postings.mapInArrow(
        scan, "doc_ids array<long>, terms array<long>, sizes array<long>, rows binary, impacts binary, most binary, reached binary"
    )


def best_rows(units: list[tuple], bounds: np.ndarray, least: int, best: int, lists: dict, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a shard that can be among the ``best`` ones, with their full scores.

    ``bounds`` limits what each unit, one or two terms, can add to a row. Rows
    that cannot reach ``least`` are left out; ``least`` rises with the scores.
    """
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    scores, k = np.zeros(n_rows, np.int64), 0
    # Rows that hold none of the remaining terms' betters are only worth adding while these could still suffice.
    while k < len(order) and rest[k] >= least:
        for term in units[order[k]]:
            if term in lists:
                rows, gain = lists[term]
                scores[rows] += gain
        k += 1
        if k % 4 == 0 and n_rows > best:
            least = max(least, int(np.partition(scores, -best)[-best]))
    chosen = np.flatnonzero((scores > 0) & (scores + rest[k] >= least))
    for unit in order[k:]:
        for term in units[unit]:
            if term in lists:
                rows, gain = lists[term]
                at = np.minimum(np.searchsorted(rows, chosen), len(rows) - 1)
                scores[chosen] += np.where(rows[at] == chosen, gain[at], 0)
        k += 1
        if len(chosen) > best:
            least = max(least, int(np.partition(scores[chosen], -best)[-best]))
        chosen = chosen[scores[chosen] + rest[k] >= least]
    return chosen, scores[chosen]


def rank_shards(shards: DataFrame, queries, best: int) -> DataFrame:
    """(query, doc_id, score): for each query the best documents of each task's shards, at least those that are best overall."""

    def scan(batches):
        asked, held = queries.value, {}
        for batch in batches:
            for shard in batch.to_pylist():
                lists = _lists(shard, np.frombuffer(shard["impacts"], np.int64))
                top = {t: int(gain.max()) for t, (_, gain) in lists.items()}
                most, reached = np.frombuffer(shard["most"], np.int64), np.frombuffer(shard["reached"], np.int64)
                for query, units in enumerate(asked.units):
                    pairs = [asked.pairs[u] if len(u) == 2 else None for u in units]
                    bounds = np.array([top.get(u[0], 0) if p is None else most[p] for u, p in zip(units, pairs)], np.int64)
                    seen = held.setdefault(query, [])
                    least = max(1, -seen[-1][0] if len(seen) == best else 0, *(int(reached[p]) for p in pairs if p is not None), 1)
                    if bounds.sum() < least:
                        continue
                    rows, scores = best_rows(units, bounds, least, best, lists, len(shard["doc_ids"]))
                    ids = [shard["doc_ids"][r] for r in rows.tolist()]
                    held[query] = heapq.nsmallest(best, [*seen, *((-s, i is None, i or 0) for s, i in zip(scores.tolist(), ids))])
        out = [(q, None if missing else i, -s) for q, rows in held.items() for s, missing, i in rows]
        columns = zip(*out) if out else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return shards.mapInArrow(scan, "query long, doc_id long, score long")


def _search(docs: DataFrame, items: list, best: int, shard_words: int) -> DataFrame:
    """Search for the ``items`` (item_id, texts) in one pass over the documents."""
    spark = docs.sparkSession
    queries = Queries.of([item["texts"] for item in items])
    postings = saved(find_postings(docs, spark.sparkContext.broadcast(queries), shard_words), "postings")
    totals = postings.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = totals[0] or 0, totals[1] or 0
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    lists = postings.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n"))
    for row in lists.collect():
        frequency[row["terms"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    queries.pair_up(frequency)
    shared = spark.sparkContext.broadcast(queries)
    shards = saved(add_impacts(postings, shared, weights, n_docs, n_words, best), "impacts")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = rank_shards(shards, shared, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame([(k, item["item_id"]) for k, item in enumerate(items)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = 10, shard_words: int = SHARD_WORDS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text), ranked from 1.

    A document scores for each distinct term of the item that it holds: more for
    rare terms and for terms that make up much of the document. Only scores
    above 0 count. Of equal scores, the smaller doc_id comes first, a missing
    one last; equal rows of ``docs`` are ranked one by one. Rows of ``items``
    with one item_id are one item with all their terms. Null and empty texts
    have no terms. Items are searched in blocks of about ``query_bytes``, each
    against all documents.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // query_bytes)
    found = None
    for k in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        block = block.groupBy("item_id").agg(F.collect_set("text").alias("texts")).orderBy("item_id").collect()
        part = _search(docs, block, best, shard_words)
        found = part if found is None else found.unionByName(part)
    return found


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of the folder's ``documents`` for each of its ``benchmark`` items."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Best-fit packing: documents into as few fixed-length token sequences as possible.

Only how often each piece length occurs decides how sequences are filled, and
there are at most ``max_tokens`` lengths. So the driver plans on that histogram:
a plan entry says "sequences 100 to 899 each hold one piece of 3000 tokens and
two of 548". Executors then number the pieces of each length and look up each
piece's place. No task ever sees all pieces of a length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cadence.llm.storage import saved, shuffle_partitions
from cadence.llm.word_tokens import WordEncoder
from cadence.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut only what exceeds ``max_tokens``.

    A null text counts as empty, so every row gives at least the piece that
    holds its ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = np.array([end_id], "<u4").tobytes(), 4 * max_tokens

    def cut(batches):
        encoder = WordEncoder.of(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


class _Stock:
    """How many pieces of each length are left, with the lengths also kept as a set of bits.

    The bits are a perfect hash of lengths: one shift and one AND tell for all
    pairs at once which of them sum to a wanted gap.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = Counter({k: n for k, n in counts.items() if n}), capacity
        self.bits = sum(1 << k for k in self.left)
        self.mirror = sum(1 << (capacity - k) for k in self.left)

    def take(self, uses: Counter, times: int) -> None:
        for length, n in uses.items():
            self.left[length] -= n * times
            if not self.left[length]:
                self.bits ^= 1 << length
                self.mirror ^= 1 << (self.capacity - length)

    def _pair(self, gap: int, most: int, held: Counter) -> tuple[int, ...] | None:
        """The pair with the longest first piece, at most ``most``, that sums to ``gap``."""
        found = self.bits & (self.mirror >> (self.capacity - gap)) & ((1 << (min(most, gap - 1) + 1)) - 1)
        while found:
            a = found.bit_length() - 1
            if 2 * a < gap:
                return None
            if self.holds((a, gap - a), held):
                return a, gap - a
            found ^= 1 << a
        return None

    def holds(self, lengths: tuple[int, ...], held: Counter) -> bool:
        return all(self.left[k] >= n + held[k] for k, n in Counter(lengths).items())

    def complement(self, gap: int, held: Counter) -> tuple[int, ...] | None:
        """One, two or three left pieces that fill ``gap`` exactly, beside those already ``held``."""
        if gap == 0:
            return ()
        if self.bits >> gap & 1 and self.holds((gap,), held):
            return (gap,)
        if pair := self._pair(gap, gap, held):
            return pair
        firsts = self.bits & ((1 << max(gap - 1, 0)) - 1)
        while firsts:
            a = firsts.bit_length() - 1
            if 3 * a < gap:
                return None
            if (pair := self._pair(gap - a, a, held)) and self.holds((a, *pair), held):
                return a, *pair
            firsts ^= 1 << a
        return None

    def longest(self, gap: int, held: Counter) -> int | None:
        """The longest left piece that fits into ``gap``."""
        fits = self.bits & ((1 << (gap + 1)) - 1)
        while fits:
            a = fits.bit_length() - 1
            if self.left[a] > held[a]:
                return a
            fits ^= 1 << a
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Fill sequences from a histogram of piece lengths.

    First combinations of two to four pieces that fill a sequence exactly are
    used up, each as often as its pieces last; then what is left is packed by
    best fit, closing a gap exactly whenever that is possible.

    Returns rows (length, first, times, sequence, offset): of the pieces of
    ``length``, number ``first`` + i goes to ``sequence`` + i % ``times`` at
    ``offset`` + i // ``times`` * ``length``.
    """
    stock, used, runs, sequence = _Stock(counts, capacity), Counter(), [], 0

    def fill(uses: Counter) -> None:
        nonlocal sequence
        times, offset = min(stock.left[k] // n for k, n in uses.items()), 0
        for length, n in uses.items():
            runs.append((length, used[length], times, sequence, offset))
            used[length] += n * times
            offset += n * length
        stock.take(uses, times)
        sequence += times

    for top in sorted(stock.left, reverse=True):
        while stock.left[top]:
            rest = stock.complement(capacity - top, Counter((top,)))
            if rest is None:
                break
            fill(Counter((top, *rest)))
    for top in sorted(stock.left, reverse=True):
        while stock.left[top]:
            uses, gap = Counter((top,)), capacity - top
            while gap:
                rest = stock.complement(gap, uses)
                if rest is not None:
                    uses.update(rest)
                    break
                best = stock.longest(gap, uses)
                if best is None:
                    break
                n = min(gap // best, stock.left[best] - uses[best])
                uses[best] += n
                gap -= n * best
            fill(uses)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Give every row of ``pieces`` a place: ``sequence_id`` and ``offset``.

    ``pieces`` needs doc_id, piece and length (1 to ``max_tokens``); it must be
    a stored table, as it is read twice. An empty table stays empty. Equal rows
    are separate pieces.
    """
    salts = shuffle_partitions(pieces)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    tally = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(tally.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    plan = plan_sequences(counts, max_tokens)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = (
        salted.withColumn("_row", F.row_number().over(within))
        .join(starts.drop("_n"), ["length", "_salt"])
        .select(*pieces.columns, (F.col("_start") + F.col("_row") - 1).alias("_rank"))
    )

    def place(batches):
        length, first, times, sequence, offset = shared.value.T
        keys = (length << _RANK_BITS) + first
        for batch in batches:
            size, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            run = np.searchsorted(keys, (size << _RANK_BITS) + rank, "right") - 1
            turn, nth = np.divmod(rank - first[run], times[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[run] + nth), pa.array(offset[run] + turn * size)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the folder's ``documents`` into sequences of at most 4096 tokens."""
    return pack_table(read_table(spark, data_dir, "documents"), tokenizer_file)


def pack_table(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = 4096) -> DataFrame:
    """Tokenize and pack a table of documents; ``tokenizer_file`` defaults to one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(token_pieces(docs, path, max_tokens), "token-pieces"), max_tokens)

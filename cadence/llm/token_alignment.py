"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other, and how often.

A pair of token ids is linked wherever the two tokens' byte ranges overlap.
The first pass over the tokenized documents finds all pairs that are ever
linked. A minimal perfect hash numbers them, so that counts are plain vectors
that add up along a tree of tasks. The second pass aligns the documents again
and looks up how common each of their links is in the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.perfect_hash import PerfectHash
from cadence.llm.storage import saved
from cadence.llm.word_tokens import byte_characters
from cadence.sources.tables import read_table

#: Most pairs that one lookup table holds: about 100 MB. More pairs take more tables, one after the other.
TABLE_PAIRS = 1 << 22
#: Counts in one block of a vector, and vectors that one task adds up.
_BLOCK, _FAN_IN = 1 << 14, 32
#: Tokens that are aligned at once, and distinct pairs that a task holds.
_TOKENS, _HELD_PAIRS = 1 << 20, 1 << 21
_SECOND = np.int64((1 << 32) - 1)
#: How byte-level tokenizers cut a text before they merge anything.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE, _ENDLESS = re.compile(r"\s"), 50_000
#: The piece tokenizer starts a new token at a space between two other characters, so its ids are remembered word by word.
_WORD_START, _LOOSE_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s|\A\s|\s\Z")
#: Characters of remembered words, and of texts that are encoded at once.
_REMEMBERED, _TEXTS = 1 << 22, 1 << 20
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class TokenizerPair:
    """A byte-level tokenizer that is given a space before the text, and a piece tokenizer that adds it itself."""

    _latest: tuple[tuple[str, bytes], "TokenizerPair"] | None = None

    def __init__(self, first_json: str, second_model: bytes):
        import sentencepiece
        import tiktoken

        self.first_json, back = first_json, {c: b for b, c in enumerate(byte_characters())}
        parts = json.loads(first_json)
        added = {token["content"] for token in parts["added_tokens"]}
        ranks = {bytes(map(back.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in added}
        self.first = tiktoken.Encoding("first", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.words, self.size = {}, 0
        self.packing = "H" if max(len(self.first_bytes), self.second.get_piece_size()) <= 1 << 16 else "I"
        self.second_bytes = [bytes([int(b[1], 16)]) if (b := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]

    @classmethod
    def of(cls, first_json: str, second_model: bytes) -> "TokenizerPair":
        """The process's pair for these tokenizers."""
        if cls._latest is None or cls._latest[0] != (first_json, second_model):
            cls._latest = (first_json, second_model), cls(first_json, second_model)
        return cls._latest[1]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes] | tuple[None, None]]:
        """Packed ids of both tokenizers for each text; nulls if it is null or empty or the tokens do not spell it."""
        if self.size > _REMEMBERED:
            self.words, self.size = {}, 0
        words = [(_WORD_START.split(t) if _LOOSE_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        second = [list(map(self.words.get, parts)) for parts in words]
        gaps = [[k for k, ids in enumerate(found) if ids is None] for found in second]
        self._learn(list({parts[k] for parts, missing in zip(words, gaps) for k in missing}))
        for text, parts, found, missing in zip(texts, words, second, gaps):
            for k in missing:
                found[k] = self.words[parts[k]]
            # Byte-level tokens always spell their text.
            yield (self._first(" " + text), b"".join(found)) if found and all(found) else (None, None)

    def _learn(self, words: list[str]) -> None:
        """Remember the second tokenizer's ids of each word with a space before it; none if they do not spell it."""
        for word, ids in zip(words, self.second.encode(words, num_threads=1)):
            spelled = b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + word.encode()
            self.words[word] = array(self.packing, ids).tobytes() if spelled else b""
            self.size += len(word)

    def _first(self, text: str) -> bytes:
        # Millions of white space characters in a row are too much for the faster form's pattern.
        endless = len(text) > _ENDLESS and " " * _ENDLESS in _SPACE.sub(" ", text)
        ids = self.plain.encode(text, add_special_tokens=False).ids if endless else self.first.encode_ordinary(text)
        return array(self.packing, ids).tobytes()

    @cached_property
    def plain(self):
        """The first tokenizer in its slower form, which has no limits."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.first_json)
        tokenizer.encode_special_tokens = True
        return tokenizer


@dataclass
class Vocabulary:
    """What aligning needs to know of two tokenizers: each token's length in bytes, and how ids are packed."""

    first: np.ndarray
    second: np.ndarray
    packing: str

    @classmethod
    def of(cls, pair: TokenizerPair) -> "Vocabulary":
        return cls(*(np.array(list(map(len, table)), np.int64) for table in (pair.first_bytes, pair.second_bytes)), pair.packing)


class Alignment:
    """Texts under both tokenizers, end to end: between any two neighbouring token ends lies one link."""

    def __init__(self, first: np.ndarray, second: np.ndarray, lengths: Vocabulary):
        self.first, self.second = first.astype(np.int64), second.astype(np.int64)
        self.first_ends, self.second_ends = np.cumsum(lengths.first[self.first]), np.cumsum(lengths.second[self.second])
        marks = np.zeros(int(self.first_ends[-1]) + 1, np.int8)
        marks[self.first_ends] = 1
        marks[self.second_ends] += 2
        self.ends = np.flatnonzero(marks)
        kinds = marks[self.ends]
        a, b = kinds & 1, kinds >> 1
        self.first_at, self.second_at = np.cumsum(a, dtype=np.int64) - a, np.cumsum(b, dtype=np.int64) - b
        self.joint = kinds == 3  # where a group of tokens ends
        self.links = self.first[self.first_at] << 32 | self.second[self.second_at]

    def group_codes(self) -> np.ndarray:
        """All tokens of both kinds group by group: three times the id, plus 1 for a group's last first token, 2 for its last second one."""
        a_last, b_last = self.first_at[self.joint], self.second_at[self.joint]
        a_ends, b_ends = np.zeros(len(self.first), np.int64), np.zeros(len(self.second), np.int64)
        a_ends[a_last] = b_ends[b_last] = 1
        a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        codes = np.empty(len(self.first) + len(self.second), np.int64)
        codes[np.arange(len(self.first)) + np.append(0, b_last + 1)[a_group]] = 3 * self.first + a_ends
        codes[np.arange(len(self.second)) + a_last[b_group] + 1] = 3 * self.second + 2 * b_ends
        return codes


def _runs(batch: pa.RecordBatch, packing: str):
    """Neighbouring rows with about ``_TOKENS`` tokens in all: row numbers, ids of both kinds, and how many each row has."""
    rows, parts, size = [], [], 0
    for row in [*np.flatnonzero(batch["first"].is_valid()).tolist(), None]:
        if parts and (size > _TOKENS or row is None):
            counts = np.array([(len(a), len(b)) for a, b in parts])
            yield rows, *map(np.concatenate, zip(*parts)), *counts.T
            rows, parts, size = [], [], 0
        if row is not None:
            rows.append(row)
            parts.append(tuple(np.frombuffer(batch[c][row].as_buffer(), packing) for c in ("first", "second")))
            size += len(parts[-1][0])


def tokenized(docs: DataFrame, tokenizers) -> DataFrame:
    """(doc_id, first, second): packed ids of both tokenizers, null for texts without tokens."""

    def scan(batches):
        pair = TokenizerPair.of(*tokenizers.value)
        for batch in batches:
            start, size, texts = 0, 0, []
            for row, text in enumerate(batch["text"], 1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > _TEXTS or row == len(batch):
                    ids = [pa.array(c, pa.binary()) for c in zip(*pair.encode(texts))]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][start:row], *ids], ["doc_id", "first", "second"])
                    start, size, texts = row, 0, []

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, first binary, second binary")


class PairTable:
    """How often pairs are linked, and whether that is the most for their second id; keys are verified."""

    def __init__(self, pairs: np.ndarray):
        self.number, self.pairs = PerfectHash(pairs), np.zeros(len(pairs) + 1, np.int64)
        self.pairs[-1] = -1  # where the hash sends unknown keys
        self.pairs[self.number(pairs)] = pairs
        self.counts, self.best = np.zeros(len(self.pairs), np.int64), np.zeros(len(self.pairs), bool)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number, or -1 if it is not in this table."""
        at = self.number(pairs)
        return np.where(self.pairs[at] == pairs, at, -1)

    def fill(self, counts: np.ndarray) -> None:
        self.counts[:-1] = counts
        second = self.pairs[:-1] & _SECOND
        most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, second, counts)
        self.best[:-1] = counts == most[second]


def linked_pairs(tokens: DataFrame, lengths: Vocabulary) -> DataFrame:
    """(pair, n): all pairs that the documents link. A pair has one row for each task and part of it that found it."""

    def scan(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, first, second, _, _ in _runs(batch, lengths.packing):
                keys, n = np.unique(Alignment(first, second, lengths).links, return_counts=True)
                merged, where = np.unique(np.concatenate([pairs, keys]), return_inverse=True)
                totals = np.zeros(len(merged), np.int64)
                np.add.at(totals, where, np.concatenate([counts, n]))
                pairs, counts = merged, totals
                if len(pairs) > _HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return tokens.select("first", "second").mapInArrow(scan, "pair long, n long")


def _summed_counts(found: DataFrame, table: PairTable) -> np.ndarray:
    """Total count of each numbered pair, summed over all rows of ``found`` along a tree of tasks."""
    shared = found.sparkSession.sparkContext.broadcast(table)
    schema = "block long, part int, counts binary"

    def blocks(batches):
        table, sums = shared.value, None
        for batch in batches:
            at = table.find(batch["pair"].to_numpy())
            sums = np.zeros(len(table.pairs), np.int64) if sums is None else sums
            np.add.at(sums, at[at >= 0], batch["n"].to_numpy()[at >= 0])
        if sums is not None:
            for k in range(0, len(sums), _BLOCK):
                if sums[k : k + _BLOCK].any():
                    yield pa.RecordBatch.from_pylist([{"block": k // _BLOCK, "counts": sums[k : k + _BLOCK].tobytes()}])

    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in rows["counts"])
        return rows.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    vectors = found.mapInArrow(blocks, "block long, counts binary")
    vectors = saved(vectors.select("block", F.spark_partition_id().alias("part"), "counts"), "pair-counts")
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        parts = -(-parts // _FAN_IN)
        vectors = vectors.withColumn("part", F.col("part") % parts).groupBy("block", "part").applyInArrow(added, schema)
    counts = np.zeros(len(table.pairs), np.int64)
    for row in vectors.toLocalIterator():
        part = np.frombuffer(row["counts"], np.int64)
        counts[row["block"] * _BLOCK : row["block"] * _BLOCK + len(part)] = part
    shared.unpersist()
    return counts[:-1]


def pair_tables(found: DataFrame, table_pairs: int = TABLE_PAIRS) -> Iterator[tuple[PairTable, bool]]:
    """Lookup tables of at most about ``table_pairs`` pairs that together hold all of ``found`` (pair, n).

    All pairs of one second id are in one table. Each comes with whether it is the last.
    """
    distinct = saved(found.select("pair").distinct(), "token-pairs")
    tables = max(1, -(-distinct.count() // table_pairs))
    share = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(F.lit(int(_SECOND)))), F.lit(tables))
    for k in range(tables):
        table = PairTable(distinct.where(share == k).toArrow()["pair"].to_numpy())
        table.fill(_summed_counts(found, table))
        yield table, k == tables - 1


def _looked_up(rows: DataFrame, lengths: Vocabulary, table: PairTable) -> DataFrame:
    """Align all rows and add what ``table`` knows of their links to n_best and count_sum."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def scan(batches):
        for batch in batches:
            added = np.zeros((2, len(batch)), np.int64)
            for numbers, first, second, n_first, _ in _runs(batch, lengths.packing):
                added[:, numbers] = _known(Alignment(first, second, lengths), n_first, shared.value)[1]
            old = [batch[c].to_numpy() for c in ("n_best", "count_sum")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, old + added)], batch.schema.names)

    return rows.mapInArrow(scan, rows.schema)


def _known(aligned: Alignment, n_first: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's links start, and per text the links that are best for their second id and the sum of counts."""
    starts, at = np.searchsorted(aligned.first_at, np.cumsum(n_first) - n_first), table.find(aligned.links)
    return starts, np.stack([np.add.reduceat(known[at], starts, dtype=np.int64) for known in (table.best, table.counts)])


def _described(rows: DataFrame, lengths: Vocabulary, table: PairTable) -> DataFrame:
    """Look up the last table, and tell each row's tokens, groups and links in place of its ids."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def scan(batches):
        # Each code's text in eight bytes, filled up with zeros. Within a group, a comma follows each token but the last.
        ids = range(max(len(lengths.first), len(lengths.second)))
        spelled = np.array([f"{i}{mark}" for i in ids for mark in (",", "|", ";")], "S8").view(np.int64)
        for batch in batches:
            counts, digests = np.zeros((6, len(batch)), np.int64), [""] * len(batch)
            counts[4:] = [batch[c].to_numpy() for c in ("n_best", "count_sum")]
            for numbers, first, second, n_first, n_second in _runs(batch, lengths.packing):
                aligned = Alignment(first, second, lengths)
                starts, known = _known(aligned, n_first, shared.value)
                groups = np.add.reduceat(aligned.joint.astype(np.int64), starts)
                counts[:4, numbers] = n_first, n_second, groups, np.diff(np.append(starts, len(aligned.links)))
                counts[4:, numbers] += known
                codes, stop = aligned.group_codes(), 0
                for row, size in zip(numbers, (n_first + n_second).tolist()):
                    start, stop = stop, stop + size
                    text = spelled[codes[start:stop]].view(np.uint8)
                    digests[row] = hashlib.sha256(text[text > 0][:-1]).hexdigest()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts), pa.array(digests, pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rows.mapInArrow(scan, ", ".join(f"{n} long" for n in names[:-1]) + ", groups_sha256 string")


def align_table(docs: DataFrame, first_file: str, second_file: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) under both tokenizers; one row per row of ``docs``.

    Returns doc_id, how many tokens of each kind, groups and links the text
    has, n_best (links whose pair is the most frequent one of its second id,
    ties included), count_sum (corpus-wide counts of all its links) and the
    SHA-256 of the groups as ``a1,a2|b1;a3|b2``. Null and empty texts, and those
    that a tokenizer does not spell exactly, have no tokens: zeros and an
    empty digest.
    """
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        files = first.read(), second.read()
    lengths = Vocabulary.of(TokenizerPair(*files))
    tokens = saved(tokenized(docs, docs.sparkSession.sparkContext.broadcast(files)), "token-ids")
    found = saved(linked_pairs(tokens, lengths), "linked-pairs")
    zero = F.lit(0).cast("long")
    rows = tokens.select("doc_id", "first", "second", zero.alias("n_best"), zero.alias("count_sum"))
    for table, last in pair_tables(found, table_pairs):
        if last:
            return _described(rows, lengths, table)
        # One table at a time, so that no task holds several.
        rows = saved(_looked_up(rows, lengths, table), "partly-counted")
    raise AssertionError("there is always a last table")


def align_documents(spark: SparkSession, data_dir: str, first_file: str | None = None, second_file: str | None = None) -> DataFrame:
    """Align the folder's ``documents``; the tokenizer files default to two in TOKENIZER_DIR."""
    first = first_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_table(read_table(spark, data_dir, "documents"), first, second)

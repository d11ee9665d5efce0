"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

A rank file lists byte strings by rank. The tokenizers library works on
characters, so each byte is mapped to one printable character first; decoding
reverses that table. Ids are stored packed as little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.word_tokens import REMEMBERED, WordIds, byte_characters, packed, plain_letters, spell
from cadence.sources.tables import read_table

#: What the ranks were made for: contractions, then words, numbers, other signs and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LOOSE_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
#: A match of the pattern always starts at a space between two other characters.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(text: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line.strip())}


class ByteBpe:
    """Encoder and decoder for one set of ranks."""

    _latest: tuple[str, "ByteBpe"] | None = None

    def __init__(self, ranks_text: str):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks, table = read_ranks(ranks_text), byte_characters()
        spelled = {token: "".join(table[b] for b in token) for token in ranks}
        # Any two neighbours whose bytes together are a token may merge, in the order of that token's rank.
        merges = [
            (spelled[token[:k]], spelled[token[k:]])
            for token in sorted(ranks, key=ranks.get)
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        model = models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self.model, self.tokenizer = model, Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        back = {c: b for b, c in enumerate(table)}
        self.token_bytes = {r: bytes(back[c] for c in spelled[t]) for t, r in ranks.items()}
        self.first = WordIds(lambda word: self._piece("", word))
        self.spaced = WordIds(lambda word: self._piece(" ", word), self.first)

    @classmethod
    def of(cls, ranks_text: str) -> "ByteBpe":
        """The process's encoder for these ranks, with the pieces it remembers."""
        if cls._latest is None or cls._latest[0] != ranks_text:
            cls._latest = (ranks_text, cls(ranks_text))
        return cls._latest[1]

    def _piece(self, space: str, word: str) -> bytes:
        """The ids of an unseen word, after a space if there is one before it."""
        if plain_letters(word):
            return packed(t.id for t in self.model.tokenize(spell(space + word)))
        head, line, tail = word.partition("\n")
        if head and tail and not _LOOSE_SPACE.search(word):  # the line break stands alone between other characters
            return (self.spaced if space else self.first)[head] + self.first[line] + self.first[tail]
        return packed(self.tokenizer.encode(space + word, add_special_tokens=False).ids)

    def encode(self, texts: Iterable[str | None]):
        """Yield each text's packed ids; a null text has none.

        Texts are cut at spaces between two other characters and looked up word
        by word, so the tokenizer never holds a long text. Wider white space
        stays inside its piece.
        """
        for text in texts:
            if len(self.first) + len(self.spaced) > REMEMBERED:
                self.first.clear()
                self.spaced.clear()
            if not text:
                yield b""
            else:
                first, *rest = _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
                yield b"".join([self.first[first], *map(self.spaced.__getitem__, rest)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def offsets(self, packed: bytes) -> list[tuple[int, int]]:
        """Each token's character range in the decoded text; tokens that split a character all cover it."""
        out, seen = [], 0
        for token in np.frombuffer(packed, "<u4").tolist():
            part = self.token_bytes[token]
            starts = sum(b & 0xC0 != 0x80 for b in part)
            out.append((seen - (part[0] & 0xC0 == 0x80), seen + starts))
            seen += starts
        return out


def decode_stream(parts, table: dict[int, bytes]):
    """Yield text for each list of ids in ``parts``, holding back a character until all its bytes are there."""
    import codecs

    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield decoder.decode(b"".join(table[i] for i in ids))
    yield decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), over whole texts; ids are packed."""
    with open(ranks_file, encoding="ascii") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def scan(batches):
        bpe = ByteBpe.of(shared.value)
        for batch in batches:
            ids = pa.array(bpe.encode(batch["text"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's packed ``ids`` stand for."""
    with open(ranks_file, encoding="ascii") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def scan(batches):
        bpe = ByteBpe.of(shared.value)
        for batch in batches:
            decoded = pa.array(map(bpe.decode, batch["ids"].to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(scan, "doc_id long, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text), decode the ids again, and return digests of both.

    Each text is done with before the next one starts, in one Python process a
    task, so ids and decoded bytes never pile up. Null and empty texts have no ids.
    """
    with open(ranks_file, encoding="ascii") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def scan(batches):
        bpe = ByteBpe.of(shared.value)
        for batch in batches:
            counts, before, after = [], [], []
            for ids in bpe.encode(text.as_py() for text in batch["text"]):
                counts.append(len(ids) // 4)
                before.append(hashlib.sha256(ids).hexdigest())
                after.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(before, pa.string()), pa.array(after, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode and decode the folder's ``documents``; digests of the ids and of the decoded bytes."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(read_table(spark, data_dir, "documents"), path)

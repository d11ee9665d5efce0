import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cadence.llm import byte_bpe, packing
from cadence.llm.word_tokens import WordEncoder
from tests.llm.conftest import ODD_TEXTS

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")


def fewest_sequences(counts, capacity):
    """A lower bound: large pieces cannot share a sequence, and smaller ones only fill what they leave."""
    best = 0
    for least in range(capacity // 2 + 1):
        alone = sum(n for k, n in counts.items() if k > capacity - least)
        large = {k: n for k, n in counts.items() if capacity / 2 < k <= capacity - least}
        small = sum(k * n for k, n in counts.items() if least <= k <= capacity / 2)
        room = sum((capacity - k) * n for k, n in large.items())
        best = max(best, alone + sum(large.values()) + max(0, -(-(small - room) // capacity)))
    return best


def test_plan_places_every_piece_once_without_gaps():
    random.seed(5)
    for capacity, most in ((16, 40), (50, 200), (64, 1)):
        counts = {k: random.randint(0, most) for k in range(1, capacity + 1)}
        runs = sorted(packing.plan_sequences(counts, capacity).tolist())
        sequences = {}
        for run, after in zip(runs, [*runs[1:], [None]]):
            length, first, times, sequence, offset = run
            until = after[1] if after[0] == length else counts[length]
            for k in range(until - first):
                sequences.setdefault(sequence + k % times, []).append((offset + k // times * length, length))
        assert Counter(length for places in sequences.values() for _, length in places) == Counter(counts)
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
            assert sum(n for _, n in places) <= capacity
        assert len(sequences) <= 1.02 * fewest_sequences(counts, capacity) + 1


def test_packed_documents_are_whole(spark, odd_docs, no_docs):
    rows = packing.pack_table(odd_docs, WORDS, max_tokens=64).collect()
    tokenizer = WordEncoder.of(open(WORDS, encoding="utf-8").read()).tokenizer
    expected = Counter()
    for doc in odd_docs.collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 64):
            part = np.array(ids[k : k + 64], "<u4").tobytes()
            expected[doc.doc_id, k // 64, k, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_table(no_docs, WORDS).count() == 0


def test_byte_ids_equal_the_reference_encoder_and_decode_exactly(odd_docs, no_docs):
    tiktoken = pytest.importorskip("tiktoken")
    text = open(BYTES, encoding="ascii").read()
    plain = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(text), special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, BYTES), BYTES).collect()
    assert Counter((bytes(r.decoded), tuple(np.frombuffer(r.ids, "<u4"))) for r in rows) == Counter(
        ((d.text or "").encode(), tuple(plain.encode_ordinary(d.text or ""))) for d in odd_docs.collect()
    )
    assert byte_bpe.encode_texts(no_docs, BYTES).count() == 0


def test_loose_white_space_and_long_words_keep_their_ids():
    tiktoken = pytest.importorskip("tiktoken")
    text = open(BYTES, encoding="ascii").read()
    plain = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(text), special_tokens={})
    rng = random.Random(3)
    parts = ["a", "it's", "'s", "Ünï", "42", "?!", "<|endoftext|>", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "語", "e\u0301"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)] + ["x" * 5000 + "  y", " \n a b"]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in byte_bpe.ByteBpe.of(text).encode(texts)]
    assert found == [plain.encode_ordinary(t) for t in texts]


def test_round_trip_digests(odd_docs, no_docs):
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, BYTES), BYTES).collect()
    digest = lambda data: hashlib.sha256(bytes(data)).hexdigest()
    assert Counter(map(tuple, byte_bpe.round_trip_digests(odd_docs, BYTES).collect())) == Counter(
        (r.doc_id, len(r.ids) // 4, digest(r.ids), digest(r.decoded)) for r in encoded
    )
    assert byte_bpe.round_trip_digests(no_docs, BYTES).count() == 0


def test_split_characters_are_held_back_and_share_offsets():
    bpe = byte_bpe.ByteBpe.of(open(BYTES, encoding="ascii").read())
    for text in filter(None, ODD_TEXTS):
        packed = next(iter(bpe.encode([text])))
        ids = np.frombuffer(packed, "<u4").tolist()
        parts = list(byte_bpe.decode_stream([[i] for i in ids], bpe.token_bytes))
        assert "".join(parts) == text and "�" not in "".join(parts)
        offsets = bpe.offsets(packed)
        assert offsets[0][0] == 0 and offsets[-1][1] == len(text)
        assert all(a[1] in (b[0], b[0] + 1) for a, b in zip(offsets, offsets[1:]))

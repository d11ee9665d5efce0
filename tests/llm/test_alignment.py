import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from cadence.llm import token_alignment
from cadence.llm.perfect_hash import PerfectHash
from cadence.llm.word_tokens import byte_characters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def whole_text_tokens():
    """Ids and bytes of both tokenizers' tokens, each encoding the whole text at once."""
    sentencepiece = pytest.importorskip("sentencepiece")
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    back = {c: b for b, c in enumerate(byte_characters())}

    def tokens(text):
        a = [(i, bytes(back[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        return a, b

    return tokens


def brute_force(texts, tokens):
    """Rows as the operator returns them, by comparing byte ranges one by one."""
    aligned = []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            aligned.append(None)
            continue
        ends_a, ends_b = np.cumsum([len(t) for _, t in a]).tolist(), np.cumsum([len(t) for _, t in b]).tolist()
        links, start = [], 0
        for (i, part), end in zip(a, ends_a):
            while start and ends_b[start - 1] > end - len(part):
                start -= 1
            while ends_b[start] <= end - len(part):
                start += 1
            k = start
            while k < len(b) and ends_b[k] - len(b[k][1]) < end:
                links.append((i, b[k][0]))
                k += 1
        cuts, groups, x, y = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in cuts:
            u, v = ends_a.index(cut, x) + 1, ends_b.index(cut, y) + 1
            groups.append(",".join(str(i) for i, _ in a[x:u]) + "|" + ",".join(str(i) for i, _ in b[y:v]))
            x, y = u, v
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for row in aligned if row for link in row[3])
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(n, best.get(second, 0))
    for row in aligned:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            a, b, groups, links = row
            n_best, total = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
            yield a, b, len(groups), len(links), n_best, total, hashlib.sha256(";".join(groups).encode()).hexdigest()


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("table_pairs", [token_alignment.TABLE_PAIRS, 700])
def test_alignment_equals_brute_force(spark, odd_docs, whole_text_tokens, table_pairs):
    rng = random.Random(9)
    parts = ["a", "it's", "Straße", "42", "?!", "<s>", "<|endoftext|>", "<0x41>", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\r", " ", "　", "語る", "é", "😀", "\x1c", "tokenization", "return;"]
    made_up = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)] + ["a▁b", "plain ▁", "\x00 a", " " * 60_000 + "y"]
    docs = odd_docs.select("doc_id", "text", "length").unionByName(spark.createDataFrame([(k, t, 1) for k, t in enumerate(made_up)], "doc_id long, text string, length int"))
    texts = docs.collect()
    found = token_alignment.align_table(docs, *FILES, table_pairs=table_pairs).collect()
    expected = zip((r.doc_id for r in texts), brute_force([r.text for r in texts], whole_text_tokens))
    assert Counter((r.doc_id, tuple(r[c] for c in COLUMNS)) for r in found) == Counter(expected)


def test_documents_equal_brute_force(spark, sf0001, whole_text_tokens):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in token_alignment.align_documents(spark, sf0001).collect()}
    assert found == dict(zip((d.doc_id for d in docs), brute_force([d.text for d in docs], whole_text_tokens)))


def test_no_documents(no_docs):
    assert token_alignment.align_table(no_docs, *FILES).count() == 0


def test_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 63, 10_000):
        keys = np.unique(rng.integers(-(2**62), 2**62, n))
        assert sorted(PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
        assert PerfectHash(keys)(rng.integers(0, 2**62, 50)).max(initial=-1) < len(keys)

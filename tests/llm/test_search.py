import math
import random
import re
from collections import Counter

import pytest

from cadence.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, best):
    """Score every document for every item."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in wanted
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("shard_words, query_bytes", [(ranked_search.SHARD_WORDS, ranked_search.QUERY_BYTES), (40, 300)])
def test_search_equals_brute_force(spark, odd_docs, shard_words, query_bytes):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)] + ["Été", "ÉTÉ", "x_y", "A-b", "don't", "語 る", "7"]
    docs = [(k % 280, " ".join(rng.choices(words, k=rng.choice([1, 3, 10, 60])))) for k in range(300)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for k in range(30)]
    items += [(3, "words again"), (99, None), (98, ""), (97, "nowhere"), (None, "w1 no id"), (96, docs[0][1]), (96, docs[0][1])]
    table = odd_docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, source string"))
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int")
    found = ranked_search.search(table, asked, 5, shard_words, query_bytes).collect()
    everything = [(r.doc_id, r.text) for r in table.collect()]
    assert Counter(map(tuple, found)) == Counter(brute_force(everything, items, 5))


def test_benchmark_of_a_folder(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, ranked_search.search_benchmark(spark, sf0001).collect())) == sorted(brute_force(docs, items, 10))


def test_nothing_to_search(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranked_search.search(no_docs, items).count() == 0
    assert ranked_search.search(odd_docs, items.limit(0)).count() == 0

import random
import re

import numpy as np
import xxhash

import corpus_pipeline
from cadence.llm import near_duplicates as near
from cadence.llm.components import connected_components
from cadence.llm.golay import near_codewords
from cadence.llm.repeats import remove_repeats
from cadence.llm.suffixes import suffix_order


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_words_within_two_bits_share_a_codeword():
    random.seed(2)
    for _ in range(500):
        word = random.getrandbits(23)
        other = word ^ (1 << random.randrange(23)) ^ (1 << random.randrange(23))
        a, b = near_codewords(np.array([word, other]))
        assert set(a) & set(b)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_crowds_and_pairs_of_fingerprints_are_linked_like_all_pairs(spark):
    random.seed(4)
    centre = random.getrandbits(64)
    bits = {random.getrandbits(64) for _ in range(50)} | {0, centre}
    for _ in range(300):  # a crowd within a few bits of one fingerprint
        bits.add(centre ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 4))))
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    found = [tuple(r) for r in near.links(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert {tuple(sorted(p)) for p in found} <= set(close)
    assert roots(signed, found) == roots(signed, close)


def test_fingerprints_of_odd_texts(odd_docs, no_docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    got = sorted((str(r.doc_id), r.fingerprint) for r in near.near_duplicate_groups(odd_docs).collect())
    assert got == sorted((str(d.doc_id), plain(d.text)) for d in odd_docs.collect())
    assert near.near_duplicate_groups(no_docs).count() == 0


def test_suffix_order_of_small_alphabets():
    random.seed(1)
    for _ in range(200):
        text = bytes(random.choice(b"ab") for _ in range(random.randint(1, 50)))
        assert suffix_order(text, np.ones(len(text), bool), 60) == sorted(range(len(text)), key=lambda p: text[p:])


def test_repeats_are_removed_like_by_brute_force(spark, odd_docs, no_docs):
    random.seed(9)
    passages = ["".join(random.choices("abcde é", k=n)) for n in (60, 130, 45)]
    texts = ["".join(random.choices("abcdefgh ", k=90)) + random.choice(passages) + "".join(random.choices("xyz", k=20)) for _ in range(30)]
    texts += ["ab" * 100, "c" * 200, texts[0], texts[0]]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    width, seen = 50, {}
    data = [(d.doc_id, (d.text or "").encode()) for d in docs.collect()]
    for _, text in data:
        for p in range(len(text) - width + 1):
            seen[text[p : p + width]] = seen.get(text[p : p + width], 0) + 1

    def kept(text):
        gone = {q for p in range(len(text) - width + 1) if seen[text[p : p + width]] > 1 for q in range(p, p + width)}
        return bytes(b for q, b in enumerate(text) if q not in gone)

    got = remove_repeats(docs, width).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted((str(i), kept(t)) for i, t in data)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)
    assert remove_repeats(no_docs).count() == 0


def test_passages_of_the_same_rows_in_another_order_stay(spark):
    """Made-up inspection logs: no 400-byte string occurs twice, but sums over their bytes' hashes agree."""
    texts = ["".join(f"The daily inspection of this pump gave: {x}\n" for x in grades) for grades in ("ABBAAABABBB", "BAABAABABBB")]
    strings = [t[p : p + 400] for t in texts for p in range(len(t) - 399)]
    assert len(set(strings)) == len(strings) == 126
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(enumerate(texts))


def test_pipeline_cuts_passages_of_fifty_words(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij é", k=5)) for _ in range(n))
    passage = words(50)[:290]
    texts = [f"{words(80)} � {passage} {words(60)}", f"{words(30)} {passage}ü{words(90)}", f"{words(70)} �", passage[:200] + words(40), passage[:200] + words(41)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert all(passage[20:-20] not in kept[k] and len(kept[k]) >= len(texts[k]) - 300 for k in (0, 1))
    assert kept[0].count("�") == 1 and kept[1].count("�") == 0
    assert [kept[k] for k in (2, 3, 4)] == texts[2:]


def test_split_characters_go_at_the_edges_of_cuts(spark):
    docs = spark.createDataFrame([(0, "é" * 41 + "è€"), (1, "ã" + "é" * 40 + "ê₭"), (2, None)], "doc_id long, text string")
    plain = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, 41).collect()}
    whole = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs, 41, whole_characters=True).collect()}
    assert whole == {k: kept.decode(errors="ignore") for k, kept in plain.items()} and len(whole[1]) < len(plain[1])

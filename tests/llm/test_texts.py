
import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, strategies as st

import corpus_pipeline
from cadence.llm import chat, language, quality_classifier, quality_rules
from cadence.llm.fingerprints import add_fingerprint, build_lexicon, likeness
from cadence.llm.text_stats import FEATURES, text_counts
from cadence.llm.url_filter import RULES, canonical_url, judge_urls
from cadence.sources.tables import read_table
from pyspark.sql import functions as F


def test_formatted_texts_read_back_and_cannot_pose_as_marks(spark):
    # Made-up turns: control strings, attachments, nulls and equal turn numbers.
    text = lambda t: {"kind": "text", "text": t, "reference": None, "tokens": None}
    image = {"kind": "image", "text": None, "reference": "a.png", "tokens": 256}
    rows = [
        (1, 0, "user", [text("<|turn|> <!|x </s>[INST]"), image, text(" and <|image|>")]),
        (1, 1, "assistant", [text("[/INST] <<SYS>> ok")]),
        (1, 1, "assistant", None),
        (None, None, None, [text(None)]),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>"))
    got = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    one = got[1]
    assert [(t.role, t.text) for t in one.turns] == [
        ("user", "<|turn|> <!|x </s>[INST]<|image|> and <|image|>"), ("assistant", ""), ("assistant", "[/INST] <<SYS>> ok")
    ]
    assert one.formatted.count("<|image|>") == 1 and [tuple(a) for a in one.attachments] == [("image", "a.png", 256)]
    learnt = [one.formatted[s.start : s.start + s.length] for s in one.loss_spans]
    assert learnt == ["", "[!/INST] <!<SYS>> ok"]
    assert [(t.role, t.text) for t in got[None].turns] == [("", "")]


def test_learnt_text_is_cut_out_by_its_spans(spark):
    # Made-up turns, long enough that spans cross blocks, with characters of two UTF-16 units.
    said = ["", "é😀\n" * 3000, "<|end|> ok", "x" * 4096, "</s>"]
    rows = [(1, k, role, t) for k, t in enumerate(said) for role in ("user", "assistant")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    formatted = chat.format_conversations(turns)
    digests = chat.conversation_digests(formatted).first()
    assert (digests.loss_chars, digests.loss_sha256) == (len("".join(said)), hashlib.sha256("".join(said).encode()).hexdigest())
    fewer = formatted.withColumn("loss_spans", F.slice("loss_spans", 3, 1))
    assert chat.conversation_digests(fewer).first().loss_chars == len(said[2])


def test_urls_are_judged_by_the_longest_rule_and_then_the_list(spark):
    cases = {
        "https://a.com/x": ("com/", "allow"), "http://com": (None, "allow"), "http://EXAMPLE.com/en/1?q": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"), "http://notexample.com/en/": ("com/", "allow"),
        "http://x.net/es/": ("net/es/", "block"), "http://x.org/p/?ref=1": (None, "block"), "http://x.org/q": (None, "allow"),
        None: (None, "allow"), "": (None, "allow"), "no host": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://www.x.org/p.html#top",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, listed).collect()}
    assert list(cases.values()) == [got[i] for i in range(len(cases))]
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_fingerprints_keep_likeness(odd_docs, no_docs, spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    lexicon = build_lexicon(docs)
    edited = docs.withColumn("text", F.concat("text", F.lit(" A few more words.")))
    a, b = (add_fingerprint(d, "text", n, lexicon).select("doc_id", n) for d, n in ((docs, "one"), (edited, "two")))
    near = a.join(b, "doc_id").select(likeness(F.col("one"), F.col("two")).alias("n")).agg(F.avg("n")).first()[0]
    assert near > 0.5
    rows = add_fingerprint(odd_docs, "text", "print", lexicon).select("text", "print", likeness(F.col("print"), F.col("print")).alias("n")).collect()
    assert all(r.n == 1 for r in rows)
    assert len({r.print for r in rows if r.text == "The same words again."}) == 1
    assert add_fingerprint(no_docs, "text", "print", build_lexicon(no_docs)).count() == 0


def test_languages_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = read_table(spark, sf001, "documents")
    held = F.col("doc_id") % 3 == 0
    model = language.train(docs.where(~held), per_language=100)
    got = language.identify_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    for row in language.identify_languages(odd_docs, model).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    assert language.train(no_docs) is None and language.identify_languages(odd_docs, None).where("lang_pred <> 'und'").count() == 0


def test_counts_of_a_text():
    text = "a b c a b c\nx #1\n\nx #1\nX!"
    assert text_counts(text)[:5] == (11, 14, 2, 1, 6)
    assert set(text_counts(None)) == set(text_counts(" \n")) == {0}


def plain_counts(text):
    """The first five counts, each straight from its definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
    lines = text.split("\n")
    copies = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(copies), len(repeated)


@given(st.text(alphabet="ab# \n\t\r\x0b\x1c\x85\xa0é😀", max_size=60))
def test_counts_equal_their_definitions(text):
    assert text_counts(text)[:5] == plain_counts(text)


def test_urls_against_plain_rules_and_a_plain_list(spark, sf001):
    """Every other page is listed under its own URL; the rules are matched one by one."""
    pages = read_table(spark, sf001, "pages").select("page_id", "url").where("url like '%://%'")
    rows = pages.select("*", canonical_url(F.col("url")).alias("canonical")).collect()
    urls, canonical = {r.page_id: r.url for r in rows}, {r.page_id: r.canonical for r in rows}
    listed = {c for i, c in canonical.items() if i % 2}
    got = judge_urls(pages, pages.where("page_id % 2 = 1")).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        host = host.lower()
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        by_list = "block" if canonical[row.page_id] in listed else "allow"
        assert row.verdict == (rule.verdict if rule else by_list)


def test_trees_follow_their_directions_and_learn():
    random = np.random.default_rng(3)
    x = random.random((3000, 2))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3)).astype(float)
    trees = quality_rules.fit_trees(x, y, np.array([-1, 0]))
    assert ((trees.log_odds(x) > 0) == y).mean() > 0.97
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.7)])
    assert (np.diff(trees.log_odds(line)) <= 1e-9).all()


@pytest.mark.parametrize("judge", [quality_classifier.judge_table, quality_rules.apply_rules])
def test_quality_verdicts(spark, sf001, judge, odd_docs, no_docs, labels):
    docs, known = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    taught, asked = known.where("doc_id % 2 = 0"), known.where("doc_id % 2 = 1").select("doc_id", F.col("quality").alias("truth"))
    got = judge(docs, taught).join(asked, "doc_id")
    if "base_failed" in got.columns:
        got = got.where("not base_failed")
    else:  # toxic texts are rejected whatever their quality
        assert not got.where("toxic and kept").count()
        got = got.withColumn("kept", F.col("quality") >= quality_classifier.LEAST_QUALITY)
    right = got.agg(F.avg((F.col("kept") == (F.col("truth") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert judge(odd_docs, labels).count() == odd_docs.count()
    assert judge(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert judge(no_docs, labels).count() == 0


def test_sites_count_by_their_labels(spark):
    """Made-up sites: (host, path) with texts of one probability, and how many of them are good."""
    groups = {("a", "x"): (0.5, 40, 38), ("a", "y"): (0.6, 2, 0), ("b", ""): (0.4, 60, 6), ("c", "x"): (0.7, 1, 1)}
    rows = [(h, p, q, int(i < good)) for (h, p), (q, n, good) in groups.items() for i in range(n)]
    hosts, paths = quality_classifier.site_shifts(spark.createDataFrame(rows, "host string, path string, text_quality double, quality int"))

    def shifts(sums):
        excess, scale = sum(s * s - c for s, c in sums.values()), sum(c * c for _, c in sums.values())
        return {k: s / (c + scale / excess) if excess > 0 else 0.0 for k, (s, c) in sums.items()}

    by_path = {k: (good - n * q, n * q * (1 - q)) for k, (q, n, good) in groups.items()}
    host = shifts({h: tuple(np.sum([v for k, v in by_path.items() if k[0] == h], axis=0)) for h in "abc"})
    path = shifts({k: (s - c * host[k[0]], c) for k, (s, c) in by_path.items()})
    assert {r.host: r.host_shift for r in hosts.collect()} == pytest.approx(host)
    assert {(r.host, r.path): r.path_shift for r in paths.collect()} == pytest.approx({k: host[k[0]] + v for k, v in path.items()})
    assert host["a"] > 1 and host["b"] < -1 and abs(host["c"]) < 0.5


def test_a_site_decides_where_texts_do_not(spark):
    """Made-up texts, all alike: only the site tells good from bad, also for documents without a label."""
    text = "The committee met on Tuesday to discuss the new timetable for the harbour ferry. " * 3
    docs = spark.createDataFrame([(i, text, "good" if i % 2 else "bad", "en") for i in range(200)], "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    got = quality_classifier.judge_table(docs, known).collect()
    assert len(got) == 200 and all(r.kept == (r.host == "good") for r in got)


def test_pipeline_stages_hand_on_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, sf0001), name)
        assert kept.columns == corpus_pipeline.COLUMNS
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_keeps_rows_with_missing_or_repeated_ids(spark, sf0001, odd_docs):
    docs, known = read_table(spark, sf0001, "documents").select(*corpus_pipeline.COLUMNS), read_table(spark, sf0001, "labels")
    labelled = docs.join(known, "doc_id", "left_semi")
    others = docs.join(known, "doc_id", "left_anti").dropDuplicates(corpus_pipeline.COLUMNS[1:])
    expected = sorted(r.text for r in corpus_pipeline.drop_low_quality(spark, labelled.union(others), sf0001).collect())
    nameless = others.withColumn("doc_id", F.lit(None).cast("long"))
    mixed = labelled.union(labelled).union(nameless)
    kept = corpus_pipeline.saved(corpus_pipeline.drop_low_quality(spark, mixed, sf0001), "kept")
    assert sorted(r.text for r in kept.collect()) == expected
    assert kept.where("doc_id is not null").select("doc_id").distinct().count() == len(expected)

    odd = odd_docs.withColumn("n_chars", F.length("text").cast("long")).select(*corpus_pipeline.COLUMNS)
    rows = corpus_pipeline.with_own_ids(odd.union(odd), known).collect()
    assert sorted(map(str, (r[1:] for r in rows))) == sorted(map(str, (r[1:] for r in odd.collect())))
    assert len({r.doc_id for r in rows} - {None}) == len(rows) and set(range(15)) <= {r.doc_id for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        odd = corpus_pipeline.saved(stage(spark, odd, sf0001), name)
        assert odd.select("doc_id").distinct().count() == odd.count()


def test_toxic_texts_are_rejected(spark):
    """Made-up texts: toxic ones hold inflected forms of one made-up stem or another made-up word."""
    plain = [" ".join(f"word{chr(97 + (i * k) % 23)}" for k in range(1, 61)) for i in range(80)]
    texts = [t + (f" grumblo{chr(97 + i % 9)}s." if i % 4 == 0 else " Zonk!" if i % 4 == 1 else "") for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)] + [(80, None, None, None)], "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame([(i, 1, int(i % 4 < 2)) for i in range(60)], "doc_id long, quality int, toxic int")
    toxic = {r["doc_id"] for r in quality_classifier.judge_table(docs, known).where("toxic and not kept").collect()}
    assert toxic == {i for i in range(80) if i % 4 < 2}
    assert quality_classifier.toxic_words(docs, known.limit(0)) == frozenset()

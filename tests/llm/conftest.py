import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A a\tB", "x" * 5000, "ab " * 3000, "İstanbul Σίσυφος 😀 é ½", "one\x1ctwo\x85three four",
    "The same words again.", "The same words again.", "a  b\n c ", "it's <|endoftext|> </s>", "\x00",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts with nulls, ties, repeats and columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, 7, 0.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "\n\n", None, None, None, None), (None, "no id", "en", "s1", 1, 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length int, kept double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 0, 0), (5, 1, 0), (6, None, None), (None, 1, 0), (10, 1, 0)], "doc_id long, quality int, toxic int")

import os

import pytest

LONG = "word " * 60_000


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges: missing, empty, blank, without letters, very long, repeated."""
    return [None, "", "  \n\t ", "12 34 !!", "é", "one two", LONG, "x" * 70_000, "the same text twice, word for word, here",
            "the same text twice, word for word, here"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None, "text", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, n_tokens int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]

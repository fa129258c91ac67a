import os

import pytest

ODD_TEXTS = [
    (1, "a b c"), (2, None), (3, ""), (4, "  \t\n"), (5, "a b c"), (5, "a b c"), (None, "a b c"), (6, "é   x"),
    (7, "word " * 30_000), (8, "x" * 200_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named as results are."""
    names = ("kept", "keep_id", "score", "epoch", "start", "ids", "content", "sequence_id", "n_words", "slot", "key", "leaf")
    rows = [(i, t, *("mine" for _ in names)) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]

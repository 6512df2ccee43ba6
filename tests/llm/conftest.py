import os

import pytest

TEXT_SCHEMA = "doc_id bigint, text string, id string, size int, words string"

# Made-up rows: null and empty texts, a null id, a repeated row, and columns whose names the
# operators use for columns of their own.
ODD_TEXTS = [
    (1, None, "x", 1, "a"), (2, "", "x", 1, "a"), (3, " \n\t ", "x", 1, "a"), (None, "one two", "x", 1, "a"),
    (4, "The MIT License. the mit license", None, None, None), (4, "The MIT License. the mit license", None, None, None),
    (5, "word " * 20_000, "x", 1, "a"), (6, "é" * 30_000, "x", 1, "a"), (7, "a b c d e f g", "x", 1, "a"),
]


@pytest.fixture()
def odd_texts(spark):
    return spark.createDataFrame(ODD_TEXTS, TEXT_SCHEMA)


@pytest.fixture()
def no_texts(spark):
    return spark.createDataFrame([], TEXT_SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

"""Fixtures of the training-data operators."""

import os

import pytest

#: Made up for the tests: texts with white space of all kinds, none at all, and none to read.
ODD_TEXTS = [None, "", " ", "one", "  two  spaces ", "tab\tand\nline \n end", "Ünïcode 東京 no break", "<|endoftext|> it's", "x" * 5000]


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "clash", 1.5) for i, t in enumerate([*ODD_TEXTS, *ODD_TEXTS, " ".join(["word and more"] * 3000)])]
    rows += [(None, "no id", None, None, None, None), (3, "repeated id", "en", "s1", "a", 0.0), (3, "repeated id", "en", "s1", "a", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string, target double")

"""The tokenizer files that the text operators are tested with."""

import os

import pytest


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: empty, null, spaces, endings, other scripts, special strings, long runs."""
    texts = [None, "", " ", "  ", "a  b", " a\n\n b\t\tc ", "it's they'll we're 're 'rx ''s a's 'S", "<|endoftext|>x <|endoftext|>", "日本語の文章 漢字"]
    texts += ["a" * 3000, " " * 900 + "b", "\x1c\x1d a\x85b　 c", "é \U0001f600‍\U0001f600 ΟΔΟΣ İ", "don't\r\n\r\n ok 1234", "a\x00b"]
    return texts + [" ".join(t for t in texts if t) * 20, "same text", "same text"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with columns whose names clash with those of results."""
    rows = [(i, t, "x", -1, None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int, score double")

"""The corpus pipeline and its stages on small made-up rows."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainpulse.session import shared_dir
from corpus_pipeline import drop_near_duplicates

ITEM = " ".join(f"question{i}" for i in range(12))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents, every fifth one toxic by a made-up word; then a copy, a leaked item, an empty and a null text."""
    texts = [" ".join(f"w{i * j % 97}x{i}" for j in range(1, 30)) + " scoundrel" * (i % 5 == 0) for i in range(400)]
    rows = [*enumerate(texts), (1000, texts[1]), (1001, f"some words {ITEM} and more"), (1002, ""), (1003, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (rows, "doc_id long, text string"),
        "labels": ([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("a", ITEM), ("b", None)], "item_id string, text string"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, dict(rows)


def test_run_keeps_clean_documents_and_only_its_result(spark, corpus, byte_bpe):
    folder, texts = corpus
    before = set(os.listdir(shared_dir(spark)))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {i for i in range(400) if i % 5} | {1002}  # the null text is a copy of the empty one
    library = Tokenizer.from_file(byte_bpe)
    assert all(list(r.ids) == library.encode(texts[i]).ids and r.n_tokens == len(r.ids) for i, r in found.items())
    assert len(set(os.listdir(shared_dir(spark))) - before) == 1


def test_filtering_stages_drop_what_they_are_for(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage, gone in ((corpus_pipeline.drop_toxic, set(range(0, 400, 5))), (corpus_pipeline.drop_benchmark_text, {1001})):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(texts) - gone


def test_stages_accept_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(5, a), (5, a), (None, a), (3, a), (7, b), (7, a), (None, c), (None, c), (9, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [(a, 3), (b, 7), (c, None), (d, 9)]

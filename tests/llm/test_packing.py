"""Packing: every token in exactly one piece, and related documents side by side."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainpulse.llm.packing import Shard, pack_documents

END = 2


def assert_whole(pieces, rows, word_bpe, window):
    """``rows`` are (id, text) with distinct ids."""
    library = Tokenizer.from_file(word_bpe)
    found, sequences = {}, {}
    for p in sorted(pieces.collect(), key=lambda p: (p.start, p.length)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.doc_tokens >= p.start + p.length
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, END] for i, t in rows}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total == window or total < window and total & (total - 1) == 0


def test_odd_texts_keep_every_token(spark, odd_docs, odd_texts, word_bpe):
    for shard_tokens in (1 << 20, 500):
        pieces = pack_documents(odd_docs, word_bpe, END, window=64, shard_tokens=shard_tokens)
        assert_whole(pieces, list(enumerate(odd_texts)), word_bpe, 64)


def test_very_long_text_and_hot_word(spark, word_bpe):
    rows = [(0, "one very long text " * 20_000)] + [(i, f"zyzzyva {i}") for i in range(1, 400)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), word_bpe, END, window=128, shard_tokens=1000)
    assert_whole(pieces, rows, word_bpe, 128)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark, word_bpe):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    pieces = pack_documents(docs, word_bpe, END)
    assert pieces.agg(F.sum("length")).first()[0] == 9
    assert {r.doc_id for r in pieces.collect()} == {1, None}


def test_no_documents(spark, word_bpe):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), word_bpe, END).collect() == []


def test_neighbours_are_ranked_as_by_plain_bm25():
    random = np.random.default_rng(5)
    documents = [random.zipf(1.5, random.integers(5, 60)) % 50 for _ in range(40)]
    mean = float(np.mean([len(d) for d in documents]))
    idf = np.array([np.log1p((40 - n + 0.5) / (n + 0.5)) for n in (sum(t in d for d in documents) for t in range(50))])

    def score(query, document):
        often = {t: int((document == t).sum()) for t in set(query.tolist())}
        norm = 1.2 * (0.25 + 0.75 * len(document) / mean)
        return sum(idf[t] * n * 2.2 / (n + norm) for t, n in often.items())

    shard = Shard(documents, idf, mean)
    shard.packed[:10] = shard.size[:10]
    for seed in range(10):
        ranked = list(shard.neighbours(seed))
        assert sorted(ranked) == list(range(10, 40))
        scores = [score(documents[seed], documents[i]) for i in ranked]
        assert np.allclose(scores, sorted(scores, reverse=True))


def test_a_window_holds_one_subject():
    """Two made-up subjects without a common word take turns in the shard, and still end up apart."""
    documents = [np.arange(16) + 16 * (i % 2) for i in range(32)]
    windows = list(Shard(documents, np.ones(32), 16.0).windows(64))
    assert all(len({document % 2 for document, _, _ in pieces}) == 1 for pieces in windows)

"""Counts, ids and files against the tokenizer's library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainpulse.llm.chunk_encoding import ChunkEncoder, chunk_ends, decode_ids, encode_digests, encode_texts
from chainpulse.llm.token_counts import TokenCounter, count_tokens
from chainpulse.llm.token_files import EliasFano, WordEncoder, read_documents, read_token_files, write_token_files


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def mixed():
    rnd = random.Random(1)
    parts = ["a", "b", "'", "s", "re", "ll", " ", "  ", "\n", "1", "!", "é", "the", " ", "漢", "v", "r", "e"]
    return ["".join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(1500)]


def test_small_chunks_count_and_encode_alike(byte_bpe, odd_texts, mixed):
    texts = [t or "" for t in odd_texts] + mixed
    spec = open(byte_bpe, encoding="utf-8").read()
    counter, encoder = TokenCounter(spec, chunk_chars=7), ChunkEncoder(spec, mean_bits=3, least_chunk=2)
    for text, ids in zip(texts, library_ids(byte_bpe, texts)):
        assert counter.count(text) == len(ids)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == text
    small = TokenCounter(spec, most_states=50, most_words=20)  # compiled anew all the time
    assert [small.count(t) for t in mixed[:200]] == [len(i) for i in library_ids(byte_bpe, mixed[:200])]


def test_shared_passages_are_cut_alike():
    rnd = random.Random(2)
    passage = bytes(rnd.choices(range(97, 123), k=20_000))
    cuts = [{passage[a:b] for a, b in zip(e, e[1:])} for e in ([x - n for x in chunk_ends(np.frombuffer(b"x" * n + passage, np.uint8)) if x > n] for n in (0, 777))]
    assert len(cuts[0] & cuts[1]) > 5


def test_token_reports(spark, byte_bpe, odd_docs, odd_texts):
    want = library_ids(byte_bpe, odd_texts)
    counts = {r.doc_id: r for r in count_tokens(odd_docs, byte_bpe, 100).collect()}
    digests = {r.doc_id: r for r in encode_digests(odd_docs, byte_bpe).collect()}
    for i, (text, ids) in enumerate(zip(odd_texts, want)):
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len((text or "").encode()), len(ids), len(ids) > 100)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    encoded = encode_texts(odd_docs, byte_bpe)
    assert {r.doc_id: r.text for r in decode_ids(encoded, byte_bpe).collect()} == {i: t or "" for i, t in enumerate(odd_texts)}
    assert count_tokens(odd_docs.limit(0), byte_bpe).count() == 0


def test_elias_fano_round_trip():
    rnd = np.random.default_rng(1)
    for n in (1, 2, 255, 256, 257, 3000):
        for gap in (1, 2, 50, 5000):
            values = np.cumsum(rnd.integers(0, gap, n))
            coded = EliasFano.of(values)
            assert (coded.all(n) == values).all()
            assert [coded.select(i) for i in range(0, n, 7)] == values[::7].tolist()
    assert (len(coded.low) + len(coded.high)) * 8 < n * (np.log2(gap) + 2)


def test_token_files_round_trip(spark, word_bpe, odd_docs, odd_texts, mixed, tmp_path):
    encoder = WordEncoder(open(word_bpe, encoding="utf-8").read(), most_words=100)
    for text, ids in zip(mixed, library_ids(word_bpe, mixed)):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == ids
    for name, docs, texts in (("all", odd_docs, odd_texts), ("none", odd_docs.limit(0), [])):
        write_token_files(docs, str(tmp_path / name), word_bpe, 2, segment_ids=50)
        found, start = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / name)).collect()}, 0
        assert len(found) == len(texts)
        for i, ids in enumerate(library_ids(word_bpe, texts)):
            ids = [*ids, 2]
            assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_single_documents_are_fetched_from_token_files(spark, word_bpe, odd_docs, odd_texts, tmp_path):
    repeated = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(3, "again"), (None, "lost")], "doc_id long, text string"))
    write_token_files(repeated, str(tmp_path / "files"), word_bpe, 2, segment_ids=50)
    wanted = spark.createDataFrame([(3,), (3,), (7,), (9,), (None,), (10_000,)], "doc_id long")
    found = sorted((r.doc_id, list(r.ids)) for r in read_documents(spark, str(tmp_path / "files"), wanted).collect())
    texts = [(3, odd_texts[3]), (3, "again"), (7, odd_texts[7]), (9, odd_texts[9])]
    assert found == sorted((i, [*ids, 2]) for (i, _), ids in zip(texts, library_ids(word_bpe, [t for _, t in texts])))

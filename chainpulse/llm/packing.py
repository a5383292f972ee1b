"""Training sequences of related documents, packed by lexical retrieval.

Documents are encoded once and dealt to shards by the rarest word piece that they have, so
that related ones meet. Each shard gets an inverted index with BM25 weights, whose document
frequencies come from the whole corpus. A seed document is the query; the unused documents
that the index ranks highest fill its window one after another. The last one is cut, and
what is left of it seeds the next window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_step
from .columns import shipped
from .token_files import WordEncoder

#: Tokens in a shard, about, but for a longer document. A task holds one shard at a time.
SHARD_TOKENS = 1 << 20
#: A seed is looked up by its rarest pieces.
QUERY_TERMS = 64
#: Documents whose ids a task unpacks at once.
FEW = 500
#: Saturation and length normalisation of BM25.
K1, B = 1.2, 0.75
ENCODED = "row bigint, doc_id bigint, rarest bigint, n_tokens bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks with its words."""
    return WordEncoder(tokenizer_json)


class Shard:
    """An inverted index over the token ids of some documents, and how many of each are packed."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_tokens: float):
        self.documents, self.idf, n = documents, idf, len(documents)
        self.packed = np.zeros(n, np.int64)
        self.size = np.array([len(ids) for ids in documents])
        # A posting for each token and document, in that order.
        pairs = np.sort(np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), self.size))
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        often = np.diff(first, append=len(pairs))
        tokens, self.holder = np.divmod(pairs[first], n)
        norm = K1 * (1 - B + B * self.size / mean_tokens)
        self.weight = idf[tokens] * often * (K1 + 1) / (often + norm[self.holder])
        self.bounds = np.searchsorted(tokens, np.arange(len(idf) + 1))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Documents with something left to pack, the best match first; of equal ones, the first in the shard."""
        terms = np.unique(self.documents[seed])
        terms = terms[np.argsort(-self.idf[terms], kind="stable")[:QUERY_TERMS]]
        lists = [slice(a, b) for a, b in zip(self.bounds[terms], self.bounds[terms + 1])]
        score = np.bincount(np.concatenate([self.holder[s] for s in lists]), np.concatenate([self.weight[s] for s in lists]), len(self.size))
        unused = np.flatnonzero(self.packed < self.size)
        yield from unused[np.argsort(-score[unused], kind="stable")].tolist()

    def windows(self, window: int) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences as lists of (document, start, length).

        All but the last few are full. What is left then becomes sequences whose lengths are
        powers of two, which need no padding.
        """
        left, seed, following = int(self.size.sum()), 0, 0
        while left:
            room = window if left >= window else 1 << left.bit_length() - 1
            left -= room
            while self.packed[seed] == self.size[seed]:
                seed = following = following + 1
            pieces = []
            for document in chain([seed], self.neighbours(seed)):
                start = int(self.packed[document])
                length = min(room, int(self.size[document]) - start)
                self.packed[document] += length
                pieces.append((document, start, length))
                room -= length
                if not room:
                    break
            yield pieces
            seed = pieces[-1][0]


def document_frequencies(encoded: DataFrame, kind: str, vocabulary: int) -> np.ndarray:
    """In how many documents each token stands, over all documents; the driver gets one number for each token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for texts in (batch.slice(start, FEW) for batch in batches for start in range(0, batch.num_rows, FEW)):
            parts = [np.frombuffer(ids.as_buffer(), kind) for ids in texts.column(0)]
            pairs = np.sort(np.repeat(np.arange(len(parts)), [len(p) for p in parts]) * vocabulary + np.concatenate(parts))
            total += np.bincount(pairs[np.flatnonzero(np.diff(pairs, prepend=-1))] % vocabulary, minlength=vocabulary)
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "documents"])

    counts = encoded.select("ids").mapInArrow(count, "token bigint, documents bigint").groupBy("token").agg(F.sum("documents"))
    found = np.zeros(vocabulary)
    for token, documents in counts.collect():
        found[token] = documents
    return found


def deal_to_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Adds ``shard``: documents in the order of their rarest piece, cut into runs of about ``shard_tokens``.

    A piece that many documents share spreads over as many shards as it fills. There is one
    row for each piece of the vocabulary, so they can be added up in one task and broadcast.
    """
    before = Window.orderBy("rarest").rowsBetween(Window.unboundedPreceding, -1)
    sizes = encoded.groupBy("rarest").agg(F.sum("n_tokens").alias("tokens"))
    places = sizes.select("rarest", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("place"))
    among = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / F.lit(1 << 20)
    shard = F.floor((F.col("place") + F.col("tokens") * among) / shard_tokens)
    return encoded.join(F.broadcast(places), "rarest").select(shard.alias("shard"), "rarest", "row", "doc_id", "ids")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096, shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Packs every token of every document into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the token
    ``ids`` as little-endian unsigned 32-bit integers. Whole texts are encoded, and ``end_id``
    ends each; a null text counts as an empty one. Repeated rows are documents of their own.
    Other columns are ignored. Each shard ends with a few shorter sequences, whose lengths are
    powers of two. The encoded documents stay in the shared folder, as the result reads them.
    """
    spark = docs.sparkSession
    tokenizer = shipped(spark, tokenizer_path)
    vocabulary = max(end_id + 1, word_encoder(tokenizer.value).library.get_vocab_size())
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer.value), np.array([end_id], kind)
        for rows in (batch.slice(start, FEW) for batch in batches for start in range(0, batch.num_rows, FEW)):
            ids = [np.concatenate([np.frombuffer(encoder.encode(t.as_py() or ""), f"<u{encoder.id_bytes}"), end]) for t in rows.column(2)]
            numbers = [pa.array([int(i.max()) for i in ids], pa.int64()), pa.array([len(i) for i in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *numbers, pa.array([i.tobytes() for i in ids], pa.binary())], ["row", "doc_id", "rarest", "n_tokens", "ids"])

    # A vocabulary lists its pieces by how often they occur, so a document's highest id is its rarest piece.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    encoded, _ = write_step(texts.mapInArrow(encode, ENCODED), "encoded")
    n, tokens = encoded.agg(F.count(F.lit(1)), F.sum("n_tokens")).first()
    holders = document_frequencies(encoded, kind, vocabulary)
    statistics = spark.sparkContext.broadcast((np.log1p((n - holders + 0.5) / (holders + 0.5)), (tokens or 0) / max(n, 1)))

    def packed(number: int, documents: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for sequence, pieces in enumerate(Shard([ids for _, ids in documents], *statistics.value).windows(window), number << 32):
            offset = 0
            for i, start, length in pieces:
                doc_id, ids = documents[i]
                rows.append((doc_id, start, length, len(ids), sequence, offset, ids[start : start + length].astype("<u4").tobytes()))
                offset += length
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECE_TYPE)], schema=PIECE_TYPE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, current = [], None
        for batch in batches:
            for shard, doc_id, ids in zip(*batch.columns):
                if documents and shard != current:
                    yield packed(current.as_py(), documents)
                    documents = []
                current = shard
                documents.append((doc_id.as_py(), np.frombuffer(ids.as_py(), kind)))
        if documents:
            yield packed(current.as_py(), documents)

    dealt = deal_to_shards(encoded, shard_tokens).repartition("shard").sortWithinPartitions("shard", "rarest", "row")
    return dealt.select("shard", "doc_id", "ids").mapInArrow(pack, PIECES)


PIECE_TYPE = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])

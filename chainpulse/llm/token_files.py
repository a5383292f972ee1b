"""Token-id files: concatenated ids with Elias-Fano coded document boundaries.

A file is a Parquet table of segments, written by Spark, so a lost task leaves nothing
behind. A segment holds the ids of documents in ascending ``doc_id`` order as one
little-endian array (two bytes an id where the vocabulary allows), and the end of each
document in it as an Elias-Fano sequence: about two bits and the logarithm of the mean
length for each document instead of 64. Any boundary is found by a select on the upper
bits, which starts at the nearest of the sampled positions.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .columns import shipped
from .token_counts import character_bytes

#: Ids in a segment, but for one longer document.
SEGMENT_IDS = 1 << 20
#: Words whose ids a worker keeps; beyond them it starts afresh.
MOST_WORDS = 1_000_000
SEGMENTS = "shard int, segment int, doc_ids array<bigint>, n_ids bigint, id_bytes int, low_bits int, low binary, high binary, samples binary, ids binary"
DOCUMENTS = "shard int, segment int, doc_id bigint, start_in_segment bigint, n_tokens bigint, ids_crc32 bigint"


class EliasFano:
    """Ascending integers from 0 on in near-minimal space.

    The ``low_bits`` lower bits stand side by side in ``low``. The upper parts are unary in
    ``high``: value number i sets bit (its upper part + i). ``samples`` holds the position of
    every 256th set bit, so that a select reads a short stretch only.
    """

    EVERY = 256

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.low_bits, self.low, self.high = low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[:: cls.EVERY].astype("<u4").tobytes())

    def _lower(self, first: int, n: int) -> np.ndarray:
        start = first * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : (start + n * self.low_bits + 7) // 8])[start % 8 :][: n * self.low_bits]
        return bits.reshape(n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value number ``i``."""
        sample, left, at = int(self.samples[i // self.EVERY]), i % self.EVERY, 0
        byte, skip = divmod(sample, 8)
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte + at : byte + at + 64])[skip:]) + skip
            if left < len(ones):
                position = (byte + at) * 8 + int(ones[left])
                return (position - i << self.low_bits) + int(self._lower(i, 1)[0])
            left, at, skip = left - len(ones), at + 64, 0

    def all(self, n: int) -> np.ndarray:
        """The first ``n`` values."""
        upper = np.flatnonzero(np.unpackbits(self.high))[:n] - np.arange(n)
        return (upper << self.low_bits) + self._lower(0, n)


class WordEncoder(dict):
    """Ids of texts, word by word between white space, each word encoded once.

    Valid for tokenizers that drop white space: their tokens never reach across it. Words in
    Latin letters go straight to a merge table made of the tokenizer's vocabulary, where the
    byte 255, which no text has, marks a word's end. All others go to the tokenizer's library.
    """

    #: Characters that Python counts as white space and tokenizers don't.
    CONTROLS = re.compile("[\x1c-\x1f]")
    LATIN = re.compile("[!-~\u00a1-\u024f]+")

    def __init__(self, tokenizer_json: str, most_words: int = MOST_WORDS):
        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.id_bytes = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.most_words = most_words
        self.added = [t["content"] for t in spec.get("added_tokens") or ()]
        cut = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(cut).findall
        of_char, end = character_bytes(), spec["model"]["end_of_word_suffix"]
        ranks = {bytes(of_char[c] for c in t.removesuffix(end)) + b"\xff" * t.endswith(end): i for t, i in spec["model"]["vocab"].items() if t not in self.added}
        self.table = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        if self._by_library(" \n a b") != self._by_library("a") + self._by_library("b"):
            raise ValueError("this tokenizer keeps white space; its texts can't be encoded word by word")

    def _by_library(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        if self.LATIN.fullmatch(word) and not any(t in word for t in self.added):
            text = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
            found = [i for piece in self.pieces(text) for i in self.table(piece.encode() + b"\xff")]
        else:
            found = self._by_library(word)
        ids = self[word] = struct.pack(f"<{len(found)}{'H' if self.id_bytes == 2 else 'I'}", *found)
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.most_words:
            self.clear()
        return b"".join(map(self.__getitem__, [text] if self.CONTROLS.search(text) else text.split()))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer: Broadcast) -> WordEncoder:
    """One encoder per Python worker, kept between tasks with its words."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer.value)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, segment_ids: int = SEGMENT_IDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes the segments to ``path``.

    Documents are dealt to shards by ranges of ``doc_id``; null ids come first, and equal
    ones side by side. A null text counts as an empty one and has the end id only. Nothing
    but a stretch of one segment is held by a task at a time.
    """
    tokenizer = shipped(docs.sparkSession, tokenizer_path)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        kind = f"<u{encoder.id_bytes}"
        end, shard, segment = np.array([end_id], kind).tobytes(), 0, 0
        doc_ids, parts, ends = [], [], []

        def full() -> pa.RecordBatch:
            bounds = EliasFano.of(np.array(ends, np.int64))
            row = (shard, segment, doc_ids, ends[-1], encoder.id_bytes, bounds.low_bits, bounds.low.tobytes(), bounds.high.tobytes(), bounds.samples.tobytes(), b"".join(parts))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, [f.type for f in SEGMENT_TYPE])], schema=SEGMENT_TYPE)

        for batch in batches:
            for at, doc_id, text in zip(*batch.columns):
                shard = at.as_py()
                parts.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                ends.append((ends[-1] if ends else 0) + len(parts[-1]) // encoder.id_bytes)
                if ends[-1] >= segment_ids:
                    yield full()
                    segment += 1
                    doc_ids, parts, ends = [], [], []
        if ends:
            yield full()

    sorted_docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sorted_docs.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(segments, SEGMENTS).write.parquet(path)


SEGMENT_TYPE = pa.schema(
    [("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("low_bits", pa.int32())]
    + [(name, pa.binary()) for name in ("low", "high", "samples", "ids")]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                ends = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"]).all(n)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64())]
                columns += [pa.array(x, pa.int64()) for x in (starts, ends - starts, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "segment", "doc_id", "start_in_segment", "n_tokens", "ids_crc32"])

    # One row per shard passes through a single task; the segments of a shard are summed apart.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = stored.select("shard", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("segment_start")).join(offsets, "shard")
    start = (F.col("shard_start") + F.col("segment_start") + F.col("start_in_segment")).alias("start")
    return stored.mapInArrow(documents, DOCUMENTS).join(places, ["shard", "segment"]).select("doc_id", start, "n_tokens", "ids_crc32")


def read_documents(spark: SparkSession, path: str, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and token ``ids`` of the documents whose ids are in ``wanted``.

    Only the lists of ids are searched. Of the segments with a wanted document, each document's
    two boundaries are selected, and nothing else is decoded. Documents with the same id all come,
    ids that the files don't have give no row, and repeated ones in ``wanted`` count once.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    places = stored.select("shard", "segment", F.posexplode("doc_ids").alias("place", "doc_id"))
    asked = places.join(wanted.select(F.col(id_col).cast("bigint").alias("doc_id")).distinct(), "doc_id").groupBy("shard", "segment").agg(F.collect_list("place").alias("places"))
    columns = ["places", "doc_ids", "id_bytes", "low_bits", "low", "high", "samples", "ids"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ends, size = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"]), row["id_bytes"]
            bounds = [(ends.select(place - 1) if place else 0, ends.select(place)) for place in row["places"]]
            ids = [np.frombuffer(row["ids"][size * a : size * b], f"<u{size}").astype(np.int64) for a, b in bounds]
            yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][place] for place in row["places"]], pa.int64()), pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])

    return stored.join(asked, ["shard", "segment"]).select(columns).mapInArrow(fetch, "doc_id bigint, ids array<bigint>")

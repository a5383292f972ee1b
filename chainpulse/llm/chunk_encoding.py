"""Byte-level BPE encoding that reuses chunks which documents share, and decoding.

Texts are cut where a rolling hash of the last bytes says so. The cuts depend on content
alone, so a passage that stands in many documents is cut alike in each, and each worker
encodes such a chunk once. A cut may fall inside a word or a run of spaces. Every join is
therefore repaired: the text from the last certain word end before the cut to the first
one after it is encoded anew, and replaces the tokens on both sides. At these two places
tokens end whatever surrounds them, so the sequence agrees exactly with that of the whole
text.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import shipped, text_function
from .token_counts import PATTERN, character_bytes

#: Bytes that the rolling hash sees, the mean distance of cuts as a power of two, and the least distance.
WINDOW, MEAN_BITS, LEAST_CHUNK = 16, 10, 256
#: Bytes of chunk text whose tokens a worker keeps; beyond them it starts afresh.
MOST_KEPT = 24_000_000
ENCODED = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def chunk_ends(text: np.ndarray, mean_bits: int = MEAN_BITS, least: int = LEAST_CHUNK) -> list[int]:
    """Ends of the content-defined chunks of a text given as UTF-8 bytes; none splits a character."""
    n = len(text)
    if n <= 2 * least:
        return [n] if n else []
    rolled, factor = text.astype(np.uint32) + np.uint32(1), 0x9E3779B1
    span = 1
    while span < WINDOW:  # the hash of 2k bytes from those of its halves
        rolled[span:] += rolled[:-span] * np.uint32(pow(factor, span, 1 << 32))
        span *= 2
    cut = (rolled[:-1] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - mean_bits) == 0
    ends, before = [], 0
    for end in (np.flatnonzero(cut & (text[1:] & 0xC0 != 0x80)) + 1).tolist():
        if end - before >= least:
            ends.append(before := end)
    return [*ends, n] if before < n else ends


def certain_ends(text: np.ndarray) -> np.ndarray:
    """Positions between a visible ASCII character and a space or line break: words end there in any context."""
    after = text[1:]
    return np.flatnonzero((text[:-1] > 32) & (text[:-1] < 127) & ((after == 32) | (after == 10))) + 1


class ChunkEncoder:
    """Encodes and decodes whole texts as the tokenizer's library does for the same file."""

    def __init__(self, tokenizer_json: str, mean_bits: int = MEAN_BITS, least_chunk: int = LEAST_CHUNK, most_kept: int = MOST_KEPT):
        spec = json.loads(tokenizer_json)
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if spec.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or model["type"] != "BPE":
            raise ValueError("chunks need a byte-level BPE tokenizer without normalizer and prefix space")
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        of_char = character_bytes()
        ranks = {bytes(of_char[c] for c in t): i for t, i in model["vocab"].items() if t not in self.added}
        merged = [ranks[bytes(of_char[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of this vocabulary aren't in the order of its ids")
        self.bpe = tiktoken.Encoding("chunks", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.added.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.mean_bits, self.least_chunk, self.most_kept = mean_bits, least_chunk, most_kept
        self.known: dict[bytes, array] = {}
        self.kept = self.reused = 0

    def _chunk(self, chunk: bytes) -> array:
        ids = self.known.get(chunk)
        if ids is None:
            if self.kept > self.most_kept:
                self.known.clear()
                self.kept = 0
            ids = self.known[chunk] = array("i", self.bpe.encode_ordinary(chunk.decode()))
            self.kept += len(chunk)
        else:
            self.reused += len(chunk)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        raw = text.encode()
        codes = np.frombuffer(raw, np.uint8)
        ends = chunk_ends(codes, self.mean_bits, self.least_chunk)
        if len(ends) < 2:
            return list(self._chunk(raw)) if raw else []
        sure, size = certain_ends(codes), self.bytes_of
        ids: list[int] = []
        start = done = 0
        for end, nearest in zip(ends, np.searchsorted(sure, [0, *ends[:-1]]).tolist()):
            # done: the bytes that ids covers; sure[nearest] is the first certain end from start on
            if start and done == start and not (nearest < len(sure) and sure[nearest] == start):
                left = int(sure[nearest - 1]) if nearest else 0
                right = int(sure[nearest]) if nearest < len(sure) else len(raw)
                while done > left:
                    done -= len(size[ids.pop()])
                ids += self.bpe.encode_ordinary(raw[left:right].decode())
                done = right
            if done < end:
                tokens, at, skip = self._chunk(raw[start:end]), start, 0
                while at < done:
                    at += len(size[tokens[skip]])
                    skip += 1
                ids += tokens[skip:] if skip else tokens
                done = end
            start = end
        return ids

    def encode(self, text: str) -> list[int]:
        if not self.split or not self.split.search(text):
            return self._encode_plain(text)
        return [i for part in self.split.split(text) for i in ([self.added[part]] if part in self.added else self._encode_plain(part))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(tokenizer: Broadcast) -> ChunkEncoder:
    """One encoder per Python worker, kept between tasks with its chunks."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer.value)
    return _encoders[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row of ``docs``; a null text has no ids."""
    tokenizer = shipped(docs.sparkSession, tokenizer_path)

    def start():
        encoder = _encoder(tokenizer)
        return lambda text: (np.array(encoder.encode(text), np.int32),)  # four bytes an id, as a batch has millions

    return docs.select(F.col(id_col), text_function(start, "ids array<int>")(text_col).alias("of")).select(id_col, "of.ids")


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` for every row of token ids; null ids give an empty text."""
    tokenizer = shipped(encoded.sparkSession, tokenizer_path)

    def start():
        encoder = _encoder(tokenizer)
        return lambda ids: (encoder.decode(ids),)

    return encoded.select(F.col(id_col), text_function(start, "text string")(ids_col).alias("of")).select(id_col, "of.text")


def encode_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids and of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by commas. A null text counts as an empty
    one. Rows repeat as in ``docs``, and its other columns are ignored.
    """
    tokenizer = shipped(docs.sparkSession, tokenizer_path)

    def start():
        encoder = _encoder(tokenizer)
        written = {i: str(i) for i in encoder.bytes_of}

        def of(text: str) -> tuple:
            ids = encoder.encode(text)
            listed, decoded = ",".join(map(written.__getitem__, ids)).encode(), encoder.decode(ids).encode()
            return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return of

    digests = docs.select(F.col(id_col), text_function(start, ENCODED)(text_col).alias("of"))
    return digests.select(id_col, "of.n_tokens", "of.ids_sha256", "of.decoded_sha256")

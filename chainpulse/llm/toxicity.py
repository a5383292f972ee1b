"""Toxicity scores by logistic regression, trained online with FTRL-proximal.

A text's features are its distinct words, pairs of neighbouring words, and pairs with one
word between them, hashed into a fixed number of weights. Each weight has its own learning
rate, which falls with the squared gradients it has seen, so that rare words learn fast
and frequent ones settle. The L1 term keeps a weight at zero until the evidence for it
adds up. A few thousand weights remain, which are sent to every executor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_step
from .columns import text_function
from .decontamination import words_of

#: Labelled texts learned from, about; a larger set is sampled by a hash of the id.
MOST_LEARNED = 12_000
#: Word hashes that a worker keeps; beyond them it starts afresh.
MOST_WORDS = 300_000


class Settings(NamedTuple):
    """``alpha``, ``beta``: learning rates; ``l1``, ``l2``: regularisation; ``dimensions``: number of hashed weights.

    Features that fewer than ``least_texts`` of the learned texts have are left out.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    dimensions: int = 1 << 21
    passes: int = 3
    least_texts: int = 3


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


_hashes = WordHashes()


def features(text: str, dimensions: int) -> np.ndarray:
    """Hashed words, neighbouring pairs and pairs around a word; repeats included."""
    words = words_of(text)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    around = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:] * np.uint64(3)
    return (np.concatenate([h, pairs, around]) >> np.uint64(20)) % np.uint64(dimensions)


class Model(NamedTuple):
    """Weights that aren't zero by feature, in ascending order, and the constant."""

    feature: np.ndarray
    weight: np.ndarray
    constant: float
    dimensions: int

    def score(self, text: str) -> float:
        found = features(text, self.dimensions)
        total = self.constant
        if len(self.feature) and len(found):
            at = np.minimum(np.searchsorted(self.feature, found), len(self.feature) - 1)
            total += self.weight[np.unique(at[self.feature[at] == found])].sum()
        return 1 / (1 + math.exp(-min(35.0, total))) if total > -35.0 else 0.0


def train(texts: list[str], labels: list[int], settings: Settings = Settings()) -> Model:
    """Learns from the texts in the order given, several times over."""
    s, size = settings, settings.dimensions + 1  # the last weight is the constant, which isn't regularised
    z, n = np.zeros(size), np.zeros(size)
    rows = [np.unique(features(t, s.dimensions)).astype(np.int64) for t in texts]
    seen = np.zeros(size, np.int32)
    for f in rows:
        seen[f] += 1
    seen[-1] = s.least_texts
    rows = [np.append(f, s.dimensions)[seen[np.append(f, s.dimensions)] >= s.least_texts] for f in rows]

    def weights(f: np.ndarray | slice) -> np.ndarray:
        zf = z[f]
        w = (np.sign(zf) * s.l1 - zf) / ((s.beta + np.sqrt(n[f])) / s.alpha + s.l2)
        w[np.abs(zf) <= s.l1] = 0.0
        w[-1] = -zf[-1] / ((s.beta + math.sqrt(n[-1])) / s.alpha)
        return w

    for _ in range(s.passes):
        for f, label in zip(rows, labels):
            w = weights(f)
            gradient = 1 / (1 + math.exp(-max(-35.0, min(35.0, w.sum())))) - label
            rate = (np.sqrt(n[f] + gradient * gradient) - np.sqrt(n[f])) / s.alpha
            z[f] += gradient - rate * w
            n[f] += gradient * gradient
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return Model(kept.astype(np.uint64), w[kept], float(w[-1]), s.dimensions)


def learn(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), most: int = MOST_LEARNED, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model from the texts that ``labels`` marks with 0 or 1; rows without a mark are left out.

    About ``most`` of them are used, chosen by a hash of the id, so that one task can learn
    from them in a fixed order. Without any labelled text every score is 0.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30))
    share = min(1.0, most / max(1, marked.count()))
    chosen, _ = write_step(marked.withColumn("place", place).where(F.col("place") < int(share * (1 << 30))), "labels")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(chosen, "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        if rows:
            model = train([text or "" for text, _ in rows], [label for _, label in rows], settings)
            columns = [pa.array([model.feature.astype(np.int64)]), pa.array([model.weight]), pa.array([model.constant])]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "weight", "constant"])

    ordered = texts.repartition(1).sortWithinPartitions("place", "doc_id", "label", F.xxhash64("text")).select("text", "label")
    row = ordered.mapInArrow(fit, "feature array<bigint>, weight array<double>, constant double").first()
    if row is None:
        return Model(np.array([], np.uint64), np.array([]), -math.inf, settings.dimensions)
    return Model(np.array(row["feature"], np.uint64), np.array(row["weight"], float), row["constant"], settings.dimensions)


def score_column(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """The probability that a text is toxic; an empty or null text gets that of the constant."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return text_function(lambda: lambda text: (sent.value.score(text),), "score double")(text_col)["score"]


def is_held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, settings: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``.

    Held-out rows are scored like all others, but nothing is learned from them. A null text
    counts as an empty one, each of repeated rows is scored, and other columns are ignored.
    """
    model = learn(docs, labels.where(~is_held_out(id_col)), settings, id_col=id_col, text_col=text_col)
    scored = docs.select(F.col(id_col), is_held_out(id_col).alias("held_out"), score_column(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

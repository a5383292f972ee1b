"""Near-duplicate embeddings through an inverted file with product quantisation.

Vectors are dealt to lists by their nearest coarse centre. Their residuals from it are
coded in subspaces, one byte each. Neighbouring lists form blocks, and a vector is sent to
each block with a list that a vector close to it can stand in. How many those are depends
on how clustered the vectors are: no list is passed over that may hold a link. Where two
blocks meet, estimates come from small tables, one entry for each subspace and codeword.
The length that the code misses of a residual bounds the error, so a pair is passed over
only if its cosine can't reach the threshold. All others are compared exactly, in double
precision; only counts and connecting links leave a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import write_step
from .block_pairs import Forest

#: Numbers in the vectors that the index is fitted on, about; vectors in a list on average, and compared in one group at most, about.
MOST_FITTED, LIST_SIZE, MOST_IN_GROUP = 1_500_000, 500, 10_000
#: Blocks that a small table is dealt to, so that several tasks share the work.
LEAST_BLOCKS = 8
FOUND = "id bigint, links bigint, other bigint"
CODED = "id bigint, copies bigint, vector array<float>, place bigint, list int, codes binary, missed double"


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def k_means(points: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        home = nearest(points, centres)
        size = np.bincount(home, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, home, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


class Index(NamedTuple):
    """Coarse centres, and codewords by subspace (of equal width, the last filled up with zeros)."""

    centres: np.ndarray
    codewords: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, vectors: int, subspaces: int = 8) -> "Index":
        """``vectors``: how many there are in all."""
        centres = k_means(sample, max(1, min(vectors // LIST_SIZE, len(sample) // 16)), 1)
        residual = cls._cut(sample - centres[nearest(sample, centres)], subspaces)
        return cls(centres, np.stack([k_means(residual[:, m], 256, 2 + m) for m in range(residual.shape[1])]))

    @staticmethod
    def _cut(points: np.ndarray, subspaces: int) -> np.ndarray:
        width = -(-points.shape[1] // subspaces)
        return np.pad(points, ((0, 0), (0, width * subspaces - points.shape[1]))).reshape(len(points), subspaces, width)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lists, codes, and the length that the codes miss."""
        home = nearest(points, self.centres)
        residual = self._cut(points - self.centres[home], self.codewords.shape[0])
        codes = np.stack([nearest(residual[:, m], words) for m, words in enumerate(self.codewords)], 1)
        coded = np.stack([words[codes[:, m]] for m, words in enumerate(self.codewords)], 1)
        return home, codes.astype(np.uint8), np.linalg.norm((residual - coded).reshape(len(points), -1), axis=1)

    def within_reach(self, points: np.ndarray, home: np.ndarray, least_cosine: float) -> np.ndarray:
        """For each point and list, whether a unit vector with that cosine or more to the point can be in the list.

        Such a vector is at least as near to the list's centre as to the point's own one. Its
        product with the difference of the two is then no less than half that of their squares,
        and the largest product within the angle around the point is known.
        """
        square, product = (self.centres**2).sum(1), points @ self.centres.T
        along = product - np.take_along_axis(product, home[:, None], 1)
        apart = np.maximum(square + square[home][:, None] - 2 * (self.centres @ self.centres.T)[home], 0)
        tilted = least_cosine * along + np.sqrt(max(0.0, 1 - least_cosine**2)) * np.sqrt(np.maximum(apart - along**2, 0))
        most = np.where(along >= least_cosine * np.sqrt(apart), np.sqrt(apart), tilted)
        return most >= (square - square[home][:, None]) / 2 - 1e-6

    def estimate(self, queries: np.ndarray, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Products of coded vectors (rows) with the queries (columns), from tables of all centres and codewords with each query."""
        total = (self.centres @ queries.T).astype(np.float32)[home]
        tables = (self.codewords @ self._cut(queries, self.codewords.shape[0]).transpose(1, 2, 0)).astype(np.float32)
        for table, code in zip(tables, codes.T):
            total += table[code]
        return total


class Layout(NamedTuple):
    """Lists in an order that keeps neighbours together, cut into blocks of equal numbers of rows."""

    order: np.ndarray
    start: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def of(cls, centres: np.ndarray, rows: np.ndarray, size: int) -> "Layout":
        """``rows``: how many each list has."""
        used = np.flatnonzero(rows)
        areas = k_means(centres[used], -(-int(rows.sum()) // size), 1)
        order = used[np.argsort(nearest(centres[used], areas), kind="stable")]
        start = np.zeros(len(rows), np.int64)
        start[order] = np.cumsum(rows[order]) - rows[order]
        return cls(order, start, rows, size)

    def block(self, home: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The block of rows in these lists, spread over the list by ``place``, a number below 2**30."""
        return (self.start[home] + (place * self.rows[home] >> 30)) // self.size

    def blocks(self, lists: np.ndarray) -> np.ndarray:
        """For each row of flags by list, flags of the blocks that these lists reach into."""
        first = self.start[self.order]
        edges = np.arange(0, int(self.rows.sum()), self.size)
        low = np.searchsorted(first, edges, "right") - 1
        high = np.searchsorted(first, edges + self.size, "left")
        before = np.pad(np.cumsum(lists[:, self.order], 1), ((0, 0), (1, 0)))
        return before[:, high] > before[:, low]


def _stacked(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten())
    return flat.reshape(len(column), -1)


def _links(classes: DataFrame, width: int, n: int, least_cosine: float, most_in_group: int) -> DataFrame:
    """``id``, ``links`` and a linked ``other`` for every of ``n`` distinct vectors of one length that has links."""
    spark = classes.sparkSession
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30))
    share = min(1.0, MOST_FITTED / width / n)
    sample = classes.where(place < int(share * (1 << 30))).orderBy("id").select("vector").toArrow()["vector"].combine_chunks()
    fitted = Index.fit(unit(_stacked(sample)), n)
    index = spark.sparkContext.broadcast(fitted)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            home, codes, missed = index.value.encode(unit(_stacked(batch["vector"])))
            found = [pa.array(home.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(missed)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "list", "codes", "missed"])

    spread = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(1 << 30)).alias("place")
    coded, _ = write_step(classes.select("id", "copies", "vector", spread).mapInArrow(encode, CODED), "coded")
    rows_of = np.zeros(len(fitted.centres), np.int64)
    for number, count in coded.groupBy("list").count().collect():
        rows_of[number] = count
    size = max(1, min(most_in_group // 2, -(-n // LEAST_BLOCKS)))
    layout = spark.sparkContext.broadcast(Layout.of(fitted.centres, rows_of, size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            home = np.asarray(batch["list"])
            block = layout.value.block(home, np.asarray(batch["place"]))
            lists = index.value.within_reach(unit(_stacked(batch["vector"])), home, least_cosine)
            row, partner = np.nonzero(layout.value.blocks(lists))
            for i in range(0, len(row), 4096):
                r, other = row[i : i + 4096], partner[i : i + 4096]
                sides = [pa.array(x.astype(np.int32)) for x in (block[r], np.minimum(block[r], other), np.maximum(block[r], other))]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(r)).columns, *sides], [*batch.schema.names, "block", "lo", "hi"])

    def compare(group: pa.Table) -> pa.Table:
        column = {name: group[name].combine_chunks() for name in group.column_names}
        vectors = unit(_stacked(column["vector"]))
        ids, copies, home, block, missed = (np.asarray(column[name]) for name in ("id", "copies", "list", "block", "missed"))
        codes = np.array([np.frombuffer(c, np.uint8) for c in column["codes"].to_pylist()])
        lo, hi = column["lo"][0].as_py(), column["hi"][0].as_py()
        asking, listed = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
        for start in range(0, len(asking) if len(listed) else 0, 64):
            q = asking[start : start + 64]
            own = listed if lo != hi else listed[start:]  # within a block, each two meet once
            may = index.value.estimate(vectors[q], home[own], codes[own]) >= (least_cosine - 1e-5 - missed[own]).astype(np.float32)[:, None]
            some = np.flatnonzero(may.any(1))
            close = may[some] & (vectors[own[some]] @ vectors[q].T >= least_cosine)
            if lo == hi:
                close &= own[some][:, None] > q
            links[own[some]] += close @ copies[q]
            links[q] += copies[own[some]] @ close
            b, a = np.nonzero(close)
            forest.link(q[a], own[some][b])
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "other": ids[forest.root[linked]]})

    groups = coded.mapInArrow(deal, f"{CODED}, block int, lo int, hi int").groupBy("lo", "hi")
    return write_step(groups.applyInArrow(compare, FOUND), "links")[0]


def near_vectors(embeddings: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Vectors that are null, empty or zero, or have null or non-finite components, link with
    nothing, nor do rows without an id. Those of each length are compared with each other,
    one length after another. Equal vectors are one class from the start and count as linked
    to each other. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes, _ = write_step(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    lengths = classes.groupBy(F.size("vector").alias("width")).count().where("count > 1").orderBy("width").collect()
    found = spark.createDataFrame([], FOUND)
    for width, n in lengths:
        found = found.unionByName(_links(classes.where(F.size("vector") == width), width, n, least_cosine, most_in_group))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("node", "id")
    of_class = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "id").alias("component_id")
    )
    whole = rows.withColumn("vector", F.when(F.col("id").isNotNull() & finite, F.col("vector"))).join(of_class, "vector", "left")
    component = F.coalesce("component_id", "id")
    return whole.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

"""Whitened embeddings: uncorrelated components of unit variance, for comparing and clustering.

Identical vectors are grouped first. Each distinct one enters the fit once, or as often as
it stands, is whitened once, and is joined back to its rows. Numbers are put on a grid
before that, so that equality and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import remove_step, write_step

#: Grid steps in a unit, and the step on which zero stands.
STEPS, ZERO = 64, 1_000_000
#: Numbers this many steps from zero or further count as standing here.
FURTHEST = 1 << 40
#: Variance that is rounding error, as a share of the whole for each number of a vector.
NOTHING = 1e-14
WHITENED = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
_EXACT = pa.decimal128(38, 0)


def on_grid(vector: str) -> Column:
    """A vector of finite numbers in whole grid steps."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FURTHEST))), F.lit(-float(FURTHEST)))) + ZERO)


def _rows(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _exact(numbers: np.ndarray, most: int) -> np.ndarray:
    """The same numbers in a type that holds results of up to ``most``."""
    return numbers.astype(np.int64 if most < 1 << 63 else object)


def add_up(vectors: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: pa.DataType) -> np.ndarray:
    """Adds up what ``of`` makes of each batch of vectors and weights; the driver gets the sums alone."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = of(_rows(batch.column(0)), np.asarray(batch.column(1))).ravel().tolist()
                yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int64()), pa.array(found, kind)], ["cell", "part"])

    schema = f"cell bigint, part {'double' if kind == pa.float64() else 'decimal(38,0)'}"
    return np.array([total for _, total in sorted(vectors.mapInArrow(parts, schema).groupBy("cell").agg(F.sum("part")).collect())])


def _whiten(distinct: DataFrame, components: int) -> DataFrame:
    """Fits vectors ``x`` of one length, each with its ``weight``, and whitens them."""

    def sums_of(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        most = int(np.abs(x).max()) * int(weight.sum())
        return _exact(weight, most) @ _exact(np.hstack([x, np.ones((len(x), 1), np.int64)]), most)

    *sums, n = (int(total) for total in add_up(distinct, sums_of, _EXACT))

    def differences(x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        most = 2 * n * max(int(np.abs(x).max()), 1)
        return _exact(x, most) * n - _exact(np.array(sums, object), most)

    def centred(x: np.ndarray) -> np.ndarray:
        return differences(x).astype(np.float64) / n

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return (x * weight[:, None]).T @ x

    covariance = add_up(distinct, lambda x, weight: products(centred(x), weight), pa.float64()).reshape(len(sums), -1) / n
    whole = float(np.trace(covariance))
    variance, axes = (found[..., ::-1][..., :components] for found in np.linalg.eigh(covariance))
    varies = variance > NOTHING * len(sums) * whole
    scaled = np.where(varies, axes / np.sqrt(np.where(varies, variance, 1.0)), 0.0)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0))
                apart = differences(x)
                squares = _exact(apart, int(np.abs(apart).max()) ** 2 * len(sums)) ** 2
                columns = [pa.array(squares.sum(1).tolist(), _EXACT), pa.array(list(centred(x) @ scaled))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["x", "weight", "deviation", "white"])

    white, _ = write_step(distinct.mapInArrow(whiten, "x array<bigint>, weight bigint, deviation decimal(38,0), white array<double>"), "whitened")
    found = add_up(white.select("white", "weight"), products, pa.float64()).reshape(len(varies), -1) / n
    error = np.abs(found - np.eye(len(varies)))[np.ix_(varies, varies)].max(initial=0.0)
    explained = F.array(*[F.lit(float(v / whole) if whole else 0.0) for v in variance])
    return white.select("x", F.lit(n).cast("bigint").alias("n"), "deviation", "white", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_vectors(vectors: DataFrame, components: int = 16, weigh_copies: bool = False, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``components`` whitened components of every vector, one row for each.

    The vector's id comes with ``component`` (from 1, by falling variance), ``n`` (the fitted
    weight), ``deviation`` (the sum of (n * x - sums)^2 over the vector's numbers x in grid
    steps), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity).
    With ``weigh_copies`` a vector weighs as much as it has copies, otherwise 1.

    Rows whose vector is null, empty or has null or non-finite numbers are left out. Vectors
    of each length are fitted apart, one length after another. A component without variance
    is 0 for all, and doesn't count for the error. Repeated rows stay, other columns are ignored.
    """
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    own = vectors.where(finite & (F.size(vector_col) > 0)).select(id_col, on_grid(vector_col).alias("x"))
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("bigint")
    distinct, path = write_step(own.groupBy("x").agg(weight.alias("weight")), "vectors")
    lengths = [length for length, in distinct.select(F.size("x")).distinct().collect()]
    if not lengths:
        return own.select(id_col, *[F.lit(None).cast(f.dataType).alias(f.name) for f in vectors.sparkSession.createDataFrame([], WHITENED).schema])
    white = reduce(DataFrame.unionByName, [_whiten(distinct.where(F.size("x") == length), components) for length in sorted(lengths)])
    remove_step(vectors.sparkSession, path)
    joined = own.join(white, "x").select(id_col, "n", "deviation", "explained", "identity_error", F.posexplode("white").alias("place", "whitened"))
    return joined.select(id_col, (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("place")].alias("explained"), "identity_error")

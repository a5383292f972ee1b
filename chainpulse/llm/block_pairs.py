"""Compares all rows that share a key in groups of bounded size, and keeps spanning links only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_step


def deal_in_blocks(rows: DataFrame, keys: list[str], spread: str, most: int) -> DataFrame:
    """Adds ``block``, ``lo`` and ``hi`` so that rows of a key meet in groups (keys, lo, hi).

    A key with up to ``most`` rows is one group. The rows of a larger one are dealt to blocks
    by a hash of column ``spread``, and each two blocks form a group, as does each block alone. Every two
    rows of a key so share a group in which they are to be compared: the one whose ``lo`` and
    ``hi`` are their blocks. No group holds much more than ``most`` rows, whatever the key's size.
    """
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most)
    # Written first, so that Spark knows how small this table is when it plans the join.
    blocks, _ = write_step(large.select(*keys, F.ceil(2 * F.col("rows") / most).cast("int").alias("blocks")), "blocks")
    dealt = rows.join(blocks, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(spread), "blocks").cast("int"))
    partner = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return partner.withColumn("lo", F.least("block", "partner")).withColumn("hi", F.greatest("block", "partner")).drop("blocks", "partner")


class Forest:
    """Merges linked positions; what remains of any number of links is one per position at most."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
            while (root[root] != root).any():
                root[:] = root[root]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions with another root, and their roots."""
        linked = np.flatnonzero(self.root != np.arange(len(self.root)))
        return linked, self.root[linked]

"""Approximate answers for dashboards that cannot afford exact distinct counts.

``approx_count_distinct`` is Spark's HyperLogLog++: a fixed-size, mergeable
register array per group, combined map-side, so its shuffle does not grow with
the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_start

# Relative standard deviation of the HyperLogLog++ estimates.
RSD = 0.01


def approx_total_wallets(tx: DataFrame, rsd: float = RSD) -> DataFrame:
    """One row: estimated number of distinct senders (0 for an empty table)."""
    return tx.agg(F.approx_count_distinct("from", rsd).cast("bigint").alias("approx_wallets"))


def approx_monthly_recipients(transfers: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per month with distribution: estimated distinct non-NULL recipients."""
    return transfers.groupBy(month_start("block_date").alias("month")).agg(
        F.approx_count_distinct("to_user_wallet", rsd).cast("bigint").alias("approx_wallets")
    )


def heavy_senders(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders of at least ``share`` of all rows (copies included), with their row counts.

    The per-sender counts are a map-side-combined aggregate, so a single pass
    over the table plus a shuffle of at most one partial count per sender and
    task; the threshold is a scalar subquery over the same scan. The counts are
    exact, which is within any error bound a sketch would be allowed.
    """
    total = tx.agg(F.count(F.lit(1))).scalar()
    counts = tx.groupBy(F.col("from").alias("wallet")).agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= total * F.lit(share))

"""Ranking and top-k without funnelling every row into one task.

``RANK()`` over a global order is computed on the distinct sort keys weighted by
their multiplicity, so a million wallets tied on one score cost one row. The
distinct keys are cut into ranges of the leading key by a fixed, monotone
function of its value (``SUB_BUCKETS`` log-scale ranges per power of two), so no
statistics have to be gathered first and every branch of the plan sees the same
ranges. Each range is ranked in its own task and shifted by the row count of
the ranges before it. Values below 2^128 in magnitude fall into at most
2 * 128 * SUB_BUCKETS + 2 ranges, which bounds the offsets table that is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import write_step

SUB_BUCKETS = 256


def _order(col: str, descending: bool) -> Column:
    c = F.col(col)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _weighted_rank(keys: DataFrame, order: list[Column], part: list[Column] | None = None) -> DataFrame:
    w = Window.orderBy(*order) if part is None else Window.partitionBy(*part).orderBy(*order)
    running = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return keys.withColumn("_ahead", running - F.col("_n"))


def value_range(col: str, descending: bool) -> Column:
    """Range id of a numeric value, non-decreasing in the sort order; NULLs come last.

    sign(x) * floor(log2(|x| + 1) * SUB_BUCKETS) is monotone in x because every
    step (conversion to double, logarithm, scaling, floor) is.
    """
    x = F.col(col).cast("double")
    rid = F.signum(x) * F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(float(SUB_BUCKETS)))
    rid = -rid if descending else rid
    limit = float(200 * SUB_BUCKETS)
    return F.when(F.col(col).isNull(), F.lit(limit)).otherwise(rid).cast("long")


def global_rank(
    df: DataFrame, order_by: list[tuple[str, bool]], rank_col: str = "rank", partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows strictly ahead in ``order_by`` (ties share a rank).

    ``order_by`` is a list of (numeric column, descending); NULLs sort last.
    With ``partition_by`` columns the rank restarts in every partition (for
    example one ranking per month); each partition is still cut into value
    ranges, so a partition holding every wallet is ranked by many tasks.
    The input is read by three branches (distinct keys, range totals, final
    join), so it is first written once to the shared folder instead of being
    recomputed from the raw tables by each branch. ``temporary_steps`` removes it.
    """
    df, _ = write_step(df, "ranked")
    part = list(partition_by)
    names = [name for name, _ in order_by]
    order = [_order(name, desc) for name, desc in order_by]
    lead, lead_desc = order_by[0]
    keys = df.groupBy(*part, *names).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", value_range(lead, lead_desc))
    totals = keys.groupBy(*part, "_range").agg(F.sum("_n").alias("_range_n"))
    ahead = Window.partitionBy(*part).orderBy("_range") if part else Window.orderBy("_range")
    offsets = totals.select(
        *part,
        "_range",
        F.coalesce(F.sum("_range_n").over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = _weighted_rank(keys, order, part=[*(F.col(c) for c in part), F.col("_range")])
    # Without partitions the offsets table is bounded by the number of ranges and
    # is broadcast; with them it grows with the partitions, so the join is left to
    # Spark's size-checked join selection.
    joined_offsets = within.join(F.broadcast(offsets) if not part else offsets, [*part, "_range"])
    ranked = joined_offsets.select(
        *[F.col(c).alias(f"_p{i}") for i, c in enumerate(part)],
        *[F.col(name).alias(f"_k{i}") for i, name in enumerate(names)],
        (F.col("_ahead") + F.col("_offset") + 1).cast("bigint").alias(rank_col),
    )
    cond = [df[c].eqNullSafe(ranked[f"_p{i}"]) for i, c in enumerate(part)]
    cond += [df[name].eqNullSafe(ranked[f"_k{i}"]) for i, name in enumerate(names)]
    joined = df.join(ranked, cond, "left")
    return joined.select(*[df[c] for c in df.columns], ranked[rank_col])


def top_with_ties(df: DataFrame, value: str, k: int, position_col: str = "position") -> DataFrame:
    """Rows whose ``value`` is among the k largest, ties at the boundary kept.

    ``position`` = 1 + number of rows with a strictly larger value. Rows with a NULL
    value never qualify. The threshold is the smallest of the k largest values
    (a top-k merge of per-partition top-k lists); at most k distinct values reach
    the final ranking, so that table is small by construction.
    """
    non_null = df.where(F.col(value).isNotNull())
    threshold = non_null.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    kept = non_null.where(F.col(value) >= threshold)
    values = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    positions = _weighted_rank(values, [F.col(value).desc()]).select(
        value, (F.col("_ahead") + 1).cast("bigint").alias(position_col)
    )
    return kept.join(F.broadcast(positions), value)


def top_values_sum(df: DataFrame, value: str, sizes: tuple[int, ...]) -> DataFrame:
    """Sum of the n largest values for each n in ``sizes`` (only values matter, not ties)."""
    biggest = max(sizes)
    top = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(biggest)
    numbered = top.withColumn("_pos", F.row_number().over(Window.orderBy(F.col(value).desc())))
    cols = []
    for n in sizes:
        cols.append(F.sum(F.when(F.col("_pos") <= n, F.col(value))).alias(f"_sum_{n}"))
        cols.append(F.sum(F.when(F.col("_pos") <= n, 1).otherwise(0)).alias(f"_cnt_{n}"))
    return numbered.agg(*cols)


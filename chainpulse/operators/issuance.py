"""Token issuance over time: monthly and daily series, calendar and airdrop batches.

Month-level work starts from one (wallet, month) aggregate, combined map-side,
from which both the monthly totals and each wallet's first month are derived;
the two consumers share that exchange. First months come from ``min(month)`` per
wallet, not from a self anti-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, is_zero_address, month_start, recipient, with_whole_units
from .wallets import running_total

_DEC = "decimal(38,0)"


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def activity_bounds(logs: DataFrame, cfg: ChainConfig, as_of=None) -> DataFrame:
    """First token log date, and the later of the last one and the start of as_of's month.

    Every log of the token contract counts, whoever sent the transaction.
    """
    token = logs.where(F.col("contract_address") == address_literal(cfg.token))
    agg = token.agg(F.min("block_date").alias("min_date"), F.max("block_date").alias("_max"))
    return agg.select(
        "min_date",
        F.when(F.col("_max").isNull(), F.lit(None).cast("date"))
        .otherwise(F.greatest(F.col("_max"), F.trunc(_as_of(as_of), "month")))
        .alias("max_date"),
    )


def month_calendar(bounds: DataFrame) -> DataFrame:
    """Months from min_date (stepping whole months from it) to max_date plus one month, as first days."""
    steps = F.sequence(
        F.col("min_date"), F.add_months(F.col("max_date"), 1), F.expr("INTERVAL 1 MONTH")
    )
    return (
        bounds.where(F.col("min_date").isNotNull())
        .select(F.explode(steps).alias("d"))
        .select(month_start("d").alias("calendar_month"))
    )


def wallet_months(transfers: DataFrame) -> DataFrame:
    """Tokens per (recipient, month); the NULL recipient is kept as a group."""
    return transfers.groupBy(
        F.col("to_user_wallet").alias("wallet"), month_start("block_date").alias("month")
    ).agg(F.sum("lxp_quantity").alias("q"))


def monthly_activity(transfers: DataFrame) -> DataFrame:
    """Tokens and distinct non-NULL recipients per month with distribution."""
    return wallet_months(transfers).groupBy("month").agg(
        F.sum("q").cast(_DEC).alias("lxp_quantity"), F.count("wallet").alias("wallets")
    )


def monthly_new_wallets(transfers: DataFrame) -> DataFrame:
    """Recipients per month of their first distribution."""
    return (
        wallet_months(transfers)
        .where(F.col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(F.min("month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_wallets"))
    )


def monthly_issuance(transfers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-free monthly series: recipients, new and returning wallets, tokens, running totals."""
    activity = monthly_activity(transfers)
    new = monthly_new_wallets(transfers)
    # The calendar has one row per month: a few hundred rows at most.
    filled = (
        calendar.join(F.broadcast(activity), calendar["calendar_month"] == activity["month"], "left")
        .drop("month")
        .join(F.broadcast(new), calendar["calendar_month"] == new["month"], "left")
        .select(
            "calendar_month",
            F.coalesce("wallets", F.lit(0)).cast("bigint").alias("wallets"),
            F.coalesce("new_wallets", F.lit(0)).cast("bigint").alias("new_wallets"),
            F.coalesce("lxp_quantity", F.lit(0)).cast(_DEC).alias("lxp_quantity"),
        )
    )
    filled = running_total(filled, "calendar_month", "new_wallets", "wallets_cumulative")
    filled = running_total(filled, "calendar_month", "lxp_quantity", "lxp_cumulative")
    return filled.select(
        "calendar_month",
        "wallets",
        "new_wallets",
        F.col("wallets_cumulative").cast("bigint").alias("wallets_cumulative"),
        (F.col("wallets") - F.col("new_wallets")).alias("old_wallets"),
        "lxp_quantity",
        F.col("lxp_cumulative").cast(_DEC).alias("lxp_cumulative"),
    ).orderBy(F.col("calendar_month").desc())


def daily_token_issuance(transfers: DataFrame) -> DataFrame:
    """Per day with distribution: tokens, recipients, logs and the running token total."""
    daily = transfers.groupBy("block_date").agg(
        F.coalesce(F.sum("lxp_quantity"), F.lit(0)).cast(_DEC).alias("lxp_quantity"),
        F.count_distinct("to_user_wallet").alias("recipients"),
        F.count(F.lit(1)).alias("logs"),
    )
    out = running_total(daily, "block_date", "lxp_quantity", "lxp_cumulative")
    return out.withColumn("lxp_cumulative", F.col("lxp_cumulative").cast(_DEC))


def airdrop_batches(dist_logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per airdrop transaction: distribution logs, recipients, tokens and mint logs."""
    rows = dist_logs.select(
        "tx_hash",
        "block_time",
        "data",
        recipient("topic2", cfg.address_mode).alias("wallet"),
        F.coalesce(is_zero_address("topic1"), F.lit(False)).alias("_mint"),
    )
    rows = with_whole_units(rows, "data", cfg.token_decimals, "q", "token amount")
    return rows.groupBy("tx_hash").agg(
        F.min("block_time").alias("block_time"),
        F.count(F.lit(1)).alias("logs"),
        F.count_distinct("wallet").alias("recipients"),
        F.sum("q").cast(_DEC).alias("lxp_quantity"),
        F.count(F.when(F.col("_mint"), 1)).alias("mints"),
    )

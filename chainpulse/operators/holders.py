"""Token holdings per wallet, tiers and the holder leaderboard.

A holding is the gross amount a wallet received through the distribution path;
nothing is debited. Per-wallet sums combine map-side before the shuffle on the
wallet, so a recipient holding a third of all logs costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, holding_tier, last_bytes, ltrim_zero_bytes, month_start, uint256_to_decimal
from ..sources import distinct_records
from .ranking import global_rank

_DEC = "decimal(38,0)"


def wallet_token_totals(transfers: DataFrame) -> DataFrame:
    """Tokens received per recipient; the NULL recipient is one group."""
    return transfers.groupBy(F.col("to_user_wallet").alias("wallet")).agg(
        F.sum("lxp_quantity").cast(_DEC).alias("total_lxp")
    )


def token_totals(transfers: DataFrame) -> DataFrame:
    """One row: all tokens distributed and the number of distinct non-NULL recipients."""
    return wallet_token_totals(transfers).agg(
        F.sum("total_lxp").cast(_DEC).alias("total_lxp"),
        F.count("wallet").alias("total_wallets"),
    )


def wallet_tiers(transfers: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Holding and holding tier of every recipient."""
    totals = wallet_token_totals(transfers)
    return totals.select(
        "wallet",
        F.col("total_lxp").alias("holding"),
        holding_tier("total_lxp", cfg.tier_bounds, cfg.token_label).alias("LXP_status"),
    )


def holder_distribution(transfers: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Distinct recipients per occupied tier, tiers sorted descending as text."""
    return (
        wallet_tiers(transfers, cfg)
        .groupBy("LXP_status")
        .agg(F.count("wallet").alias("wallets"))
        .orderBy(F.col("LXP_status").desc_nulls_last())
    )


def holder_leaderboard(transfers: DataFrame, balances: DataFrame) -> DataFrame:
    """Every recipient ranked by tokens, then by net badge units (0 without a balance)."""
    totals = wallet_token_totals(transfers)
    joined = totals.join(balances, totals["wallet"] == balances["wallet"], "left").select(
        totals["wallet"],
        totals["total_lxp"].alias("LXP"),
        F.coalesce(balances["NFTs"], F.lit(0)).cast(_DEC).alias("NFTs"),
    )
    ranked = global_rank(joined, [("LXP", True), ("NFTs", True)])
    return ranked.select("rank", "wallet", "LXP", "NFTs")


def holders_in_band(leaderboard: DataFrame, lo: int, hi: int) -> DataFrame:
    """Leaderboard rows with lo < LXP < hi; ranks stay those of the full ranking."""
    return leaderboard.where((F.col("LXP") > lo) & (F.col("LXP") < hi))


def band_nft_summary(band_rows: DataFrame) -> DataFrame:
    """Badge units and badge owners among the rows of a token band."""
    return band_rows.agg(
        F.sum("NFTs").cast(_DEC).alias("nft_total"),
        F.count(F.when((F.col("NFTs") > 0) & F.col("wallet").isNotNull(), 1)).alias("nft_owners"),
    )


def wallet_rank_lookup(leaderboard: DataFrame, addresses: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Rows of the full leaderboard for queried 20-byte addresses, matched as ``cfg.address_mode`` keeps wallets.

    ``addresses`` has one binary column ``address``; repeats are allowed.
    """
    wanted = addresses.select("address").distinct().withColumn(
        "_key", F.col("address") if cfg.address_mode == "fixed20" else ltrim_zero_bytes("address")
    )
    return wanted.join(leaderboard, wanted["_key"] == leaderboard["wallet"]).select(
        wanted["address"], "rank", "LXP", "NFTs"
    )


def monthly_tier_distribution(transfers: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Tier counts as of each month end, from tokens received up to that month.

    Per (wallet, month) sums are combined first; each wallet's running total is
    then a window partitioned by wallet (bounded by the number of months), and a
    wallet's tier is carried into the following months without activity by
    expanding only between its consecutive active months. A recipient whose amounts
    so far are all unknown (NULL) has no holding and thus no tier yet.
    """
    wm = (
        transfers.where(F.col("to_user_wallet").isNotNull() & F.col("lxp_quantity").isNotNull())
        .groupBy(F.col("to_user_wallet").alias("wallet"), month_start("block_date").alias("month"))
        .agg(F.sum("lxp_quantity").alias("q"))
    )
    last_month = transfers.agg(month_start(F.max("block_date"))).scalar()
    w = Window.partitionBy("wallet").orderBy("month")
    spans = wm.select(
        "wallet",
        "month",
        F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("holding"),
        F.lead("month").over(w).alias("next_month"),
    )
    expanded = spans.select(
        F.explode(
            F.sequence(
                F.col("month"),
                F.coalesce(F.add_months("next_month", -1), last_month),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
        F.col("holding"),
    )
    return (
        expanded.groupBy(
            "month", holding_tier("holding", cfg.tier_bounds, cfg.token_label).alias("LXP_status")
        )
        .agg(F.count(F.lit(1)).alias("wallets"))
    )


def net_token_balances(logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per 20-byte address: raw token units received, sent, and the net balance.

    Unlike the distribution reports, this is a ledger: every log of the token is a
    transfer of its amount from the topic1 address to the topic2 address, whoever
    sent the transaction. Copies of a log count once, and the event signature is
    not tested, as in the reports. Amounts stay in raw units (``cfg.token_decimals``
    places) so balances are exact. A NULL party is kept as the NULL wallet, and a
    NULL amount moves nothing, so the balances of all rows add up to zero.

    Each log becomes its credit and its debit row within the same scan (no
    self-union). Sums combine map-side before the one shuffle on the address, so
    a router on a tenth of all transfers costs one partial row per task.
    """
    dec = "decimal(38,0)"
    token_logs = logs.where(F.col("contract_address") == address_literal(cfg.token))
    moves = distinct_records(token_logs, "logs", "topic1", "topic2", "data").select(
        last_bytes("topic1").alias("sender"),
        last_bytes("topic2").alias("receiver"),
        uint256_to_decimal("data", "token amount").alias("amount"),
    )
    none = F.lit(None).cast(dec)
    legs = moves.select(
        F.inline(
            F.array(
                F.struct(F.col("receiver").alias("wallet"), F.col("amount").alias("received"), none.alias("sent")),
                F.struct(F.col("sender").alias("wallet"), none.alias("received"), F.col("amount").alias("sent")),
            )
        )
    )
    totals = legs.groupBy("wallet").agg(
        F.coalesce(F.sum("received"), F.lit(0)).cast(dec).alias("received_units"),
        F.coalesce(F.sum("sent"), F.lit(0)).cast(dec).alias("sent_units"),
    )
    return totals.withColumn("balance_units", (F.col("received_units") - F.col("sent_units")).cast(dec))


def holder_rank_history(transfers: DataFrame) -> DataFrame:
    """Every recipient's tokens received so far and its rank, at the end of each month.

    A wallet appears in every month from its first receipt to the month of the
    last distribution log. Ranks order wallets by tokens received up to that
    month, descending, ties sharing a rank and a NULL total last; the NULL
    recipient is not ranked. Per (wallet, month) sums combine first, the running
    total is a window per wallet, and a wallet is carried only between its
    consecutive active months. Each month is then ranked by the range-partitioned
    rank, so no month's ranking runs in a single task.
    """
    wm = (
        transfers.where(F.col("to_user_wallet").isNotNull() & F.col("block_date").isNotNull())
        .groupBy(F.col("to_user_wallet").alias("wallet"), month_start("block_date").alias("month"))
        .agg(F.sum("lxp_quantity").alias("q"))
    )
    last_month = transfers.agg(month_start(F.max("block_date"))).scalar()
    w = Window.partitionBy("wallet").orderBy("month")
    spans = wm.select(
        "wallet",
        "month",
        F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("LXP"),
        F.lead("month").over(w).alias("next_month"),
    )
    expanded = spans.select(
        F.explode(
            F.sequence(
                F.col("month"),
                F.coalesce(F.add_months("next_month", -1), F.lit(last_month)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("calendar_month"),
        "wallet",
        F.col("LXP").cast(_DEC).alias("LXP"),
    )
    ranked = global_rank(expanded, [("LXP", True)], partition_by=("calendar_month",))
    return ranked.select("calendar_month", "wallet", "LXP", "rank")

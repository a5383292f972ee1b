"""Data-quality audits and cross-table wallet views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_start, utc_day
from ..sources import KEYS

AUDITED = ("logs", "chain_transactions", "prices", "transfer_single", "transfer_batch")


def table_audit(df: DataFrame, table: str) -> DataFrame:
    """One row: total rows, distinct rows (all columns) and distinct identifying keys.

    One scan and one lazy plan: rows are first counted per distinct row (copies of
    a hot row combine map-side), then those groups are counted per key, and a
    final aggregate adds both levels up.
    """
    keys = KEYS[table]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        "total_rows",
        "distinct_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_audit(tables[name], name) for name in AUDITED])


def orphan_logs(logs: DataFrame, tx: DataFrame) -> DataFrame:
    """Logs whose tx_hash matches no transaction hash, one row per (block_number, index)."""
    hashes = tx.select(F.col("hash").alias("tx_hash"))
    missing = logs.select("block_number", "index", "tx_hash", "contract_address").join(hashes, "tx_hash", "left_anti")
    return missing.dropDuplicates(["block_number", "index"]).select("block_number", "index", "tx_hash", "contract_address")


def sender_summary(tx: DataFrame) -> DataFrame:
    """Per sender: distinct transactions and first UTC day; copies of a hash count once."""
    rows = tx.dropDuplicates(["hash"])
    return rows.groupBy(F.col("from").alias("wallet")).agg(
        F.count(F.lit(1)).alias("transactions"), F.min(utc_day("block_time")).alias("first_tx_date")
    )


def wallet_profile(transfers20: DataFrame, balances: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per wallet that received tokens, holds badge units or sent a transaction."""
    tokens = (
        transfers20.where(F.col("to_user_wallet").isNotNull())
        .groupBy(F.col("to_user_wallet").alias("wallet"))
        .agg(F.coalesce(F.sum("lxp_quantity"), F.lit(0)).alias("tokens"))
    )
    nfts = balances.where(F.octet_length("wallet") == 20).select("wallet", F.col("NFTs").alias("nfts"))
    senders = sender_summary(tx)
    joined = tokens.join(nfts, "wallet", "full").join(senders, "wallet", "full")
    return joined.select(
        "wallet",
        F.coalesce("tokens", F.lit(0)).cast("decimal(38,0)").alias("tokens"),
        F.coalesce("nfts", F.lit(0)).cast("decimal(38,0)").alias("nfts"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "first_tx_date",
    )


def airdrop_recipient_activity(transfers20: DataFrame, tx: DataFrame) -> DataFrame:
    """Per month of first airdrop: recipients that sent before, only after, or never."""
    recipients = (
        transfers20.where(F.col("to_user_wallet").isNotNull())
        .groupBy(F.col("to_user_wallet").alias("wallet"))
        .agg(F.min("block_time").alias("first_airdrop"))
    )
    sends = tx.groupBy(F.col("from").alias("wallet")).agg(F.min("block_time").alias("first_send"))
    joined = recipients.join(sends, "wallet", "left")
    return joined.groupBy(month_start(utc_day("first_airdrop")).alias("month")).agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count(F.when(F.col("first_send") <= F.col("first_airdrop"), 1)).alias("sent_before"),
        F.count(F.when(F.col("first_send") > F.col("first_airdrop"), 1)).alias("sent_after_only"),
        F.count(F.when(F.col("first_send").isNull(), 1)).alias("never_sent"),
    )

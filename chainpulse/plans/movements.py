"""Jobs that follow money, badges and wallets through time, over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ChainConfig
from ..operators import airdrops, badges, fees, holders, ledger, proofs, trails, transfers, usage
from ..session import new_work_path, prepare
from ..sources import loaders
from ..sources import (
    scan_address_labels,
    scan_logs,
    scan_prices,
    scan_token_prices,
    scan_transactions,
    scan_transfer_batch,
    scan_transfer_single,
    scan_wallet_token_logs,
)


def _badge_ledger(spark: SparkSession, tables_dir: str, cfg: ChainConfig) -> DataFrame:
    nft = bytes.fromhex(cfg.nft)
    return ledger.dated_ledger(scan_transfer_single(spark, tables_dir, nft), scan_transfer_batch(spark, tables_dir, nft), cfg)


def recipient_funding_roots(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Where the money behind each airdrop recipient came from, to find recipients paid for by one source."""
    prepare(spark)
    return trails.recipient_funding_roots(scan_logs(spark, tables_dir), scan_transactions(spark, tables_dir), cfg)


def recipient_exchange_outflow(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month of first airdrop: how many recipients later sent tokens to an exchange, and how much."""
    prepare(spark)
    return trails.recipient_exchange_outflow(scan_logs(spark, tables_dir), scan_wallet_token_logs(spark, tables_dir), cfg)


def daily_volume_usd(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value moved per day, in USD at the last known price, so that gaps in the feed lose nothing."""
    prepare(spark)
    return fees.daily_volume_usd(scan_transactions(spark, tables_dir), scan_prices(spark, tables_dir), cfg)


def badge_balance_history(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Writes every wallet's badge balances as dated intervals and returns the stored table.

    It is stored by ranges of ``valid_from``, so that a look at a past day
    (``operators.badges.holdings_on``) skips the files of later ones. A run replaces the table.
    """
    prepare(spark)
    path = out_dir or new_work_path(spark, "badge_balance_history")
    history = badges.balance_history(_badge_ledger(spark, tables_dir, cfg))
    history.repartitionByRange("valid_from", "wallet").write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def badge_holder_retention(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each month's new badge holders: how many hold a badge at the end of that and each later month."""
    prepare(spark)
    return badges.holder_retention(_badge_ledger(spark, tables_dir, cfg))


def wallet_growth_accounting(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each month's change in active wallets consists of: new, retained, returned and lost ones."""
    prepare(spark)
    return usage.wallet_growth_accounting(scan_transactions(spark, tables_dir))


def category_usage_monthly(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which kinds of labelled addresses wallets send to each month, with new users and fees."""
    prepare(spark)
    return usage.category_usage_monthly(scan_transactions(spark, tables_dir), scan_address_labels(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads all raw tables into clean ones under ``out_dir`` and accounts for every raw row per table and day.

    The reports can read ``out_dir`` in place of the raw tables. Loading again replaces the tables.
    """
    out_dir = out_dir or new_work_path(spark, "load_reconciliation")
    return loaders.reconcile(spark, loaders.load_all(spark, tables_dir, out_dir, repeats=False))


def airdrop_value_usd(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each month's airdrops were worth when distributed, and what they are worth at the latest price."""
    prepare(spark)
    return airdrops.airdrop_value_usd(scan_logs(spark, tables_dir), scan_token_prices(spark, tables_dir), cfg)


def airdrop_activity_effect(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether airdrops made their recipients more active, compared with wallets that never got one."""
    prepare(spark)
    return airdrops.airdrop_activity_effect(scan_logs(spark, tables_dir), scan_transactions(spark, tables_dir), cfg)


def lookalike_recipients(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of airdrop recipients that use the same addresses in the same months."""
    prepare(spark)
    return airdrops.lookalike_recipients(scan_logs(spark, tables_dir), scan_transactions(spark, tables_dir), cfg)


def holding_proofs(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """One hash for all token holdings, with a proof for each recipient that anyone can check."""
    prepare(spark)
    totals = holders.wallet_token_totals(transfers.received_tokens(scan_logs(spark, tables_dir), cfg, "fixed20")).where(F.col("wallet").isNotNull())
    return proofs.holding_proofs(totals.select("wallet", F.coalesce("total_lxp", F.lit(0)).cast("decimal(38,0)").alias("tokens")))

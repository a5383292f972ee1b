"""The six dashboard reports and their building blocks as table-level jobs.

Every job takes a Spark session and the folder holding the raw tables, reads only
the columns it needs (the scans show them in ``ReadSchema`` and the address
filters in ``PushedFilters``) and returns a lazy DataFrame; callers decide
whether to ``collect``, ``show`` or ``write`` it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ChainConfig
from ..operators import fees, holders, issuance, ledger, transfers, wallets
from ..session import prepare
from ..sources import (
    scan_logs,
    scan_prices,
    scan_transactions,
    scan_transfer_batch,
    scan_transfer_single,
)


def _received(spark, tables_dir, cfg, *also, mode=None) -> DataFrame:
    return transfers.received_tokens(scan_logs(spark, tables_dir), cfg, mode, *also)


def _balances(spark, tables_dir, cfg) -> DataFrame:
    nft = bytes.fromhex(cfg.nft)
    return ledger.nft_balances(
        scan_transfer_single(spark, tables_dir, nft), scan_transfer_batch(spark, tables_dir, nft), cfg
    )


# --- distribution logs and transfers -------------------------------------------------


def distribution_logs(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logs of the token in deployer-to-executor transactions, one per (block_number, index)."""
    prepare(spark)
    return transfers.distribution_logs(scan_logs(spark, tables_dir), cfg)


def token_transfers(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distribution logs decoded into sender, recipient, whole tokens and airdrop marker."""
    prepare(spark)
    return transfers.token_transfers(scan_logs(spark, tables_dir), cfg)


def label_contracts(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display name and distinct log count of every contract that emitted logs."""
    prepare(spark)
    return transfers.label_contracts(scan_logs(spark, tables_dir), cfg)


def token_log_paths(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """The token's logs grouped by transaction sender and target, flagging the counted path."""
    prepare(spark)
    return transfers.token_log_paths(scan_logs(spark, tables_dir), cfg)


# --- holdings --------------------------------------------------------------------------


def token_totals(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: whole tokens distributed and distinct recipient wallets."""
    prepare(spark)
    return holders.token_totals(_received(spark, tables_dir, cfg))


def wallet_token_totals(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole tokens received per recipient (the NULL recipient is one row)."""
    prepare(spark)
    return holders.wallet_token_totals(_received(spark, tables_dir, cfg))


def wallet_tiers(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Holding and holding tier per recipient."""
    prepare(spark)
    return holders.wallet_tiers(_received(spark, tables_dir, cfg), cfg)


def holder_distribution(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recipients per holding tier, tiers sorted descending."""
    prepare(spark)
    return holders.holder_distribution(_received(spark, tables_dir, cfg), cfg)


def monthly_tier_distribution(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tier counts as of each month end from tokens received so far."""
    prepare(spark)
    return holders.monthly_tier_distribution(_received(spark, tables_dir, cfg, "block_date"), cfg)


def holder_leaderboard(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every recipient ranked by tokens received, then by net badge units."""
    prepare(spark)
    return holders.holder_leaderboard(_received(spark, tables_dir, cfg), _balances(spark, tables_dir, cfg))


def net_token_balances(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Token units received, sent and held by every address, over all transfers of the token."""
    prepare(spark)
    return holders.net_token_balances(scan_logs(spark, tables_dir), cfg)


def holder_rank_history(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each recipient's tokens received so far and leaderboard rank at the end of every month."""
    prepare(spark)
    return holders.holder_rank_history(_received(spark, tables_dir, cfg, "block_date"))


def holder_leaderboard_fixed20(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """The leaderboard with recipients kept as full 20-byte addresses."""
    return holder_leaderboard(spark, tables_dir, cfg.with_(address_mode="fixed20"))


def holders_in_band(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Leaderboard rows strictly inside the token band, with ranks of the full ranking."""
    lo, hi = cfg.band
    return holders.holders_in_band(holder_leaderboard(spark, tables_dir, cfg), lo, hi)


def band_nft_summary(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Badge units and badge owners among wallets of the token band."""
    return holders.band_nft_summary(holders_in_band(spark, tables_dir, cfg))


def wallet_rank_lookup(
    spark: SparkSession, tables_dir: str, addresses: DataFrame, cfg: ChainConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank, tokens and badge units of the queried addresses in the full leaderboard."""
    return holders.wallet_rank_lookup(holder_leaderboard(spark, tables_dir, cfg), addresses, cfg)


def top_token_recipients(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, k: int = 100) -> DataFrame:
    """The k recipients with the most tokens, ties at the boundary kept."""
    from ..operators.ranking import top_with_ties

    prepare(spark)
    totals = holders.wallet_token_totals(_received(spark, tables_dir, cfg)).where(F.col("wallet").isNotNull())
    return top_with_ties(totals, "total_lxp", k).select("wallet", "total_lxp", "position")


def top_holder_share(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, sizes=(10, 100, 1000)) -> DataFrame:
    """Share of all tokens received by the largest 10, 100 and 1000 recipients."""
    from ..operators.ranking import top_values_sum

    prepare(spark)
    totals = holders.wallet_token_totals(_received(spark, tables_dir, cfg)).where(
        F.col("wallet").isNotNull() & F.col("total_lxp").isNotNull()
    )
    grand = totals.agg(F.sum("total_lxp")).scalar()
    holders_n = totals.agg(F.count(F.lit(1))).scalar()
    both = top_values_sum(totals, "total_lxp", sizes).select(
        "*", grand.alias("_all"), holders_n.alias("_holders")
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).cast("int").alias("top_n"),
                    F.least(F.lit(n).cast("bigint"), F.col("_holders")).alias("holders"),
                    F.coalesce(F.col(f"_sum_{n}"), F.lit(0)).cast("decimal(38,0)").alias("tokens"),
                )
                for n in sizes
            ]
        )
    )
    return both.select(rows.alias("r"), "_all").select(
        "r.top_n",
        "r.holders",
        "r.tokens",
        F.when(F.col("_all") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("r.tokens").cast("double") / F.col("_all").cast("double"))
        .alias("share"),
    )


# --- badge collection ------------------------------------------------------------------


def batch_transfer_items(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Batch transfers unnested into one row per array position."""
    prepare(spark)
    items = ledger.batch_transfer_items(scan_transfer_batch(spark, tables_dir))
    return items.select("contract_address", "evt_tx_hash", "evt_index", "position", "from", "to", "id", "value")


def load_nft_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single and batch transfers flattened into one stored table with a row per moved token id."""
    from ..session import new_work_path
    from ..sources import loaders

    return loaders.load_nft_transfers(spark, tables_dir, out_dir or new_work_path(spark, "load_nft_transfers"))


def nft_ledger(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed ledger of the badge collection."""
    prepare(spark)
    nft = bytes.fromhex(cfg.nft)
    return ledger.nft_ledger(scan_transfer_single(spark, tables_dir, nft), scan_transfer_batch(spark, tables_dir, nft), cfg)


def nft_balances(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net positive badge units per wallet."""
    prepare(spark)
    return _balances(spark, tables_dir, cfg)


def nft_id_holders(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per badge token id: wallets holding a positive net balance and the units they hold."""
    prepare(spark)
    nft = bytes.fromhex(cfg.nft)
    return ledger.nft_id_holders(
        scan_transfer_single(spark, tables_dir, nft), scan_transfer_batch(spark, tables_dir, nft), cfg
    )


def nft_holder_leaderboard(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Badge holders ranked by net units."""
    from ..operators.ranking import global_rank

    prepare(spark)
    ranked = global_rank(_balances(spark, tables_dir, cfg), [("NFTs", True)])
    return ranked.select("rank", "wallet", "NFTs")


def nft_token_supply(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minted, burned and net supply per contract and token id."""
    prepare(spark)
    return ledger.nft_token_supply(scan_transfer_single(spark, tables_dir), scan_transfer_batch(spark, tables_dir))


def nft_daily_activity(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily mints, burns and moves per multi-token contract."""
    prepare(spark)
    return ledger.nft_daily_activity(scan_transfer_single(spark, tables_dir), scan_transfer_batch(spark, tables_dir))


def holder_overlap(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wallets holding only tokens, only badge units, or both."""
    prepare(spark)
    c20 = cfg.with_(address_mode="fixed20")
    tok = (
        holders.wallet_token_totals(_received(spark, tables_dir, c20))
        .where(F.col("wallet").isNotNull() & (F.col("total_lxp") > 0))
        .select("wallet", F.lit(True).alias("_t"))
    )
    nft = _balances(spark, tables_dir, cfg).where(F.octet_length("wallet") == 20).select("wallet", F.lit(True).alias("_n"))
    both = tok.join(nft, "wallet", "full")
    counts = both.agg(
        F.count(F.when(F.col("_t").isNotNull() & F.col("_n").isNull(), 1)).alias("token_only"),
        F.count(F.when(F.col("_t").isNull() & F.col("_n").isNotNull(), 1)).alias("nft_only"),
        F.count(F.when(F.col("_t").isNotNull() & F.col("_n").isNotNull(), 1)).alias("both"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(g).alias("holder_group"), F.col(g).alias("wallets")) for g in ("token_only", "nft_only", "both")]
            )
        ).alias("r")
    ).select("r.holder_group", "r.wallets")


# --- issuance over time ----------------------------------------------------------------


def activity_bounds(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, as_of=None) -> DataFrame:
    """First token log date and the end date of the monthly calendar."""
    prepare(spark)
    return issuance.activity_bounds(scan_logs(spark, tables_dir), cfg, as_of)


def month_calendar(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, as_of=None) -> DataFrame:
    """Calendar months of the monthly issuance series."""
    return issuance.month_calendar(activity_bounds(spark, tables_dir, cfg, as_of))


def monthly_activity(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tokens and distinct recipients per month with distribution."""
    prepare(spark)
    return issuance.monthly_activity(_received(spark, tables_dir, cfg, "block_date"))


def monthly_new_wallets(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-time recipients per month."""
    prepare(spark)
    return issuance.monthly_new_wallets(_received(spark, tables_dir, cfg, "block_date"))


def monthly_issuance(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, as_of=None) -> DataFrame:
    """Gap-free monthly recipients, new and returning wallets, tokens and running totals."""
    prepare(spark)
    logs = scan_logs(spark, tables_dir)
    calendar = issuance.month_calendar(issuance.activity_bounds(logs, cfg, as_of))
    return issuance.monthly_issuance(transfers.received_tokens(logs, cfg, None, "block_date"), calendar)


def daily_token_issuance(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tokens, recipients and logs per day with the running token total."""
    prepare(spark)
    return issuance.daily_token_issuance(_received(spark, tables_dir, cfg, "block_date"))


def airdrop_batches(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per airdrop transaction: logs, recipients, tokens and mints."""
    prepare(spark)
    return issuance.airdrop_batches(transfers.distribution_logs(scan_logs(spark, tables_dir), cfg), cfg)


# --- wallets and fees ------------------------------------------------------------------


def _tx(spark, tables_dir):
    return scan_transactions(spark, tables_dir)


def _pairs(spark, tables_dir, cfg):
    return fees.priced_pairs(_tx(spark, tables_dir), scan_prices(spark, tables_dir), cfg)


def transaction_fees(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.transaction_fees(_tx(spark, tables_dir), cfg)


def priced_transactions(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.priced_transactions(_tx(spark, tables_dir), scan_prices(spark, tables_dir), cfg)


def daily_transaction_counts(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return _pairs(spark, tables_dir, cfg).groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("total_tx"), F.count(F.when(F.col("success"), 1)).alias("successful_tx")
    )


def daily_fee_average(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return _pairs(spark, tables_dir, cfg).groupBy("tx_date").agg(
        F.round(F.avg("tx_fee_usd"), 3).alias("tx_fee_usd_average")
    )


def daily_fee_median(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    stats = fees.daily_fee_stats(_pairs(spark, tables_dir, cfg))
    return stats.select("tx_date", "tx_fee_usd_median", "tx_fee_eth_median")


def daily_fee_profile(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.daily_fee_profile(_pairs(spark, tables_dir, cfg))


def wallet_first_seen(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.wallet_first_seen(_tx(spark, tables_dir))


def first_day_activity(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.first_day_activity(_tx(spark, tables_dir))


def daily_new_wallets(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.daily_new_wallets(_tx(spark, tables_dir))


def new_wallets_by_exchange(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.new_wallets_by_exchange(_tx(spark, tables_dir), cfg)


def daily_wallet_growth(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day with new senders: exchange attribution, running total, successes and fee statistics."""
    prepare(spark)
    tx = _tx(spark, tables_dir)
    new = wallets.daily_exchange_attribution(tx, cfg)
    parts = [F.col(f"{label}_wallets") for label, _ in cfg.exchanges]
    residual = F.col("total_new_wallets")
    for p in parts:
        residual = residual - p
    new = new.withColumn("new_wallets", residual)
    new = wallets.running_total(new, "tx_date", "total_new_wallets", "total_wallets")
    stats = fees.daily_fee_stats(fees.priced_pairs(tx, scan_prices(spark, tables_dir), cfg))
    out = new.join(stats, "tx_date", "left")
    return out.select(
        "tx_date",
        "total_new_wallets",
        *[f"{label}_wallets" for label, _ in cfg.exchanges],
        "new_wallets",
        F.col("total_wallets").cast("bigint").alias("total_wallets"),
        "successful_tx",
        "tx_fee_usd_median",
        "tx_fee_usd_average",
        "tx_fee_eth_median",
    ).orderBy(F.col("tx_date").desc())


def total_wallets(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of wallets that ever sent a transaction (no row for an empty table)."""
    prepare(spark)
    return wallets.total_wallets(_tx(spark, tables_dir))


def daily_active_senders(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.daily_active_senders(_tx(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.cohort_retention(_tx(spark, tables_dir))


def hourly_fee_stats(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.hourly_fee_stats(_tx(spark, tables_dir), cfg)


def top_fee_payers(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, k: int = 100) -> DataFrame:
    """The k senders that paid the most fees, ties at the boundary kept."""
    from ..operators.ranking import top_with_ties

    prepare(spark)
    payers = fees.sender_fees(_tx(spark, tables_dir))
    return top_with_ties(payers, "fee_wei", k).select("wallet", "fee_wei", "transactions", "position")


def failed_tx_rate_daily(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.failed_tx_rate_daily(_tx(spark, tables_dir))


def contract_creations_daily(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.contract_creations_daily(_tx(spark, tables_dir))


def first_funder(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.first_funder(_tx(spark, tables_dir))


def price_coverage_gaps(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.price_coverage_gaps(_tx(spark, tables_dir), scan_prices(spark, tables_dir), cfg)


def daily_fee_totals(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.daily_fee_totals(_tx(spark, tables_dir), scan_prices(spark, tables_dir), cfg)


def gas_price_daily_quantiles(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.gas_price_daily_quantiles(_tx(spark, tables_dir))


def approx_fee_quantiles(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return fees.approx_fee_quantiles(_tx(spark, tables_dir), cfg)


def new_wallets_by_label(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..sources import scan_address_labels

    prepare(spark)
    return wallets.new_wallets_by_label(_tx(spark, tables_dir), scan_address_labels(spark, tables_dir))


def exchange_daily_inflow(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.exchange_daily_inflow(_tx(spark, tables_dir), cfg)


def wallet_activity_summary(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.wallet_activity_summary(_tx(spark, tables_dir))


def first_exchange_deposit(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    prepare(spark)
    return wallets.first_exchange_deposit(_tx(spark, tables_dir), cfg)



def exchange_first_deposit_delay_daily(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day and exchange: wallets making their first exchange deposit, with median and mean delay in days."""
    prepare(spark)
    return wallets.exchange_first_deposit_delay_daily(wallets.first_exchange_deposit(_tx(spark, tables_dir), cfg))

# --- audits and cross-table views ------------------------------------------------------


def duplicate_rows_audit(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, distinct rows and distinct keys of every raw chain table."""
    from ..operators import quality
    from ..sources import read_table

    prepare(spark)
    return quality.duplicate_rows_audit({name: read_table(spark, tables_dir, name) for name in quality.AUDITED})


def orphan_logs(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logs whose transaction is missing from the transaction table."""
    from ..operators import quality

    prepare(spark)
    return quality.orphan_logs(scan_logs(spark, tables_dir), _tx(spark, tables_dir))


def wallet_profile(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tokens received, badge units held and sending activity per 20-byte wallet."""
    from ..operators import quality

    prepare(spark)
    return quality.wallet_profile(
        _received(spark, tables_dir, cfg, mode="fixed20"), _balances(spark, tables_dir, cfg), _tx(spark, tables_dir)
    )


def airdrop_recipient_activity(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month of first airdrop: recipients that had sent before, only after, or never."""
    from ..operators import quality

    prepare(spark)
    return quality.airdrop_recipient_activity(_received(spark, tables_dir, cfg, "block_time", mode="fixed20"), _tx(spark, tables_dir))


# --- approximate answers ---------------------------------------------------------------


def approx_total_wallets(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct senders (HyperLogLog++, 1% standard error)."""
    from ..operators import sketches

    prepare(spark)
    return sketches.approx_total_wallets(_tx(spark, tables_dir))


def approx_monthly_recipients(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct token recipients per month."""
    from ..operators import sketches

    prepare(spark)
    return sketches.approx_monthly_recipients(_received(spark, tables_dir, cfg, "block_date"))


def approx_heavy_senders(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Senders of at least 1% of all transaction rows."""
    from ..operators import sketches

    prepare(spark)
    return sketches.heavy_senders(_tx(spark, tables_dir), 0.01)


# --- graphs and behaviour models -------------------------------------------------------


def wallet_clusters(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Connected clusters of wallets linked by multi-token transfers."""
    from ..operators import graph

    prepare(spark)
    edges = ledger.transfer_edges(scan_transfer_single(spark, tables_dir), scan_transfer_batch(spark, tables_dir))
    labels = graph.connected_components(edges)
    sizes = labels.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, labels["label"] == sizes["cluster"]).select(
        F.col("node").alias("wallet"), "cluster", "cluster_size"
    )


def wallet_pagerank(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """PageRank of addresses in the who-sends-to-whom transaction graph."""
    from ..operators import graph

    prepare(spark)
    tx = _tx(spark, tables_dir)
    nodes = (
        tx.select(F.col("from").alias("node"))
        .unionByName(tx.where(F.col("to").isNotNull()).select(F.col("to").alias("node")))
        .distinct()
    )
    edges = (
        tx.where(F.col("to").isNotNull() & (F.col("from") != F.col("to")))
        .select(F.col("from").alias("src"), F.col("to").alias("dst"))
        .distinct()
    )
    ranks = graph.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("address"), "rank")


def bot_wallet_scores(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bot likeness of every sender, relative to the labelled bot's activity profile."""
    from ..operators import behaviour
    from ..sources import scan_address_labels

    prepare(spark)
    return behaviour.bot_wallet_scores(_tx(spark, tables_dir), scan_address_labels(spark, tables_dir))


def wallet_segments(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, k: int = 5) -> DataFrame:
    """Behaviour segments of wallets from sending, token and badge activity."""
    from ..operators import behaviour, quality

    prepare(spark)
    tx = _tx(spark, tables_dir)
    profile = quality.wallet_profile(_received(spark, tables_dir, cfg, mode="fixed20"), _balances(spark, tables_dir, cfg), tx)
    return behaviour.wallet_segments(profile, behaviour.sender_features(tx), k)


def daily_new_wallet_forecast(spark: SparkSession, tables_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, horizon: int = 30) -> DataFrame:
    """Forecast of first-time senders for the next days."""
    from ..operators import behaviour

    prepare(spark)
    return behaviour.new_wallet_forecast(wallets.daily_new_wallets(_tx(spark, tables_dir)), horizon)


# --- loading and refreshing ------------------------------------------------------------


def load_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, de-duplicated log table partitioned by day (quarantine beside it)."""
    from ..session import new_work_path
    from ..sources import loaders

    return loaders.load_logs(spark, tables_dir, out_dir or new_work_path(spark, "load_logs"))


def load_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean transaction table keyed by hash, partitioned by day."""
    from ..session import new_work_path
    from ..sources import loaders

    return loaders.load_transactions(spark, tables_dir, out_dir or new_work_path(spark, "load_transactions"))


def load_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Minute price feed without exact repeats, partitioned by day."""
    from ..session import new_work_path
    from ..sources import loaders

    return loaders.load_prices(spark, tables_dir, out_dir or new_work_path(spark, "load_prices"))


REPORTS = (
    "token_totals",
    "holder_distribution",
    "monthly_issuance",
    "holder_leaderboard",
    "daily_wallet_growth",
    "total_wallets",
)


def refresh_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None, cfg: ChainConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load the raw tables, compute the six dashboard reports from them for one ``as_of`` date and write them.

    The clean tables go to ``out_dir/tables``, each report to ``out_dir/<report>``.
    Returns one row per report with its row count and folder.
    """
    from ..session import new_work_path, temporary_steps
    from ..sources import loaders

    prepare(spark)
    out_dir = out_dir or new_work_path(spark, "reports")
    tables_dir = loaders.load_all(spark, tables_dir, f"{out_dir}/tables")
    written = []
    for name in REPORTS:
        path = f"{out_dir}/{name}"
        with temporary_steps(spark):
            job = globals()[name]
            df = job(spark, tables_dir, cfg, as_of) if name == "monthly_issuance" else job(spark, tables_dir, cfg)
            df.write.mode("overwrite").parquet(path)
        written.append((name, path))
    summaries = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        for name, path in written
    ]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out

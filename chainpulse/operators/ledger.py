"""Multi-token (badge) transfers: flattening, signed ledger and net balances.

Batch transfers carry parallel ``ids`` / ``values`` arrays. They are paired by
position with the shorter array padded by NULL and a NULL array treated as empty.
Both legs of a transfer (credit to ``to``, debit from ``from``) come out of one
scan through ``inline``; balances are a map-side-combined sum per wallet, so the
zero address, which sends every mint, is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, is_zero_address
from ..sources import distinct_records


_DEC = "decimal(38,0)"


def batch_transfer_items(batch: DataFrame) -> DataFrame:
    """One row per array position of every distinct batch transfer (all contracts)."""
    rows = distinct_records(batch, "transfer_batch")
    empty = F.array().cast(f"array<{_DEC}>")
    zipped = F.arrays_zip(
        F.coalesce(F.col("ids"), empty).alias("id"), F.coalesce(F.col("values"), empty).alias("value")
    )
    exploded = rows.select(
        "contract_address",
        "evt_tx_hash",
        "evt_index",
        "evt_block_time",
        "evt_block_number",
        "from",
        "to",
        F.posexplode(zipped).alias("position", "item"),
    )
    return exploded.select(
        "contract_address",
        "evt_tx_hash",
        "evt_index",
        F.col("position").cast("int").alias("position"),
        "evt_block_time",
        "evt_block_number",
        "from",
        "to",
        F.col("item.id").alias("id"),
        F.col("item.value").alias("value"),
    )


def flat_transfers(single: DataFrame, batch: DataFrame) -> DataFrame:
    """Single and batch transfers as one table with one row per moved token id."""
    singles = distinct_records(single, "transfer_single").select(
        "contract_address",
        "evt_tx_hash",
        "evt_index",
        F.lit(0).alias("position"),
        F.lit(False).alias("is_batch"),
        "evt_block_time",
        "evt_block_number",
        "from",
        "to",
        "id",
        "value",
    )
    batches = batch_transfer_items(batch).select(
        "contract_address",
        "evt_tx_hash",
        "evt_index",
        "position",
        F.lit(True).alias("is_batch"),
        "evt_block_time",
        "evt_block_number",
        "from",
        "to",
        "id",
        "value",
    )
    return singles.unionByName(batches)


def dated_ledger(single: DataFrame, batch: DataFrame, cfg: ChainConfig) -> DataFrame:
    """The signed ledger with the time of each move."""
    nft = address_literal(cfg.nft)
    moves = flat_transfers(single.where(F.col("contract_address") == nft), batch.where(F.col("contract_address") == nft))
    legs = F.array(
        F.struct(F.coalesce(F.col("to"), F.lit(b"")).alias("wallet"), F.col("id").alias("id"), F.col("value").cast(_DEC).alias("amount")),
        F.struct(F.coalesce(F.col("from"), F.lit(b"")).alias("wallet"), F.col("id").alias("id"), (-F.col("value")).cast(_DEC).alias("amount")),
    )
    return moves.select("evt_block_time", F.inline(legs))


def nft_ledger(single: DataFrame, batch: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Signed ledger of the badge collection: +value to ``to``, -value from ``from``.

    A NULL party becomes empty bytes. The result is a bag whose amounts sum to 0.
    """
    return dated_ledger(single, batch, cfg).select("wallet", "id", "amount")


def nft_balances(single: DataFrame, batch: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Net units per wallet over all token ids, positive balances only."""
    return (
        nft_ledger(single, batch, cfg)
        .groupBy("wallet")
        .agg(F.sum("amount").cast(_DEC).alias("NFTs"))
        .where(F.col("NFTs") > 0)
    )


def nft_id_holders(single: DataFrame, batch: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per badge token id: wallets with a positive net balance of it, and the units they hold.

    Every id that appears in the collection's ledger gets a row, also when nothing
    of it is held any more. Net units are summed per (wallet, id) and then per id;
    both sums combine map-side, so an id moved in a third of all transfers costs
    one partial row per task at each step.
    """
    per_wallet = nft_ledger(single, batch, cfg).groupBy("wallet", "id").agg(F.sum("amount").alias("units"))
    held = F.col("units") > 0
    return per_wallet.groupBy("id").agg(
        F.count(F.when(held, 1)).alias("holders"),
        F.coalesce(F.sum(F.when(held, F.col("units"))), F.lit(0)).cast(_DEC).alias("units_held"),
    )


def nft_token_supply(single: DataFrame, batch: DataFrame) -> DataFrame:
    """Minted, burned and net supply per contract and token id."""
    rows = flat_transfers(single, batch).where(F.col("id").isNotNull())
    minted = F.coalesce(F.sum(F.when(is_zero_address("from") & (F.octet_length("from") == 20), F.col("value"))), F.lit(0))
    burned = F.coalesce(F.sum(F.when(is_zero_address("to") & (F.octet_length("to") == 20), F.col("value"))), F.lit(0))
    return (
        rows.groupBy("contract_address", "id")
        .agg(
            minted.cast(_DEC).alias("minted"),
            burned.cast(_DEC).alias("burned"),
            F.count(F.lit(1)).alias("transfers"),
        )
        .select(
            "contract_address",
            "id",
            "minted",
            "burned",
            (F.col("minted") - F.col("burned")).cast(_DEC).alias("net_supply"),
            "transfers",
        )
    )


def nft_daily_activity(single: DataFrame, batch: DataFrame) -> DataFrame:
    """Per day and contract: mints, burns, wallet-to-wallet moves and units moved."""
    rows = flat_transfers(single, batch)
    mint = is_zero_address("from") & (F.octet_length("from") == 20)
    burn = is_zero_address("to") & (F.octet_length("to") == 20)
    mint = F.coalesce(mint, F.lit(False))
    burn = F.coalesce(burn, F.lit(False))
    return rows.groupBy(F.to_date("evt_block_time").alias("day"), "contract_address").agg(
        F.count(F.when(mint, 1)).alias("mints"),
        F.count(F.when(burn, 1)).alias("burns"),
        F.count(F.when(~mint & ~burn, 1)).alias("moves"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(_DEC).alias("units"),
    )


def transfer_edges(single: DataFrame, batch: DataFrame) -> DataFrame:
    """Undirected wallet links from every transfer row (arrays ignored), both directions."""
    cols = ["from", "to"]
    rows = single.select(*cols).unionByName(batch.select(*cols))
    ok = (
        F.col("from").isNotNull()
        & F.col("to").isNotNull()
        & (F.col("from") != F.col("to"))
        & ~F.coalesce(is_zero_address("from") & (F.octet_length("from") == 20), F.lit(False))
        & ~F.coalesce(is_zero_address("to") & (F.octet_length("to") == 20), F.lit(False))
    )
    pairs = rows.where(ok)
    both = pairs.select(F.col("from").alias("src"), F.col("to").alias("dst")).unionByName(
        pairs.select(F.col("to").alias("src"), F.col("from").alias("dst"))
    )
    return both.distinct()

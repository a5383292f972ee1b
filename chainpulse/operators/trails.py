"""Trails of money: who paid for the recipients of an airdrop, and where their tokens go.

A trail of payments may have any length. It is followed by pointer doubling: every address
knows who its trail leads to and how far away that is, and in each round takes over what
that one knows, so trails of n steps end after about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, last_bytes, month_start, uint256_to_decimal
from ..session import remove_step, write_step
from ..sources import distinct_records
from .transfers import distribution_logs


def recipients(logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Every recipient of distributed tokens as a 20-byte ``wallet``, with the time it first got any."""
    received = distribution_logs(logs, cfg, "block_time", "topic2").where(F.col("topic2").isNotNull())
    return received.groupBy(last_bytes("topic2").alias("wallet")).agg(F.min("block_time").alias("first_airdrop"))


def first_funding(tx: DataFrame) -> DataFrame:
    """``wallet``, ``funder`` and ``funded``: the first successful payment that an address got from another one.

    Of payments at the same time, the one with the smallest hash counts.
    """
    paid = tx.where(F.col("success") & (F.col("value") > 0) & (F.col("from") != F.col("to")))
    first = paid.groupBy(F.col("to").alias("wallet")).agg(F.min(F.struct("block_time", "hash", "from")).alias("f"))
    return first.select("wallet", F.col("f.from").alias("funder"), F.col("f.block_time").alias("funded"))


def funding_trails(funding: DataFrame) -> DataFrame:
    """``wallet``, ``root`` and ``hops``: where the trail of each funded address ends.

    It goes on from a funder as long as that one was funded earlier than the payment that led
    there. Times fall along a trail, so it has no loops. Addresses whose trail has ended take
    no part in further rounds, but for being looked up.
    """
    spark = funding.sparkSession
    before = funding.select(F.col("wallet").alias("funder"), F.col("funded").alias("_earlier"))
    start = funding.join(before, "funder", "left").select(
        "wallet", F.col("funder").alias("root"), F.lit(1).alias("hops"), F.coalesce(F.col("_earlier") < F.col("funded"), F.lit(False)).alias("goes_on")
    )
    now, path = write_step(start, "trails")
    while not now.where("goes_on").isEmpty():
        known = now.select(F.col("wallet").alias("root"), F.col("root").alias("_root"), F.col("hops").alias("_hops"), F.col("goes_on").alias("_on"))
        further = now.where("goes_on").join(known, "root").select("wallet", F.col("_root").alias("root"), (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_on").alias("goes_on"))
        following, following_path = write_step(now.where("NOT goes_on").unionByName(further), "trails")
        remove_step(spark, path)
        now, path = following, following_path
    return now.drop("goes_on")


def recipient_funding_roots(logs: DataFrame, tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """The address at the start of each recipient's funding trail, and how many recipients share it."""
    trails = funding_trails(first_funding(tx))
    traced = recipients(logs, cfg).join(trails, "wallet", "left").select(
        "wallet", F.coalesce("root", "wallet").alias("root"), F.coalesce("hops", F.lit(0)).alias("hops")
    )
    sizes = traced.groupBy("root").agg(F.count(F.lit(1)).alias("root_recipients"))
    return traced.join(sizes, "root").select("wallet", "root", "hops", "root_recipients")


def exchange_transfers(logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Transfers of the token to an exchange address: ``wallet``, ``block_time`` and ``units``."""
    to_exchange = last_bytes("topic2").isin([bytes.fromhex(address) for _, address in cfg.exchanges])
    kept = logs.where((F.col("contract_address") == address_literal(cfg.token)) & to_exchange)
    return distinct_records(kept, "logs", "block_time", "topic1", "data").select(
        last_bytes("topic1").alias("wallet"), "block_time", F.coalesce(uint256_to_decimal("data"), F.lit(0)).alias("units")
    )


def recipient_exchange_outflow(logs: DataFrame, wallet_logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per month of first airdrop: recipients, those that later sent tokens to an exchange, and the units they sent."""
    sent = exchange_transfers(logs, cfg).unionByName(exchange_transfers(wallet_logs, cfg))
    first = recipients(logs, cfg)
    later = sent.join(first, "wallet").where(F.col("block_time") > F.col("first_airdrop"))
    outflow = later.groupBy("wallet").agg(F.sum("units").alias("units"))
    return first.join(outflow, "wallet", "left").groupBy(month_start(F.to_date("first_airdrop")).alias("month")).agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count("units").alias("exchange_senders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(38,0)").alias("units_sent"),
    )

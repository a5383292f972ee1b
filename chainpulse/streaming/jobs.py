"""Streaming versions of the token, transaction and badge reports.

Each ``*_stream`` function starts (or resumes, from ``state_dir``) a Structured
Streaming query over the raw table files and returns the current result table
once everything available has been processed. Copies are removed with
``dropDuplicates`` on the record key and no watermark, because late rows must
never be dropped; that state is kept in RocksDB. Running the function again
with the same ``state_dir`` after new files arrive (or after a crash) resumes
from the checkpoint without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ChainConfig
from ..functions import address_literal, fee_wei, utc_day
from ..operators import transfers
from ..session import new_work_path
from .core import read_stream, run_append_stream, run_summary_stream, run_update_stream

_DEC = "decimal(38,0)"


def stream_token_totals(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """Distributed-token total and recipient count, kept current per micro-batch.

    One key holds the running total. Every wallet is a key that knows the batch in which it
    first came, so a batch adds its new wallets to the count without reading the others.
    """
    logs = read_stream(spark, tables_dir, "logs", max_files_per_trigger)
    decoded = transfers.token_transfers(logs, cfg)
    total = F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("binary").alias("wallet"), "lxp_quantity")
    wallet = F.struct(F.lit(False).alias("is_total"), F.col("to_user_wallet").alias("wallet"), F.lit(None).cast(_DEC).alias("lxp_quantity"))
    # A stream's current time is the same for all rows of a batch, also when that is run again.
    rows = decoded.select(F.inline(F.array(total, wallet))).where("is_total OR wallet IS NOT NULL").withColumn("batch", F.current_timestamp())
    changes = rows.groupBy("is_total", "wallet").agg(
        F.sum("lxp_quantity").cast(_DEC).alias("total_lxp"), F.min("batch").alias("came"), F.max("batch").alias("changed")
    )

    def summarise(batch: DataFrame, before: DataFrame | None) -> DataFrame:
        now = batch.agg(
            F.max(F.when(F.col("is_total"), F.col("total_lxp"))).alias("total_lxp"),
            F.count(F.when(~F.col("is_total") & (F.col("came") == F.col("changed")), 1)).alias("total_wallets"),
        )
        both = now if before is None else now.unionByName(before)
        return both.agg(F.max("total_lxp").alias("total_lxp"), F.sum("total_wallets").alias("total_wallets"))

    return run_summary_stream(changes, state_dir, summarise)


def stream_token_transfers_sink(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """Decoded distribution transfers appended exactly once to a table partitioned by day."""
    logs = read_stream(spark, tables_dir, "logs", max_files_per_trigger)
    decoded = transfers.token_transfers(logs, cfg)
    out, ckpt = f"{state_dir}/table", f"{state_dir}/checkpoint"
    run_append_stream(decoded, out, ckpt, ["block_date"])
    # Read with its schema, as the table has no file until a log matches.
    return spark.read.schema(decoded.schema).parquet(out).select(decoded.columns)


def _distinct_tx(spark, tables_dir, max_files_per_trigger):
    return read_stream(spark, tables_dir, "chain_transactions", max_files_per_trigger).dropDuplicates(["hash"])


def stream_daily_transactions(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """Per-day distinct transactions and successes; late rows update their own day."""
    tx = _distinct_tx(spark, tables_dir, max_files_per_trigger)
    daily = tx.groupBy(utc_day("block_time").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count(F.when(F.col("success"), 1)).alias("successful")
    )
    return run_update_stream(daily, state_dir, ["tx_date"])


def stream_daily_new_wallets(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """First-time senders per day; a late, earlier transaction moves its sender to that day."""
    tx = read_stream(spark, tables_dir, "chain_transactions", max_files_per_trigger)
    firsts = tx.where(F.col("block_time").isNotNull()).groupBy("from").agg(
        F.min(utc_day("block_time")).alias("first_day")
    )

    def per_day(senders: DataFrame) -> DataFrame:
        days = senders.groupBy(F.col("first_day").alias("tx_date")).agg(F.count(F.lit(1)).alias("new_wallets"))
        w = Window.orderBy("tx_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return days.withColumn("total_wallets", F.sum("new_wallets").over(w))

    return run_update_stream(firsts, state_dir, ["from"], per_day)


def stream_nft_balances(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """Net badge balances from the single and batch transfer streams; non-positive wallets leave."""
    nft = address_literal(cfg.nft)
    empty = F.array().cast(f"array<{_DEC}>")
    single = read_stream(spark, tables_dir, "transfer_single", max_files_per_trigger).where(
        F.col("contract_address") == nft
    ).select(
        F.lit("single").alias("_src"), "evt_tx_hash", "evt_index", "from", "to",
        F.array("id").alias("ids"), F.array("value").alias("values"),
    )
    batch = read_stream(spark, tables_dir, "transfer_batch", max_files_per_trigger).where(
        F.col("contract_address") == nft
    ).select(
        F.lit("batch").alias("_src"), "evt_tx_hash", "evt_index", "from", "to",
        F.coalesce("ids", empty).alias("ids"), F.coalesce("values", empty).alias("values"),
    )
    moves = single.unionByName(batch).dropDuplicates(["_src", "evt_tx_hash", "evt_index"])
    items = moves.select("from", "to", F.explode(F.arrays_zip("ids", "values")).alias("i"))
    legs = items.select(
        F.inline(
            F.array(
                F.struct(F.coalesce("to", F.lit(b"")).alias("wallet"), F.col("i.values").cast(_DEC).alias("amount")),
                F.struct(F.coalesce("from", F.lit(b"")).alias("wallet"), (-F.col("i.values")).cast(_DEC).alias("amount")),
            )
        )
    )
    balances = legs.groupBy("wallet").agg(F.sum("amount").alias("NFTs"))
    current = run_update_stream(balances, state_dir, ["wallet"])
    return current.where(F.col("NFTs") > 0).select("wallet", F.col("NFTs").cast(_DEC).alias("NFTs"))


def stream_hourly_fees(
    spark: SparkSession, tables_dir: str, state_dir: str, cfg: ChainConfig = DEFAULT_CONFIG, max_files_per_trigger=None
) -> DataFrame:
    """Hourly distinct transactions and exact fee sums; late rows fold into their own hour."""
    tx = _distinct_tx(spark, tables_dir, max_files_per_trigger)
    hourly = tx.groupBy(F.date_trunc("hour", "block_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(fee_wei()).cast(_DEC).alias("fee_wei")
    )
    return run_update_stream(hourly, state_dir, ["hour"])


def _fresh(spark: SparkSession, name: str) -> str:
    return new_work_path(spark, name)


def stream_token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``stream_token_totals`` with fresh state under the shared checkpoint folder."""
    return stream_token_totals(spark, tables_dir, _fresh(spark, "stream_token_totals"))


def stream_token_transfers_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_token_transfers_sink(spark, tables_dir, _fresh(spark, "stream_token_transfers_sink"))


def stream_daily_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_daily_transactions(spark, tables_dir, _fresh(spark, "stream_daily_transactions"))


def stream_daily_new_wallets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_daily_new_wallets(spark, tables_dir, _fresh(spark, "stream_daily_new_wallets"))


def stream_nft_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_nft_balances(spark, tables_dir, _fresh(spark, "stream_nft_balances"))


def stream_hourly_fees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_hourly_fees(spark, tables_dir, _fresh(spark, "stream_hourly_fees"))

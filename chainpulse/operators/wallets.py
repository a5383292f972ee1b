"""Sender cohorts: first-seen days, new wallets, exchange attribution and activity.

A wallet is created by sending, never by receiving; failed transactions count.
First days are one ``groupBy(sender)`` of minima, combined map-side, so a bot
sending millions of transactions is one partial row per task. Exchange
attribution needs no distinct counts: a sender is attributed to exchange X when
its earliest day sending to X equals its first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, fee_wei, month_start, utc_day
from ..sources import distinct_records


def wallet_first_seen(tx: DataFrame) -> DataFrame:
    """First UTC day of every sender."""
    return tx.groupBy(F.col("from").alias("wallet")).agg(F.min(utc_day("block_time")).alias("first_tx_date"))


def first_day_activity(tx: DataFrame) -> DataFrame:
    """Every distinct transaction a sender made on its first active day."""
    rows = distinct_records(tx, "chain_transactions", "from", "to", "block_time", "success").select(
        "hash", "from", "to", utc_day("block_time").alias("tx_date"), "success"
    )
    first = rows.groupBy("from").agg(F.min("tx_date").alias("_first"))
    return rows.join(first, "from").where(F.col("tx_date") == F.col("_first")).select(
        "hash", "from", "to", "tx_date", "success"
    )


def sender_first_days(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per sender: first day and, per exchange, whether it sent there on that day."""
    day = utc_day("block_time")
    aggs = [F.min(day).alias("first_day")]
    for label, addr in cfg.exchanges:
        aggs.append(F.min(F.when(F.col("to") == address_literal(addr), day)).alias(f"_{label}_day"))
    per_sender = tx.where(F.col("block_time").isNotNull()).groupBy("from").agg(*aggs)
    cols = [F.col("from").alias("wallet"), "first_day"]
    for label, _ in cfg.exchanges:
        cols.append(F.coalesce(F.col(f"_{label}_day") == F.col("first_day"), F.lit(False)).alias(label))
    return per_sender.select(*cols)


def daily_new_wallets(tx: DataFrame) -> DataFrame:
    """First-time senders per day and the running total of wallets."""
    per_day = (
        tx.where(F.col("block_time").isNotNull())
        .groupBy("from")
        .agg(F.min(utc_day("block_time")).alias("tx_date"))
        .groupBy("tx_date")
        .agg(F.count(F.lit(1)).alias("new_wallets"))
    )
    return running_total(per_day, "tx_date", "new_wallets", "total_wallets")


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Cumulative sum in ``order_col`` order; used on one-row-per-day/month tables."""
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(value_col).over(w))


def daily_exchange_attribution(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per first day: new senders and those attributed to each exchange."""
    firsts = sender_first_days(tx, cfg)
    aggs = [F.count(F.lit(1)).alias("total_new_wallets")]
    for label, _ in cfg.exchanges:
        aggs.append(F.count(F.when(F.col(label), 1)).alias(f"{label}_wallets"))
    return firsts.groupBy(F.col("first_day").alias("tx_date")).agg(*aggs)


def new_wallets_by_exchange(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """One row per (first day, exchange), zeros included."""
    daily = daily_exchange_attribution(tx, cfg)
    stack = F.explode(
        F.array(*[F.struct(F.lit(label).alias("exchange"), F.col(f"{label}_wallets").alias("wallets")) for label, _ in cfg.exchanges])
    )
    return daily.select("tx_date", stack.alias("e")).select("tx_date", "e.exchange", "e.wallets")


def folded(text: Column) -> Column:
    """Text without surrounding white space, equal for spellings that differ in case only.

    Lower case of upper case folds letters such as the German sharp s. The Greek sigma is
    set apart, as its lower case depends on its place in the word.
    """
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.lower(F.translate(F.upper(bare), "\u03a3", "\u03c3"))


def new_wallets_by_label(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """First-day senders attributed to exchanges named in the label table.

    Names and categories differ in case and white space. Spark broadcasts the label
    table if its size allows.
    """
    cex = (
        labels.where(folded(F.col("category")) == "cex")
        .select(F.col("address").alias("to"), F.regexp_extract(folded(F.col("name")), r"(?U)^\S+", 0).alias("exchange"))
        .distinct()
    )
    rows = tx.where(F.col("block_time").isNotNull()).select("from", "to", utc_day("block_time").alias("tx_date"))
    first = rows.groupBy("from").agg(F.min("tx_date").alias("first_day"))
    to_cex = rows.join(cex, "to").select("from", "tx_date", "exchange").distinct()
    return (
        to_cex.join(first, "from")
        .where(F.col("tx_date") == F.col("first_day"))
        .groupBy("tx_date", "exchange")
        .agg(F.count(F.lit(1)).alias("wallets"))
    )


def total_wallets(tx: DataFrame) -> DataFrame:
    """One row with the number of distinct senders; no row when there is no transaction."""
    rows = tx.where(F.col("block_time").isNotNull())
    return (
        rows.agg(F.count_distinct("from").alias("total_wallets"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select("total_wallets")
    )


def daily_active_senders(tx: DataFrame) -> DataFrame:
    """Per day: distinct senders, transactions and senders whose first day it is."""
    rows = distinct_records(tx, "chain_transactions", "from", "block_time").select(
        "from", utc_day("block_time").alias("tx_date")
    )
    per_sender_day = rows.groupBy("from", "tx_date").agg(F.count(F.lit(1)).alias("_n"))
    first = per_sender_day.groupBy("from").agg(F.min("tx_date").alias("_first"))
    return (
        per_sender_day.join(first, "from")
        .groupBy("tx_date")
        .agg(
            F.count(F.lit(1)).alias("senders"),
            F.sum("_n").alias("transactions"),
            F.count(F.when(F.col("tx_date") == F.col("_first"), 1)).alias("new_senders"),
        )
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time senders and how many are active in each later month."""
    active = tx.select("from", month_start(utc_day("block_time")).alias("activity_month")).distinct()
    cohort = active.groupBy("from").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohort, "from")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active",
    )


def wallet_activity_summary(tx: DataFrame) -> DataFrame:
    """Per sender: counts, first and last time, exact fees and distinct counterparties."""
    rows = distinct_records(
        tx, "chain_transactions", "from", "to", "success", "block_time", "gas_price", "gas_used"
    )
    return rows.groupBy(F.col("from").alias("wallet")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("success"), 1)).alias("successful"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
        F.sum(fee_wei()).cast("decimal(38,0)").alias("fee_wei"),
        F.count_distinct("to").alias("counterparties"),
        F.count(F.when(F.col("to").isNull(), 1)).alias("creations"),
    )


def failed_tx_rate_daily(tx: DataFrame) -> DataFrame:
    rows = distinct_records(tx, "chain_transactions", "block_time", "success")
    return (
        rows.groupBy(utc_day("block_time").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count(F.when(~F.col("success"), 1)).alias("failed"))
        .withColumn("failed_share", F.col("failed").cast("double") / F.col("transactions"))
    )


def contract_creations_daily(tx: DataFrame) -> DataFrame:
    rows = distinct_records(tx.where(F.col("to").isNull()), "chain_transactions", "block_time", "success", "from")
    return rows.groupBy(utc_day("block_time").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("creations"),
        F.count(F.when(F.col("success"), 1)).alias("successful"),
        F.count_distinct("from").alias("creators"),
    )


def first_funder(tx: DataFrame) -> DataFrame:
    """Who sent each receiving wallet its first successful transaction, and when.

    ``min_by`` over a (time, hash) struct picks the earliest, smallest-hash row in
    one map-side-combined aggregate; binary comparison is unsigned, left to right.
    """
    rows = tx.where(F.col("to").isNotNull() & F.col("success"))
    first = rows.groupBy(F.col("to").alias("wallet")).agg(
        F.min(F.struct("block_time", "hash", "from")).alias("f")
    )
    return first.select(
        "wallet",
        F.col("f.block_time").alias("first_time"),
        F.col("f.from").alias("funder"),
        F.col("f.hash").alias("first_hash"),
    )


def first_exchange_deposit(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Each wallet's first transaction to an exchange, the exchange and days since its first transaction."""
    label = None
    for name, addr in cfg.exchanges:
        cond = F.col("to") == address_literal(addr)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    rows = tx.where(F.col("block_time").isNotNull())
    deposit = F.when(label.isNotNull(), F.struct("block_time", "hash", label.alias("exchange")))
    per_wallet = rows.groupBy(F.col("from").alias("wallet")).agg(
        F.min(deposit).alias("d"), F.min(utc_day("block_time")).alias("first_day")
    )
    return per_wallet.where(F.col("d").isNotNull()).select(
        "wallet",
        F.col("d.block_time").alias("deposit_time"),
        F.col("d.exchange").alias("exchange"),
        F.datediff(utc_day("d.block_time"), F.col("first_day")).cast("int").alias("days_after_first_tx"),
    )


def exchange_first_deposit_delay_daily(deposits: DataFrame) -> DataFrame:
    """Per deposit day and exchange: first-time depositors and their delay since their first transaction.

    ``deposits`` is the result of ``first_exchange_deposit``. The median is exact
    (the lower median: the smallest delay reached by at least half of the
    wallets). Delays are whole days, so wallets are first counted per distinct
    delay; the median then scans those few counts per group instead of sorting
    every wallet of a busy day in one task.
    """
    keys = [utc_day("deposit_time").alias("deposit_date"), "exchange"]
    per_delay = deposits.groupBy(*keys, F.col("days_after_first_tx").alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("deposit_date", "exchange")
    ranked = per_delay.select(
        "deposit_date",
        "exchange",
        "delay",
        "n",
        F.sum("n").over(group.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("n").over(group).alias("_total"),
    )
    return ranked.groupBy("deposit_date", "exchange").agg(
        F.max("_total").alias("wallets"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col("delay"))).cast("int").alias("median_days"),
        (F.sum(F.col("delay") * F.col("n")) / F.max("_total")).alias("mean_days"),
        F.max("delay").cast("int").alias("max_days"),
    )


def exchange_daily_inflow(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per day and exchange: transactions, successes, senders and value received."""
    exchange = None
    for name, addr in cfg.exchanges:
        cond = F.col("to") == address_literal(addr)
        exchange = F.when(cond, F.lit(name)) if exchange is None else exchange.when(cond, F.lit(name))
    rows = distinct_records(
        tx.where(F.col("to").isNotNull()), "chain_transactions", "to", "block_time", "success", "from", "value"
    )
    tagged = rows.withColumn("exchange", exchange).where(F.col("exchange").isNotNull())
    return tagged.groupBy(utc_day("block_time").alias("tx_date"), "exchange").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("success"), 1)).alias("successful"),
        F.count_distinct("from").alias("senders"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("value"))), F.lit(0)).cast("decimal(38,0)").alias("value_wei"),
    )

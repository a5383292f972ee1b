"""Badge holdings over time: dated balance intervals, and how long holders stay.

The signed ledger is summed per wallet and day or month before anything is ordered, so even
the zero address, a party to every mint, has one row for each day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import address_literal, month_start, utc_day

_DEC = "decimal(38,0)"


def balances_after(ledger: DataFrame, period: Column) -> DataFrame:
    """``wallet``, ``period`` and ``nfts``, its balance after that period; only periods that change it."""
    changes = ledger.groupBy("wallet", period.alias("period")).agg(F.sum("amount").alias("change")).where("change != 0")
    so_far = Window.partitionBy("wallet").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("wallet", "period", F.sum("change").over(so_far).cast(_DEC).alias("nfts"))


def balance_history(ledger: DataFrame) -> DataFrame:
    """Each wallet's balances as intervals from ``valid_from`` up to, but not including, ``valid_to``."""
    following = F.lead("period").over(Window.partitionBy("wallet").orderBy("period"))
    return balances_after(ledger, utc_day("evt_block_time")).select("wallet", F.col("period").alias("valid_from"), following.alias("valid_to"), "nfts")


def holdings_on(history: DataFrame, day: str) -> DataFrame:
    """``wallet`` and ``nfts`` at the end of a day, for wallets whose balance isn't 0."""
    on = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on))
    return history.where(valid & (F.col("nfts") != 0)).select("wallet", "nfts")


def holder_retention(ledger: DataFrame) -> DataFrame:
    """Per month of first holding: its wallets, and how many hold a badge at the end of each month from then on.

    A wallet adds one in a month after which it holds and didn't before, and takes one off when
    it stops. Running sums of these few steps give the holders of every month, so that a wallet
    that leaves and comes back costs no row for the months between.
    """
    wallets = ledger.where(F.col("wallet") != address_literal("00" * 20))
    holds = (F.col("nfts") > 0).cast("int")
    by_month = Window.partitionBy("wallet").orderBy("period")
    steps = balances_after(wallets, month_start(utc_day("evt_block_time"))).select("wallet", "period", (holds - F.coalesce(F.lag(holds).over(by_month), F.lit(0))).alias("step"))
    cohort = F.min("period").over(Window.partitionBy("wallet"))
    per_month = steps.where("step != 0").withColumn("cohort_month", cohort).groupBy("cohort_month", F.col("period").alias("month")).agg(F.sum("step").alias("step"))
    # From here on there is a row for each pair of months at most.
    last = ledger.agg(F.max(month_start(utc_day("evt_block_time"))).alias("last"))
    sizes = per_month.where("month = cohort_month").select("cohort_month", F.col("step").alias("cohort_size"))
    months = sizes.join(F.broadcast(last)).select("cohort_month", "cohort_size", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(per_month, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce(F.sum("step").over(so_far), F.lit(0)).alias("holders"),
    )

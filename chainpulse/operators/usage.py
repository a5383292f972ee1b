"""Monthly use of the chain: who comes, stays, returns and leaves, and what for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fee_wei, month_start, utc_day
from ..sources import distinct_records
from .wallets import folded


def wallet_growth_accounting(tx: DataFrame) -> DataFrame:
    """Per calendar month: active senders, split into new, retained and returned ones, and those lost since the month before.

    A sender has one row for each month it is active in, whatever it sends.
    """
    active = tx.where(F.col("block_time").isNotNull()).select(F.col("from").alias("wallet"), month_start(utc_day("block_time")).alias("month")).distinct()
    by_month = Window.partitionBy("wallet").orderBy("month")
    neighbours = active.select("month", F.lag("month").over(by_month).alias("before"), F.lead("month").over(by_month).alias("after"))
    following = F.add_months("month", 1)
    came = F.when(F.col("before").isNull(), "new_wallets").when(F.add_months("before", 1) == F.col("month"), "retained").otherwise("returned")
    left = F.when(F.col("after").isNull() | (F.col("after") > following), F.struct(following.alias("month"), F.lit("lost").alias("change")))
    changes = neighbours.select(F.explode(F.array_compact(F.array(F.struct("month", came.alias("change")), left))).alias("c"))
    counts = changes.groupBy("c.month").pivot("c.change", ["new_wallets", "retained", "returned", "lost"]).count()
    # Few rows from here on: one for each month.
    months = active.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    full = months.join(counts, "month", "left").fillna(0)
    return full.select("month", (F.col("new_wallets") + F.col("retained") + F.col("returned")).alias("active"), "new_wallets", "retained", "returned", "lost")


def category_usage_monthly(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Per month and category of labelled addresses: transactions to them, their senders, new ones among these, and fees.

    An address with several names counts once for each of its categories. Spark broadcasts
    the label table if its size allows. A sender is new in the month in which it first sends
    to any address of the category.
    """
    categories = labels.select(F.col("address").alias("to"), folded(F.col("category")).alias("category")).distinct()
    sent = distinct_records(tx, "chain_transactions", "block_time", "from", "to", "gas_price", "gas_used").join(categories, "to")
    monthly = sent.groupBy("category", "from", month_start(utc_day("block_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(fee_wei()).alias("fee_wei")
    )
    is_first = F.col("month") == F.min("month").over(Window.partitionBy("category", "from"))
    return monthly.withColumn("is_first", is_first).groupBy("month", "category").agg(
        F.sum("transactions").alias("transactions"),
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_first"), 1)).alias("new_users"),
        F.sum("fee_wei").cast("decimal(38,0)").alias("fee_wei"),
    )

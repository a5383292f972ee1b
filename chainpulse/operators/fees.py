"""Transaction fees, minute prices and daily fee statistics.

The fee-currency price series is joined on the exact minute, without carrying a
price forward. The filtered series is bounded by the number of minutes in the
covered period, so Spark's size-checked join selection (and AQE at run time)
normally broadcasts it; past the threshold the same plan falls back to a
shuffled hash or sort-merge join. Medians and percentiles use Spark's mergeable
``percentile_approx`` sketch, combined map-side per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import fee_in_currency, fee_in_usd, fee_wei, utc_day
from ..sources import distinct_records
from .asof import latest_entries

# percentile_approx accuracy: relative rank error 1/ACCURACY.
ACCURACY = 10_000


def transaction_fees(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Fee of every distinct transaction in wei and in fee-currency units."""
    rows = distinct_records(tx, "chain_transactions", "block_time", "from", "gas_price", "gas_used")
    wei = fee_wei()
    return rows.select(
        "hash",
        utc_day("block_time").alias("tx_date"),
        "from",
        wei.alias("fee_wei"),
        fee_in_currency(wei, cfg.fee_decimals).alias("tx_fee_eth"),
    )


def fee_price_series(prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Rows of the fee-currency price series (exact, case-sensitive chain and symbol)."""
    return prices.where(
        (F.col("blockchain") == F.lit(cfg.price_chain)) & (F.col("symbol") == F.lit(cfg.price_symbol))
    ).select("minute", "price")


def priced_pairs(tx: DataFrame, prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Each distinct transaction paired with every price row of its minute, or alone.

    A minute with k price rows yields k rows, as the daily fee report counts them.
    """
    rows = distinct_records(
        tx, "chain_transactions", "block_time", "success", "gas_price", "gas_used"
    ).select(
        "hash", "block_time", "success", "gas_price", "gas_used",
        F.date_trunc("minute", "block_time").alias("minute"),
    )
    series = fee_price_series(prices, cfg)
    joined = rows.join(series, "minute", "left")
    wei = fee_wei()
    return joined.select(
        "hash",
        "success",
        utc_day("block_time").alias("tx_date"),
        "minute",
        "price",
        wei.alias("fee_wei"),
        fee_in_currency(wei, cfg.fee_decimals).alias("tx_fee_eth"),
        fee_in_usd(F.col("price"), wei, cfg.fee_decimals).alias("tx_fee_usd"),
    )


def priced_transactions(tx: DataFrame, prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    return priced_pairs(tx, prices, cfg).select("hash", "tx_date", "minute", "price", "tx_fee_usd")


def daily_fee_stats(pairs: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per day over the priced pairs: counts, mean and approximate median fees."""
    return pairs.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.count(F.when(F.col("success"), 1)).alias("successful_tx"),
        F.round(F.avg("tx_fee_usd"), 3).alias("tx_fee_usd_average"),
        F.round(F.percentile_approx("tx_fee_usd", 0.5, accuracy), 3).alias("tx_fee_usd_median"),
        F.percentile_approx("tx_fee_eth", 0.5, accuracy).alias("tx_fee_eth_median"),
    )


def daily_fee_profile(pairs: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per day: approximate 10th and 90th percentile USD fee and the mean fee in the fee currency."""
    return pairs.groupBy("tx_date").agg(
        F.percentile_approx("tx_fee_usd", [0.1, 0.9], accuracy).alias("_p"),
        F.avg("tx_fee_eth").alias("tx_fee_eth_average"),
    ).select(
        "tx_date",
        F.col("_p")[0].alias("tx_fee_usd_percentile_10"),
        F.col("_p")[1].alias("tx_fee_usd_percentile_90"),
        "tx_fee_eth_average",
    )


def hourly_fee_stats(tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per UTC hour: transactions, exact fee total, mean and largest fee."""
    rows = distinct_records(tx, "chain_transactions", "block_time", "gas_price", "gas_used").select(
        F.date_trunc("hour", "block_time").alias("hour"), fee_wei().alias("w")
    )
    unit = float(10**cfg.fee_decimals)
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("w").cast("decimal(38,0)").alias("fee_wei"),
        F.max("w").alias("_max"),
    ).select(
        "hour",
        "transactions",
        "fee_wei",
        (F.col("fee_wei").cast("double") / F.col("transactions") / F.lit(unit)).alias("avg_fee_eth"),
        (F.col("_max").cast("double") / F.lit(unit)).alias("max_fee_eth"),
    )


def sender_fees(tx: DataFrame) -> DataFrame:
    rows = distinct_records(tx, "chain_transactions", "from", "gas_price", "gas_used")
    return rows.groupBy(F.col("from").alias("wallet")).agg(
        F.sum(fee_wei()).cast("decimal(38,0)").alias("fee_wei"),
        F.count(F.lit(1)).alias("transactions"),
    )


def price_coverage_gaps(tx: DataFrame, prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per day: transactions without a price row for their minute, with several, and with conflicting ones."""
    per_minute = fee_price_series(prices, cfg).groupBy("minute").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("price").alias("_prices")
    )
    rows = distinct_records(tx, "chain_transactions", "block_time").select(
        utc_day("block_time").alias("tx_date"), F.date_trunc("minute", "block_time").alias("minute")
    )
    joined = rows.join(per_minute, "minute", "left")
    return joined.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("_rows").isNull(), 1)).alias("unpriced"),
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("multi_priced"),
        F.count(F.when(F.col("_prices") >= 2, 1)).alias("conflicting"),
    )


def daily_fee_totals(tx: DataFrame, prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per day: exact wei fees, priced transactions and USD fees at the mean distinct price of the minute."""
    minute_price = (
        fee_price_series(prices, cfg).distinct().groupBy("minute").agg(F.avg("price").alias("_price"))
    )
    rows = distinct_records(tx, "chain_transactions", "block_time", "gas_price", "gas_used").select(
        utc_day("block_time").alias("tx_date"),
        F.date_trunc("minute", "block_time").alias("minute"),
        fee_wei().alias("w"),
    )
    joined = rows.join(minute_price, "minute", "left")
    usd = F.col("w").cast("double") / F.lit(float(10**cfg.fee_decimals)) * F.col("_price")
    return joined.groupBy("tx_date").agg(
        F.sum("w").cast("decimal(38,0)").alias("fee_wei"),
        F.count(F.when(F.col("_price").isNotNull(), 1)).alias("priced_tx"),
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("fee_usd"),
    )


def gas_price_daily_quantiles(tx: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    rows = distinct_records(tx, "chain_transactions", "block_time", "gas_price")
    return rows.groupBy(utc_day("block_time").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("gas_price", [0.5, 0.95], accuracy).alias("_q"),
    ).select(
        "tx_date",
        "transactions",
        F.col("_q")[0].cast("decimal(38,0)").alias("median_gas_price"),
        F.col("_q")[1].cast("decimal(38,0)").alias("p95_gas_price"),
    )


def approx_fee_quantiles(tx: DataFrame, cfg: ChainConfig, accuracy: int = 100_000) -> DataFrame:
    """Approximate fee quantiles over all distinct transactions, in fee-currency units."""
    qs = [0.1, 0.5, 0.9, 0.99]
    rows = distinct_records(tx, "chain_transactions", "gas_price", "gas_used").select(
        fee_in_currency(fee_wei(), cfg.fee_decimals).alias("fee")
    )
    agg = rows.agg(F.percentile_approx("fee", qs, accuracy).alias("_q"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("fee_eth"))).alias("r")
    ).select(F.col("r.q").alias("q"), F.col("r.fee_eth").alias("fee_eth"))


def usable_prices(prices: DataFrame) -> DataFrame:
    """One price per minute: the mean of its distinct prices that are finite and above 0."""
    usable = prices.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    return usable.select("minute", "price").distinct().groupBy("minute").agg(F.avg("price").alias("price"))


def daily_volume_usd(tx: DataFrame, prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per day: value moved by successful transactions, in wei and in USD at the last known price.

    Values are added up per minute first, so only minutes are looked up in the price series.
    ``carried`` transactions took the price of an earlier minute; ``unpriced`` ones came before
    the first price.
    """
    series = usable_prices(fee_price_series(prices, cfg))
    moved = distinct_records(tx.where(F.col("success") & (F.col("value") > 0)), "chain_transactions", "block_time", "value")
    minutes = moved.groupBy(F.date_trunc("minute", "block_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("value").cast("decimal(38,0)").alias("wei")
    )
    valued = minutes.join(latest_entries(minutes, series, "minute", "price"), "minute", "left")
    usd = F.col("wei").cast("double") / F.lit(float(10**cfg.fee_decimals)) * F.col("price")
    return valued.groupBy(utc_day("minute").alias("tx_date")).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("wei").cast("decimal(38,0)").alias("volume_wei"),
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("volume_usd"),
        F.coalesce(F.sum(F.when(F.col("since") < F.col("minute"), F.col("transactions"))), F.lit(0)).alias("carried"),
        F.coalesce(F.sum(F.when(F.col("since").isNull(), F.col("transactions"))), F.lit(0)).alias("unpriced"),
    )

"""Behaviour models over wallet activity: bot likeness, segments and a new-wallet forecast.

Features are per-wallet aggregates computed in one map-side-combined pass; the
models are Spark ML estimators, so fitting and scoring stay distributed. Only
model parameters and a handful of feature statistics reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_day
from ..session import write_step
from ..sources import distinct_records

ACTIVITY_FEATURES = [
    "log_transactions",
    "log_tx_per_day",
    "log_counterparties",
    "failed_share",
    "log_gas_price",
    "hours_share",
    "log_mean_gap",
]


def sender_features(tx: DataFrame) -> DataFrame:
    """Per sender: activity counts and the derived model features.

    Transactions are first summed up per sender and day, with the hours seen as bits of one
    number, and counterparties per sender and address. Days, hours and counterparties are
    then plain counts, and a sender with a large share of all rows is combined in each task.
    """
    rows = distinct_records(tx, "chain_transactions", "from", "block_time", "to", "success", "gas_price")
    rows = rows.withColumnRenamed("from", "wallet")
    gas = F.log1p(F.col("gas_price").cast("double"))
    daily = rows.groupBy("wallet", utc_day("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("success"), 1)).alias("succeeded"),
        F.sum(gas).alias("gas"),
        F.count(gas).alias("gas_known"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("block_time"))).alias("hours"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )
    activity = daily.groupBy("wallet").agg(
        F.sum("n").alias("transactions"),
        F.count("day").alias("active_days"),
        (1.0 - F.sum("succeeded") / F.sum("n")).alias("failed_share"),
        (F.sum("gas") / F.sum("gas_known")).alias("log_gas_price"),
        F.coalesce(F.bit_count(F.bit_or("hours")), F.lit(0)).alias("active_hours"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    met = rows.where(F.col("to").isNotNull()).groupBy("wallet", "to").agg(F.lit(1).alias("one")).groupBy("wallet").agg(F.count("one").alias("met"))
    agg = activity.join(met.withColumnRenamed("wallet", "sender"), F.col("wallet").eqNullSafe(F.col("sender")), "left")
    agg = agg.withColumn("counterparties", F.coalesce("met", F.lit(0))).drop("sender", "met")
    span = F.col("last_time").cast("double") - F.col("first_time").cast("double")
    return agg.select(
        "*",
        F.log1p("transactions").alias("log_transactions"),
        F.log1p(F.col("transactions") / F.col("active_days")).alias("log_tx_per_day"),
        F.log1p("counterparties").alias("log_counterparties"),
        (F.col("active_hours") / 24.0).alias("hours_share"),
        F.log1p(F.when(F.col("transactions") > 1, span / (F.col("transactions") - 1)).otherwise(F.lit(0.0))).alias("log_mean_gap"),
    )


def bot_wallet_scores(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every sender by closeness to the labelled bot wallets' activity profile.

    Features are standardised over all senders; the bot profile is the mean
    standardised vector of senders labelled ``bot``. score = exp(-d / sqrt(k)),
    d the Euclidean distance to the profile over k features, so 1 is identical
    behaviour. With no labelled bot among the senders every score is NULL.
    """
    feats, _ = write_step(sender_features(tx), "sender-features")  # read three times below
    bots = labels.where(F.lower(F.trim("category")) == "bot").select(F.col("address").alias("wallet")).distinct()
    flagged = feats.join(bots.withColumn("is_labelled_bot", F.lit(True)), "wallet", "left").withColumn(
        "is_labelled_bot", F.coalesce("is_labelled_bot", F.lit(False))
    )
    stats = feats.agg(
        *[F.avg(c).alias(f"m_{c}") for c in ACTIVITY_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ACTIVITY_FEATURES],
    ).first()

    def z(c):
        sd = stats[f"s_{c}"] or 0.0
        return (F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(sd if sd > 0 else 1.0)

    standard = flagged.select("wallet", "transactions", "active_days", "counterparties", "failed_share", "is_labelled_bot",
                              *[z(c).alias(f"z_{c}") for c in ACTIVITY_FEATURES])
    profile = standard.where("is_labelled_bot").agg(*[F.avg(f"z_{c}").alias(c) for c in ACTIVITY_FEATURES]).first()
    if profile is None or profile[ACTIVITY_FEATURES[0]] is None:
        score = F.lit(None).cast("double")
    else:
        sq = sum((F.col(f"z_{c}") - F.lit(profile[c])) ** 2 for c in ACTIVITY_FEATURES)
        score = F.exp(-F.sqrt(sq) / F.lit(math.sqrt(len(ACTIVITY_FEATURES))))
    return standard.select(
        "wallet", "transactions", "active_days", "counterparties", "failed_share", "is_labelled_bot",
        score.alias("bot_score"),
    )


SEGMENT_FEATURES = ["log_transactions", "log_counterparties", "failed_share", "log_tokens", "log_nfts", "log_active_days"]


def wallet_segments(profile: DataFrame, activity: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of wallets from sending, token and badge activity.

    ``profile`` has wallet, tokens, nfts, transactions; ``activity`` the sender
    features. Wallets that never sent get zero activity features.
    """
    joined = profile.join(activity.select("wallet", "counterparties", "failed_share", "active_days"), "wallet", "left")
    feats = joined.select(
        "wallet",
        "tokens",
        "nfts",
        "transactions",
        F.log1p("transactions").alias("log_transactions"),
        F.log1p(F.coalesce("counterparties", F.lit(0))).alias("log_counterparties"),
        F.coalesce("failed_share", F.lit(0.0)).alias("failed_share"),
        F.log1p(F.col("tokens").cast("double")).alias("log_tokens"),
        F.log1p(F.greatest(F.col("nfts").cast("double"), F.lit(0.0))).alias("log_nfts"),
        F.log1p(F.coalesce("active_days", F.lit(0))).alias("log_active_days"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    feats, _ = write_step(feats, "segment-features")  # clustering reads them many times
    model = pipeline.fit(feats)
    return model.transform(feats).select("wallet", F.col("segment").cast("int").alias("segment"), "tokens", "nfts", "transactions")


def new_wallet_forecast(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast first-time senders for the next ``horizon`` days.

    The whole daily series, gaps filled with 0, is fitted with a linear trend plus
    day-of-week effects on log1p(new wallets); it has one row per day.
    """
    bounds = daily.agg(F.min("tx_date").alias("lo"), F.max("tx_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("tx_date"))
    series = days.join(daily.select("tx_date", "new_wallets"), "tx_date", "left").select(
        "tx_date", F.coalesce("new_wallets", F.lit(0)).alias("new_wallets")
    )
    future = bounds.select(F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon))).alias("tx_date"))
    origin = F.lit("1970-01-01").cast("date")

    def design(df):
        return df.withColumn("t", F.datediff("tx_date", origin).cast("double")).withColumn(
            "dow", (F.dayofweek("tx_date") - 1).cast("double")
        )

    encoder = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    train = design(series).withColumn("label", F.log1p("new_wallets"))
    model = Pipeline(stages=[encoder, assembler, LinearRegression(regParam=0.01)]).fit(train)
    scored = model.transform(design(future))
    return scored.select(
        "tx_date", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_new_wallets")
    )

"""What airdrops were worth, what they changed, and which recipients look like one owner's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import address_literal, month_start, utc_day
from ..session import remove_step, write_step
from .asof import latest_entries
from .fees import usable_prices
from .trails import recipients
from .transfers import received_tokens

_DEC = "decimal(38,0)"


def airdrop_value_usd(logs: DataFrame, token_prices: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per month: whole tokens distributed, and their value at the last known price then and at the latest price of all.

    Tokens are added up per minute before prices are looked up.
    """
    series = usable_prices(token_prices.where(F.col("contract_address") == address_literal(cfg.token)))
    received = received_tokens(logs, cfg, None, "block_date", "block_time")
    minutes = received.groupBy(month_start("block_date").alias("month"), F.date_trunc("minute", "block_time").alias("minute")).agg(
        F.coalesce(F.sum("lxp_quantity"), F.lit(0)).cast(_DEC).alias("tokens")
    )
    priced = minutes.join(latest_entries(minutes, series, "minute", "price"), "minute", "left")
    latest = series.agg(F.max_by("price", "minute").alias("latest"))
    months = priced.groupBy("month").agg(
        F.sum("tokens").cast(_DEC).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("tokens"))), F.lit(0)).cast(_DEC).alias("priced_tokens"),
        F.coalesce(F.sum(F.col("tokens").cast("double") * F.col("price")), F.lit(0.0)).alias("value_usd"),
    )
    return months.join(F.broadcast(latest)).select("*", (F.col("tokens").cast("double") * F.col("latest")).alias("latest_value_usd")).drop("latest")


def airdrop_activity_effect(logs: DataFrame, tx: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Per month of first airdrops and calendar month: how active its recipients are, against wallets that never got any.

    Both groups hold only wallets that had sent transactions in an earlier month. ``effect``
    is how much further apart their active shares are than in the month before the airdrop.
    Wallets are counted by first active month, active month and month of first airdrop; all
    else works on these counts, whose number depends on the months alone.
    """
    active = tx.where(F.col("block_time").isNotNull()).select(F.col("from").alias("wallet"), month_start(utc_day("block_time")).alias("month")).distinct()
    since = active.groupBy("wallet").agg(F.min("month").alias("since"))
    drops = recipients(logs, cfg).select("wallet", month_start(utc_day("first_airdrop")).alias("airdrop_month"))
    counts, _ = write_step(
        active.join(since, "wallet").join(drops, "wallet", "left").groupBy("since", "month", "airdrop_month").agg(F.count(F.lit(1)).alias("wallets")), "active-wallets"
    )
    months = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    grid = drops.select("airdrop_month").distinct().join(F.broadcast(months))
    earlier = counts.withColumnRenamed("airdrop_month", "own").withColumnRenamed("month", "active_month")
    met = grid.join(F.broadcast(earlier), F.col("since") < F.col("airdrop_month"), "left")
    got, never = F.col("own") == F.col("airdrop_month"), F.col("own").isNull() & F.col("since").isNotNull()
    first, now, before = (F.col("active_month") == F.col(c) for c in ("since", "month", "_before"))

    def total(*conditions) -> "F.Column":
        both = conditions[0] & conditions[1]
        return F.coalesce(F.sum(F.when(both, F.col("wallets"))), F.lit(0))

    sums = met.withColumn("_before", F.add_months("airdrop_month", -1)).groupBy("airdrop_month", "month").agg(
        total(got, first).alias("recipients"), total(got, now).alias("recipients_active"), total(never, first).alias("others"),
        total(never, now).alias("others_active"), total(got, before).alias("_got"), total(never, before).alias("_never"),
    )

    def apart(got_active: str, never_active: str) -> "F.Column":
        return F.try_divide(F.col(got_active), "recipients") - F.try_divide(F.col(never_active), "others")

    effect = apart("recipients_active", "others_active") - apart("_got", "_never")
    return sums.select("airdrop_month", "month", "recipients", "recipients_active", "others", "others_active", effect.alias("effect"))


#: Words of 64 bits in the sketch of a set of steps.
_SKETCH_WORDS = 8


def _sketch(steps: str) -> "list[F.Column]":
    """Bits ``bits_0``, ``bits_1`` and so on: each number in the array ``steps`` sets one of them."""

    def word(k: int) -> "F.Column":
        def with_bit(bits: "F.Column", step: "F.Column") -> "F.Column":
            place = F.pmod(F.xxhash64(step), F.lit(64 * _SKETCH_WORDS)).cast("int")
            return F.when(F.shiftright(place, 6) == k, bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place % 64))).otherwise(bits)

        return F.aggregate(steps, F.lit(0).cast("long"), with_bit)

    return [word(k).alias(f"bits_{k}") for k in range(_SKETCH_WORDS)]


def lookalike_recipients(logs: DataFrame, tx: DataFrame, cfg: ChainConfig, least_steps: int = 3, least_similarity: float = 0.5) -> DataFrame:
    """Pairs of recipients that send to the same addresses in the same months.

    A recipient's steps are its distinct pairs of receiving address and month. Two sets of
    steps that are similar enough must share one of their rarest, so only those are joined.
    Most sets that meet there have little else in common. A bit that only one of two sketches
    has stands for at least one step that only one set has, so pairs with too many such bits
    go within the join, and only the others are stored or moved, to be compared in full.
    Recipients with equal sets take part in the search once, as one.
    """
    step = F.concat("to", F.date_format("block_time", "yyyyMM").cast("binary")).alias("step")
    sent = tx.where(F.col("to").isNotNull()).select(F.col("from").alias("wallet"), step)
    steps, steps_path = write_step(sent.join(recipients(logs, cfg).select("wallet"), "wallet", "left_semi").distinct(), "steps")
    often, often_path = write_step(steps.groupBy("step").agg(F.count(F.lit(1)).alias("often")).withColumn("number", F.monotonically_increasing_id()), "step-numbers")
    ranked = steps.join(often, "step").groupBy("wallet").agg(F.sort_array(F.collect_list(F.struct("often", "number"))).alias("steps")).where(F.size("steps") >= least_steps)
    wallets, _ = write_step(ranked.select("wallet", F.col("steps.number").alias("steps")), "wallet-steps")
    for path in (steps_path, often_path):
        remove_step(tx.sparkSession, path)
    sets, _ = write_step(wallets.select("steps").distinct().select(F.monotonically_increasing_id().alias("set"), "steps", *_sketch("steps")), "step-sets")
    rarest = F.slice("steps", F.lit(1), F.size("steps") - F.ceil(F.size("steps") * least_similarity - 1e-9).cast("int") + 1)
    words = [f"bits_{k}" for k in range(_SKETCH_WORDS)]
    leading = sets.select("set", F.size("steps").alias("n"), *words, F.explode(rarest).alias("step"))
    a, b = (leading.select("step", *(F.col(c).alias(f"{c}_{side}") for c in ("set", "n", *words))) for side in "ab")
    sizes = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least_similarity - 1e-9
    apart = sum((F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b"))) for word in words), F.lit(0))
    close = apart <= (F.col("n_a") + F.col("n_b")) * ((1 - least_similarity) / (1 + least_similarity)) + 1e-9
    met = a.join(b, "step").where((F.col("set_a") < F.col("set_b")) & sizes & close).select("set_a", "set_b").distinct()
    same = sets.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"))
    members = wallets.join(sets.select("steps", "set"), "steps")
    left, right = (members.select(*(F.col(c).alias(f"{c}_{side}") for c in ("set", "wallet", "steps"))) for side in "ab")
    pairs = met.unionByName(same).join(left, "set_a").join(right, "set_b").where((F.col("set_a") != F.col("set_b")) | (F.col("wallet_a") < F.col("wallet_b")))
    shared = F.size(F.array_intersect("steps_a", "steps_b"))
    compared = pairs.select(
        F.least("wallet_a", "wallet_b").alias("wallet_a"), F.greatest("wallet_a", "wallet_b").alias("wallet_b"), shared.cast("bigint").alias("shared_steps"),
        (shared / (F.size("steps_a") + F.size("steps_b") - shared)).alias("similarity"),
    )
    return compared.where(F.col("similarity") >= least_similarity)

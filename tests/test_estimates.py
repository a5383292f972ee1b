"""Estimates held against exact answers, and models against made-up data with a known pattern."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainpulse.config import DEFAULT_CONFIG
from chainpulse.operators import behaviour, fees, sketches

from . import golden as G

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def many_transactions(spark):
    """60,000 transactions of 40,000 senders on three days of unequal size, each written twice."""
    n = F.col("id")
    rows = spark.range(60_000).select(
        F.sha2(n.cast("string").cast("binary"), 256).cast("binary").alias("hash"),
        (n % 40_000).cast("string").cast("binary").alias("from"),
        F.timestamp_seconds(F.lit(1_704_067_200) + 86_400 * F.floor(F.log10(n + 1) / 2)).alias("block_time"),
        ((n * 7919) % 50_021 + 1).cast("decimal(38,0)").alias("gas_price"),
        F.lit(21_000).cast("bigint").alias("gas_used"),
    )
    return rows.unionByName(rows)


def rank_error(values: list, found, q: float) -> float:
    """How far the ranks that ``found`` takes among sorted ``values`` are from ``q``, as a share."""
    low, high = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
    assert low <= high, "not one of the values"
    return max(0.0, low / len(values) - q, q - high / len(values))


def test_distinct_senders_within_five_percent(many_transactions):
    assert sketches.approx_total_wallets(many_transactions).first()[0] == pytest.approx(40_000, rel=0.05)


def test_no_senders_count_as_zero(many_transactions):
    assert sketches.approx_total_wallets(many_transactions.limit(0)).first()[0] == 0


def test_monthly_recipients_within_five_percent(spark):
    rows = spark.range(90_000).select(
        F.when(F.col("id") < 60_000, F.lit(dt.date(2024, 1, 9))).otherwise(F.lit(dt.date(2024, 3, 31))).alias("block_date"),
        F.when(F.col("id") % 3 > 0, F.col("id").cast("string").cast("binary")).alias("to_user_wallet"),
    )
    found = dict(map(tuple, sketches.approx_monthly_recipients(rows).collect()))
    assert found == {dt.date(2024, 1, 1): pytest.approx(40_000, rel=0.05), dt.date(2024, 3, 1): pytest.approx(20_000, rel=0.05)}


def test_heavy_senders_reach_one_percent(spark):
    senders = [(b"most",)] * 600 + [(b"just",)] * 10 + [(b"under",)] * 9 + [(str(i).encode(),) for i in range(381)]
    found = sketches.heavy_senders(spark.createDataFrame(senders, "from binary")).collect()
    assert {(bytes(r[0]), r[1]) for r in found} == {(b"most", 600), (b"just", 10)}


def test_fee_quantiles_within_a_thousandth(many_transactions):
    fee = sorted(r[0] * 21_000 / 1e18 for r in many_transactions.distinct().select(F.col("gas_price").cast("double")).collect())
    found = [tuple(r) for r in fees.approx_fee_quantiles(many_transactions, DEFAULT_CONFIG).orderBy("q").collect()]
    assert [q for q, _ in found] == [0.1, 0.5, 0.9, 0.99]
    grid = [round(x * 1e18) for x in fee]
    assert all(rank_error(grid, round(x * 1e18), q) <= 0.001 for q, x in found)


def test_daily_gas_price_quantiles_within_a_hundredth(many_transactions):
    days: dict[dt.date, list] = {}
    for day, price in many_transactions.distinct().select(F.to_date("block_time"), "gas_price").collect():
        days.setdefault(day, []).append(price)
    found = fees.gas_price_daily_quantiles(many_transactions).collect()
    assert {r["tx_date"]: r["transactions"] for r in found} == {day: len(prices) for day, prices in days.items()}
    for row in found:
        prices = sorted(days[row["tx_date"]])
        slack = 0.01 + 1 / len(prices)
        assert rank_error(prices, row["median_gas_price"], 0.5) <= slack
        assert rank_error(prices, row["p95_gas_price"], 0.95) <= slack


def _transactions(spark, rows):
    """Transactions from (sender, counterparty, minutes after the first day's start, success)."""
    made = [
        (G.word(i), sender, to, DAY + dt.timedelta(minutes=minutes), success, Decimal(10**9))
        for i, (sender, to, minutes, success) in enumerate(rows)
    ]
    return spark.createDataFrame(made, "hash binary, `from` binary, `to` binary, block_time timestamp, success boolean, gas_price decimal(38,0)")


def test_sender_features_count_days_hours_and_counterparties(spark):
    rows = [(b"a", b"x", 0, True), (b"a", b"y", 59, False), (b"a", b"x", 60, True), (b"a", None, 24 * 60, True), (b"b", None, 5, False)]
    tx = _transactions(spark, rows)
    found = behaviour.sender_features(tx.unionByName(tx)).orderBy("wallet")
    columns = ("transactions", "active_days", "active_hours", "counterparties", "failed_share", "log_mean_gap")
    assert [tuple(r) for r in found.select(*columns).collect()] == [(4, 2, 2, 2, 0.25, pytest.approx(math.log1p(24 * 3600 / 3))), (1, 1, 1, 0, 1.0, 0.0)]


def test_unlabelled_bots_score_above_people(spark):
    bots, people = [b"bot%d" % i for i in range(4)], [b"person%d" % i for i in range(12)]
    rows = [(bot, b"pool", 7 * k + i, k % 3 > 0) for i, bot in enumerate(bots) for k in range(200)]
    rows += [(one, b"friend%d" % (k % 3), 1500 * k + 31 * i, True) for i, one in enumerate(people) for k in range(2 + i % 4)]
    labels = spark.createDataFrame([(b"bot0", "made up", " Bot ")], "address binary, name string, category string")
    found = {bytes(r["wallet"]): r["bot_score"] for r in behaviour.bot_wallet_scores(_transactions(spark, rows), labels).collect()}
    assert set(found) == {*bots, *people}
    assert min(found[b] for b in bots) > max(found[p] for p in people)


def test_segments_part_traders_from_holders(spark):
    traders, holders = [b"t%d" % i for i in range(20)], [b"h%d" % i for i in range(20)]
    profile = [(w, Decimal(i), Decimal(0), 500 + i) for i, w in enumerate(traders)] + [(w, Decimal(5000 + i), Decimal(9), 0) for i, w in enumerate(holders)]
    activity = [(w, 40 + i, 0.1, 30) for i, w in enumerate(traders)]
    found = behaviour.wallet_segments(
        spark.createDataFrame(profile, "wallet binary, tokens decimal(38,0), nfts decimal(38,0), transactions bigint"),
        spark.createDataFrame(activity, "wallet binary, counterparties bigint, failed_share double, active_days bigint"),
        k=2,
    )
    segment = {bytes(r["wallet"]): r["segment"] for r in found.collect()}
    assert len({segment[w] for w in traders}) == len({segment[w] for w in holders}) == 1
    assert segment[traders[0]] != segment[holders[0]]


def test_forecast_continues_growth_and_week(spark):
    def expected(day: int) -> float:
        return math.exp(4 + 0.01 * day) * (2.0 if (DAY + dt.timedelta(days=day)).weekday() >= 5 else 1.0)

    daily = [(DAY.date() + dt.timedelta(days=d), round(expected(d))) for d in range(210)]
    found = behaviour.new_wallet_forecast(spark.createDataFrame(daily, "tx_date date, new_wallets bigint")).orderBy("tx_date").collect()
    assert [r[0] for r in found] == [DAY.date() + dt.timedelta(days=210 + i) for i in range(30)]
    assert [r[1] for r in found] == pytest.approx([expected(210 + i) for i in range(30)], rel=0.15)

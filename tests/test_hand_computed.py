"""Jobs on the small hand-made chain (made up for the tests), with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from chainpulse.config import DEFAULT_CONFIG
from chainpulse.plans import reports

from . import golden as G
from .compare import bag, spark_rows


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


JAN, FEB, MAR = (day(f"2024-01-0{d}") for d in (1, 2, 3))

EXPECTED = {
    # A 3-1; B 1 from A, 2 and 5 from the batch; CC gave its only unit back; D from an unknown sender
    "nft_balances": [(G.A, 2), (G.B, 8), (G.D, 1), (G.Z, 4)],
    "nft_holder_leaderboard": [(1, G.B, 8), (2, G.Z, 4), (3, G.A, 2), (4, G.D, 1)],
    # whole tokens per log: A 1000+500, B 1000+501, D under one token; CC and E tie, A leads them by its badges
    "holder_leaderboard_fixed20": [(1, G.Z, 5001, 4), (2, G.B, 1501, 8), (3, G.A, 1500, 2), (4, G.CC, 1500, 0), (4, G.E, 1500, 0), (6, G.D, 0, 1)],
    "holder_overlap": [("both", 3), ("nft_only", 1), ("token_only", 2)],
    "monthly_new_wallets": [(day("2024-01-01"), 2), (day("2024-03-01"), 4)],
    # a fee of 1 gwei x 100,000 gas is 0.0001; the failed transaction counts in the totals
    "daily_transaction_counts": [(JAN, 3, 2), (FEB, 1, 1), (MAR, 3, 2)],
    "daily_fee_average": [(JAN, 0.7), (FEB, 0.2), (MAR, 0.3)],
    "daily_fee_median": [(JAN, 0.4, 0.0002), (FEB, 0.2, 0.0001), (MAR, 0.3, 0.0002)],
    "daily_fee_profile": [(JAN, 0.2, 1.5, 0.0003), (FEB, 0.2, 0.2, 0.0001), (MAR, 0.3, 0.3, 0.0002)],
    "daily_new_wallets": [(JAN, 1, 1), (MAR, 2, 3)],
    # A's transfer to the third exchange came on its second day
    "new_wallets_by_exchange": [(JAN, "okx", 1), (JAN, "bybit", 1), (JAN, "gate", 0), (MAR, "okx", 0), (MAR, "bybit", 0), (MAR, "gate", 1)],
    "wallet_profile": [(G.A, 1500, 2, 4, JAN), (G.B, 1501, 8, 2, MAR), (G.CC, 1500, 0, 1, MAR), (G.D, 0, 1, 0, None), (G.E, 1500, 0, 0, None), (G.Z, 5001, 4, 0, None)],
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return G.write_tables(spark, str(tmp_path_factory.mktemp("chain")))


@pytest.mark.parametrize("job", EXPECTED)
def test_job(spark, chain, job):
    assert bag(spark_rows(getattr(reports, job)(spark, chain))) == bag(EXPECTED[job])


def test_band_excludes_its_bounds_and_keeps_full_ranks(spark, chain):
    cfg = DEFAULT_CONFIG.with_(band=(1000, 1501))
    held = reports.holders_in_band(spark, chain, cfg)
    assert bag(spark_rows(held)) == bag([(3, G.A, 1500, 2), (4, G.CC, 1500, 0), (4, G.E, 1500, 0)])
    assert [tuple(r) for r in reports.band_nft_summary(spark, chain, cfg).collect()] == [(2, 1)]
    assert reports.holders_in_band(spark, chain).count() == 0  # 1500 and 1501 lie outside of 750 to 1500


def test_prices_attach_by_exact_minute(spark, chain):
    prices = [(r["price"], r["tx_fee_usd"]) for r in reports.priced_transactions(spark, chain).orderBy("hash").collect()]
    assert [p for p, _ in prices] == [2000.0, 2000.0, 2500.0, 2000.0, 3000.0, None, None]
    assert [f for _, f in prices if f] == pytest.approx([0.2, 0.4, 1.5, 0.2, 0.3])


def test_rank_lookup_finds_zero_leading_wallets_in_both_modes(spark, chain):
    asked = spark.createDataFrame([(bytearray(G.Z),), (bytearray(G.OTHER),)], "address binary")
    for mode, badges in (("trimmed", 0), ("fixed20", 4)):
        found = reports.wallet_rank_lookup(spark, chain, asked, DEFAULT_CONFIG.with_(address_mode=mode))
        assert bag(spark_rows(found)) == bag([(G.Z, 1, 5001, badges)])


def test_labels_ignore_case_and_white_space(spark, tmp_path):
    names = [(G.OKX, "\u00a0Stra\u00dfe\tOne ", " CEX\n"), (G.OKX, "STRASSE two", "cex"), (G.BYBIT, "Other", "dex"), (G.GATE, "\u039f\u03a3", "Cex")]
    labels = [dict(zip(("address", "name", "category"), row)) for row in names]
    folder = G.write_tables(spark, str(tmp_path), address_labels=labels)
    assert bag(spark_rows(reports.new_wallets_by_label(spark, folder))) == bag([(JAN, "strasse", 1), (MAR, "\u03bf\u03c3", 1)])


def test_calendar_covers_every_month(spark, chain):
    months = [r[0] for r in reports.month_calendar(spark, chain, as_of=G.AS_OF).orderBy("calendar_month").collect()]
    assert months == [day("2023-12-01"), *(day(f"2024-0{m}-01") for m in range(1, 6))]
    assert reports.activity_bounds(spark, chain, as_of=G.AS_OF).first()[0] == day("2023-12-15")


def test_copies_count_once_whatever_the_session_says(spark, tmp_path):
    spark.conf.set("chainpulse.sources.uniqueKeyTables", "logs")
    try:
        folder = G.write_tables(spark, str(tmp_path), logs=G.log_rows() * 2)
        assert reports.token_totals(spark, folder).first()[0] == 11002
    finally:
        spark.conf.unset("chainpulse.sources.uniqueKeyTables")

"""The six reports on the hand-made chain, row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chainpulse.config import DEFAULT_CONFIG
from chainpulse.plans import reports

from . import golden as G


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return G.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_token_totals(spark, tables):
    assert rows(reports.token_totals(spark, tables)) == [(Decimal(11002), 6)]


def test_holder_distribution_puts_zero_in_second_tier(spark, tables):
    assert rows(reports.holder_distribution(spark, tables)) == [
        ("5000+ LXP", 1),
        ("1501 - 2250 LXP", 2),
        ("1 - 1500 LXP", 3),
    ]


def test_monthly_issuance(spark, tables):
    got = rows(reports.monthly_issuance(spark, tables, as_of=G.AS_OF))
    d = dt.date
    assert got == [
        (d(2024, 5, 1), 0, 0, 6, 0, Decimal(0), Decimal(11002)),
        (d(2024, 4, 1), 0, 0, 6, 0, Decimal(0), Decimal(11002)),
        (d(2024, 3, 1), 5, 4, 6, 1, Decimal(8502), Decimal(11002)),
        (d(2024, 2, 1), 0, 0, 2, 0, Decimal(0), Decimal(2500)),
        (d(2024, 1, 1), 2, 2, 2, 0, Decimal(2500), Decimal(2500)),
        (d(2023, 12, 1), 0, 0, 0, 0, Decimal(0), Decimal(0)),
    ]


def test_calendar_gains_a_month_when_start_day_is_early(spark, tmp_path):
    moved = [("2023-12-01",) + G.LOG_ROWS[0][1:]] + G.LOG_ROWS[1:]
    folder = G.write_tables(spark, str(tmp_path), logs=G.log_rows(moved))
    months = [r[0] for r in rows(reports.month_calendar(spark, folder, as_of=G.AS_OF))]
    assert max(months) == dt.date(2024, 6, 1) and min(months) == dt.date(2023, 12, 1)


def test_holder_leaderboard(spark, tables):
    got = sorted(rows(reports.holder_leaderboard(spark, tables)), key=lambda r: (r[0], r[1]))
    assert got == [
        (1, G.Z[1:], Decimal(5001), Decimal(0)),
        (2, G.B, Decimal(1501), Decimal(8)),
        (3, G.A, Decimal(1500), Decimal(2)),
        (4, G.CC, Decimal(1500), Decimal(0)),
        (4, G.E, Decimal(1500), Decimal(0)),
        (6, G.D, Decimal(0), Decimal(1)),
    ]


def test_fixed20_leaderboard_keeps_zero_leading_wallet(spark, tables):
    got = {r[1]: r for r in rows(reports.holder_leaderboard_fixed20(spark, tables))}
    assert got[G.Z] == (1, G.Z, Decimal(5001), Decimal(4))


def test_daily_wallet_growth(spark, tables):
    got = rows(reports.daily_wallet_growth(spark, tables))
    assert [r[:8] for r in got] == [
        (dt.date(2024, 1, 3), 2, 0, 0, 1, 1, 3, 2),
        (dt.date(2024, 1, 1), 1, 1, 1, 0, -1, 1, 2),
    ]
    jan3, jan1 = got
    assert jan3[8:10] == (0.3, 0.3) and jan3[10] == pytest.approx(0.0002)
    assert jan1[8:10] == (0.4, 0.7) and jan1[10] == pytest.approx(0.0002)


def test_total_wallets(spark, tables):
    assert rows(reports.total_wallets(spark, tables)) == [(3,)]


def test_duplicated_price_row_doubles_successes_only(spark, tmp_path):
    prices = G.price_rows() + G.price_rows([("2024-01-01 10:00:00", 2000.0)])
    folder = G.write_tables(spark, str(tmp_path), prices=prices)
    got = {r[0]: r for r in rows(reports.daily_wallet_growth(spark, folder))}
    assert got[dt.date(2024, 1, 1)][7] == 4
    assert got[dt.date(2024, 1, 1)][1:7] == (1, 1, 1, 0, -1, 1)


def test_empty_tables(spark, tmp_path):
    folder = G.write_tables(
        spark, str(tmp_path), logs=[], chain_transactions=[], prices=[], transfer_single=[], transfer_batch=[]
    )
    assert rows(reports.token_totals(spark, folder)) == [(None, 0)]
    assert rows(reports.holder_distribution(spark, folder)) == []
    assert rows(reports.monthly_issuance(spark, folder, as_of=G.AS_OF)) == []
    assert rows(reports.holder_leaderboard(spark, folder)) == []
    assert rows(reports.daily_wallet_growth(spark, folder)) == []
    assert rows(reports.total_wallets(spark, folder)) == []


def test_null_recipient_and_null_data(spark, tmp_path):
    logs = G.log_rows()
    logs[1]["topic2"] = None
    logs[3]["data"] = None
    folder = G.write_tables(spark, str(tmp_path), logs=logs)
    assert rows(reports.token_totals(spark, folder)) == [(Decimal(11002 - 1000), 6)]
    board = {r[1]: r for r in rows(reports.holder_leaderboard(spark, folder))}
    assert board[None][2] == Decimal(1000)
    tiers = dict(rows(reports.holder_distribution(spark, folder)))
    assert sum(tiers.values()) == 6


def test_batch_with_null_ids_still_counts_amounts(spark, tmp_path):
    singles, batches = G.transfer_rows(batch=[(G.NFT, G.ZERO, G.E, None, [4])])
    folder = G.write_tables(spark, str(tmp_path), transfer_single=singles, transfer_batch=batches)
    got = dict(rows(reports.nft_balances(spark, folder)))
    assert got[G.E] == Decimal(4)


def test_config_is_a_parameter(spark, tables):
    other = DEFAULT_CONFIG.with_(tier_bounds=(1000, 2000, 3000, 4000, 6000))
    got = dict(rows(reports.holder_distribution(spark, tables, other)))
    assert got == {"1001 - 2000 LXP": 5, "4001 - 6000 LXP": 1}

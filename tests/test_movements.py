"""Jobs that follow money, badges and wallets through time: against their SQL, and on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chainpulse.operators import badges, trails, usage
from chainpulse.operators.asof import latest_entries
from chainpulse.plans import movements, movements_sql, reports

from . import golden as G
from .compare import assert_same, bag, spark_rows

JOBS = sorted(name.lower() for name in vars(movements_sql) if name.isupper() and name[0] != "_")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(movements, name)(spark, tables), tables, getattr(movements_sql, name.upper()))


def address(n: int) -> bytes:
    return n.to_bytes(20, "big")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payments(spark, rows):
    """Made-up transactions from (time, sender, receiver, value, success, hash)."""
    own = [(at(t), f, to, Decimal(v), ok, h.to_bytes(32, "big")) for t, f, to, v, ok, h in rows]
    return spark.createDataFrame(own, "block_time timestamp, `from` binary, `to` binary, value decimal(38,0), success boolean, hash binary")


def test_long_trail_ends_at_its_source(spark):
    """Address n is paid by n + 1 a minute after that one was paid itself; 50 got its first money later than it paid."""
    rows = [(f"2024-01-01 0{(99 - n) // 60}:{(99 - n) % 60:02}:00", address(n + 1), address(n), 1, True, n) for n in range(1, 50)]
    rows += [("2024-02-01 00:00:00", address(60), address(50), 1, True, 77)]
    found = {bytes(r.wallet): (bytes(r.root), r.hops) for r in trails.funding_trails(trails.first_funding(payments(spark, rows))).collect()}
    assert found == {address(n): (address(50), 50 - n) for n in range(1, 50)} | {address(50): (address(60), 1)}


def test_first_funding_needs_value_success_and_another_sender(spark):
    a, b, c = (address(n) for n in (1, 2, 3))
    rows = [
        ("2024-01-01 00:00:00", a, a, 5, True, 1), ("2024-01-01 00:00:01", b, a, 0, True, 2), ("2024-01-01 00:00:02", b, a, 5, False, 3),
        ("2024-01-01 00:00:03", b, a, 5, True, 200), ("2024-01-01 00:00:03", c, a, 5, True, 9), ("2024-01-01 00:00:03", c, a, 5, True, 9),
        ("2024-01-01 00:00:04", b, None, 5, True, 1),
    ]
    assert [tuple(r) for r in trails.first_funding(payments(spark, rows)).collect()] == [(a, c, at("2024-01-01 00:00:03"))]


def test_latest_entry_is_carried_over_days(spark):
    series = spark.createDataFrame([(at("2024-01-01 10:00"), 1.0), (at("2024-01-01 12:00"), 2.0), (at("2024-01-04 09:00"), None)], "t timestamp, v double")
    asked = ["2024-01-01 09:59", "2024-01-01 10:00", "2024-01-01 11:00", "2024-01-03 00:00", "2024-01-04 08:00", "2024-01-04 09:00", "2024-01-09 00:00", "2024-01-09 00:00"]
    found = latest_entries(spark.createDataFrame([(at(t),) for t in asked], "t timestamp"), series, "t", "v")
    want = {asked[1]: (1.0, "01 10:00"), asked[2]: (1.0, "01 10:00"), asked[3]: (2.0, "01 12:00"), asked[4]: (2.0, "01 12:00"), asked[5]: (None, "04 09:00"), asked[6]: (None, "04 09:00")}
    assert {f"{r.t:%Y-%m-%d %H:%M}": (r.v, f"{r.since:%d %H:%M}") for r in found.collect()} == want


def badge_moves(spark):
    """Wallet 1 holds, sells all in February and buys again in April; 2 holds from February on; 3 buys and sells within a day."""
    zero, rows = address(0), []
    moves = [("2024-01-05", 0, 1, 3), ("2024-02-10", 1, 2, 3), ("2024-02-11", 0, 3, 1), ("2024-02-11", 3, 0, 1), ("2024-04-01", 0, 1, 2)]
    for day, giver, taker, n in moves:
        rows += [(at(day), address(taker), Decimal(n)), (at(day), address(giver), Decimal(-n))]
    assert rows[1][1] == zero
    return spark.createDataFrame(rows, "evt_block_time timestamp, wallet binary, amount decimal(38,0)")


def test_badge_balances_of_a_past_day(spark):
    history = badges.balance_history(badge_moves(spark))

    def on(day):
        return {int.from_bytes(r.wallet, "big"): int(r.nfts) for r in badges.holdings_on(history, day).collect()}

    assert on("2024-01-04") == {}
    assert on("2024-01-05") == on("2024-02-09") == {0: -3, 1: 3}
    assert on("2024-02-10") == on("2024-03-31") == {0: -3, 2: 3}
    assert on("2024-12-31") == {0: -5, 1: 2, 2: 3}


def test_holders_that_return_count_again(spark):
    found = {(r.cohort_month.month, r.month.month): (r.months_since, r.cohort_size, r.holders) for r in badges.holder_retention(badge_moves(spark)).collect()}
    assert found == {(1, 1): (0, 1, 1), (1, 2): (1, 1, 0), (1, 3): (2, 1, 0), (1, 4): (3, 1, 1), (2, 2): (0, 1, 1), (2, 3): (1, 1, 1), (2, 4): (2, 1, 1)}


def test_months_without_activity_lose_all_wallets_once(spark):
    rows = [("2024-01-05", 1), ("2024-01-06", 1), ("2024-01-07", 2), ("2024-02-01", 1), ("2024-05-01", 1), ("2024-05-02", 3)]
    tx = payments(spark, [(t, address(n), None, 0, False, i) for i, (t, n) in enumerate(rows)])
    found = [(r.month.month, *r[1:]) for r in usage.wallet_growth_accounting(tx).orderBy("month").collect()]
    assert found == [(1, 2, 2, 0, 0, 0), (2, 1, 0, 1, 0, 1), (3, 0, 0, 0, 0, 1), (4, 0, 0, 0, 0, 0), (5, 2, 1, 0, 1, 0)]


def test_only_transfers_after_the_first_airdrop_flow_out(spark, tmp_path):
    """A first received on 2024-01-10, E on 2024-03-08."""
    sent = [("2024-01-09", G.A, G.OKX, "5", None), ("2024-02-01", G.A, G.GATE, "2", None), ("2024-02-01", G.A, G.B, "9", None), ("2024-03-09", G.E, G.OKX, "0", None)]
    folder = G.write_tables(spark, str(tmp_path), wallet_token_logs=G.log_rows(sent) * 2)
    found = {r.month.month: tuple(r)[1:] for r in movements.recipient_exchange_outflow(spark, folder).collect()}
    assert found == {1: (2, 1, 2 * 10**18), 3: (4, 1, 0)}


def test_several_names_of_an_address_count_once(spark, tmp_path):
    names = [(G.OKX, "OKX", " CEX"), (G.OKX, "old name", "cex "), (G.OKX, "x", "Wallet"), (G.GATE, "Gate", "cex")]
    folder = G.write_tables(spark, str(tmp_path), address_labels=[dict(zip(("address", "name", "category"), row)) for row in names])
    found = sorted(tuple(r)[1:] for r in movements.category_usage_monthly(spark, folder).collect())
    fee = 10**9 * 100_000
    assert found == [("cex", 3, 2, 2, 4 * fee), ("wallet", 1, 1, 1, fee)]


def test_loading_accounts_for_every_row_and_feeds_the_reports(spark, tmp_path):
    """Made-up faults: a price of 0 twice, a log of another day's date, and copies."""
    logs = G.log_rows()
    wrong = {**logs[0], "block_date": dt.date(2020, 1, 1), "block_number": 5}
    prices = G.price_rows() + G.price_rows()[:1] + G.price_rows([("2024-01-01 10:00:00", 0.0)]) * 2
    raw = G.write_tables(spark, str(tmp_path / "raw"), logs=[*logs, logs[0], logs[0], wrong], prices=prices)
    for _ in range(2):
        found = {(r.table_name, str(r.day)): tuple(r)[2:] for r in movements.load_reconciliation(spark, raw, str(tmp_path / "clean")).collect()}
        assert found["logs", "2023-12-15"] == (4, 1, 2, 1)
        assert found["prices", "2024-01-01"] == (5, 2, 1, 2)
        assert found["transfer_single", "2024-02-01"] == (7, 0, 0, 7)
        assert all(read == rejected + copies + kept for read, rejected, copies, kept in found.values())
    for job in ("holder_leaderboard", "daily_fee_average"):
        assert bag(spark_rows(getattr(reports, job)(spark, str(tmp_path / "clean")))) == bag(spark_rows(getattr(reports, job)(spark, G.write_tables(spark, str(tmp_path / job)))))


def test_tokens_are_worth_the_last_known_price(spark, tmp_path):
    """Tokens came on 2024-01-10, -20, -31 and in March; the market is silent in between, and one quote failed."""
    quotes = [("2024-01-20 12:00", 2.0), ("2024-01-20 12:00", 4.0), ("2024-01-20 12:00", 4.0), ("2024-01-25 00:00", 0.0), ("2024-06-01 00:00", 10.0)]
    prices = [{"minute": at(t), "contract_address": G.TOKEN, "market": None, "price": p} for t, p in quotes]
    folder = G.write_tables(spark, str(tmp_path), token_prices=prices)
    found = {r.month.month: tuple(r)[1:] for r in movements.airdrop_value_usd(spark, folder).collect()}
    assert found == {1: (2500, 1500, 4500.0, 25_000.0), 3: (8502, 8502, 25_506.0, 85_020.0)}


def test_recipients_with_the_same_habits_are_found_whatever_else_they_share(spark, tmp_path):
    """A and B do the same; CC shares three of six steps with them, D one, and E has too few."""
    habits = {G.A: [1, 2, 3, 4], G.B: [4, 3, 2, 1, 1], G.CC: [1, 2, 3, 7, 8], G.D: [1, 11, 12], G.E: [1, 2]}
    sent = [("2024-01-01 00:00:00", wallet, address(n), True, 1) for wallet, steps in habits.items() for n in steps]
    folder = G.write_tables(spark, str(tmp_path), chain_transactions=G.tx_rows(sent))
    found = sorted((bytes(r.wallet_a), bytes(r.wallet_b), r.shared_steps, r.similarity) for r in movements.lookalike_recipients(spark, folder).collect())
    assert found == [(G.A, G.B, 4, 1.0), (G.A, G.CC, 3, 0.5), (G.B, G.CC, 3, 0.5)]


def rows_moved(df) -> int:
    """Rows that went through a shuffle when ``df`` was computed."""

    def count(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return count(plan.executedPlan())
        if name.endswith("QueryStage"):
            return count(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
        return own + sum(count(plan.children().apply(i)) for i in range(plan.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_recipients_that_share_one_step_alone_are_not_carried_along(spark, tmp_path):
    """Any two of 400 recipients share one of their three steps at most; one more does the same as the first."""
    habits = [(i % 20, 20 + i // 20, 40 + (i + i // 20) % 20) for i in [*range(400), 0]]
    wallets = [address(1000 + i) for i in range(len(habits))]
    sent = [("2024-01-01 00:00:00", wallet, address(step), True, 1) for wallet, steps in zip(wallets, habits) for step in steps]
    drops = G.log_rows([("2024-01-10", G.ZERO, wallet, "1", None) for wallet in wallets])
    found = movements.lookalike_recipients(spark, G.write_tables(spark, str(tmp_path), chain_transactions=G.tx_rows(sent), logs=drops))
    assert [(bytes(r.wallet_a), bytes(r.wallet_b), r.shared_steps, r.similarity) for r in found.collect()] == [(wallets[0], wallets[-1], 3, 1.0)]
    assert rows_moved(found) < 4 * len(wallets)


def test_effect_compares_with_wallets_that_got_nothing(spark, tmp_path):
    """A gets its first tokens in January 2024 and is active before and after; OTHER and BYBIT never get any, and BYBIT stops."""
    active = [(G.A, "2023-12"), (G.A, "2024-01"), (G.OTHER, "2023-12"), (G.OTHER, "2024-01"), (G.BYBIT, "2023-12"), (G.E, "2024-01")]
    folder = G.write_tables(spark, str(tmp_path), chain_transactions=G.tx_rows([(f"{month}-05 00:00:00", wallet, None, True, 1) for wallet, month in active]))
    found = {(r.airdrop_month.month, r.month.month): tuple(r)[2:] for r in movements.airdrop_activity_effect(spark, folder).collect()}
    assert found[1, 12] == (1, 1, 2, 2, 0.0) and found[1, 1] == (1, 1, 2, 1, 0.5)
    assert found[3, 1] == (1, 1, 2, 1, 0.5)

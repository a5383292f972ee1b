"""Ledgers and rank history: hand-made transfers (made up for the tests) against brute force and hand sums."""

from __future__ import annotations

from collections import defaultdict

from chainpulse.plans import reports

from . import golden as G


def _ledger_rows():
    rows = G.log_rows(
        [
            ("2024-01-10", G.ZERO, G.A, "1000.5", None),
            ("2024-01-11", G.A, G.B, "400.25", "tx_from"),
            ("2024-01-12", G.B, G.Z, "0.000000000000000001", "tx_to"),
            ("2024-01-13", G.Z, G.A, "0", None),
            ("2024-01-14", G.A, G.ZERO, "100", None),
            ("2024-01-15", G.ZERO, G.CC, "9", "contract_address"),
            ("2024-01-16", G.B, G.CC, "3", None),
            ("2024-01-17", G.CC, G.D, "1", None),
            ("2024-01-18", G.D, G.E, "5", None),
        ]
    )
    rows.append(dict(rows[1]))  # an exact copy of a log counts once
    rows[6]["topic2"] = None  # recipient unknown: the credit lands on the NULL wallet
    rows[7]["data"] = None  # amount unknown: nothing moves
    rows[8]["data"] = b""  # empty payload: an amount of zero
    return rows


def _brute_force(rows, token):
    seen, received, sent = set(), defaultdict(int), defaultdict(int)
    for r in rows:
        key = (r["block_number"], r["index"])
        if r["contract_address"] != token or key in seen:
            continue
        seen.add(key)
        amount = None if r["data"] is None else int.from_bytes(r["data"] or b"\x00", "big")
        to = None if r["topic2"] is None else r["topic2"][-20:]
        frm = None if r["topic1"] is None else r["topic1"][-20:]
        received[to] += amount or 0
        sent[frm] += amount or 0
    wallets = set(received) | set(sent)
    return {w: (received[w], sent[w], received[w] - sent[w]) for w in wallets}


def test_net_balances_match_brute_force(spark, tmp_path):
    rows = _ledger_rows()
    folder = G.write_tables(spark, str(tmp_path), logs=rows)
    got = {
        (None if r.wallet is None else bytes(r.wallet)): (int(r.received_units), int(r.sent_units), int(r.balance_units))
        for r in reports.net_token_balances(spark, folder).collect()
    }
    assert got == _brute_force(rows, G.TOKEN)
    assert got[G.Z][2] == 1  # a zero-leading wallet keeps its full address
    assert got[None] == (G.raw_amount("3"), 0, G.raw_amount("3"))


def test_net_balances_add_up_to_zero(spark, sf001):
    df = reports.net_token_balances(spark, sf001)
    total = df.agg({"balance_units": "sum"}).collect()[0][0]
    assert total == 0
    assert df.count() == df.select("wallet").distinct().count()


def test_nft_id_holders_on_hand_made_transfers(spark, tmp_path):
    # id 1: A 3-1, B 1+2, Z 4, D 1 (from a NULL sender), CC 1-1, the zero address negative.
    # id 2: B 5 from the batch. id 3: its padded value is NULL, so nobody holds it.
    folder = G.write_tables(spark, str(tmp_path))
    got = {int(r.id): (r.holders, int(r.units_held)) for r in reports.nft_id_holders(spark, folder).collect()}
    assert got == {1: (4, 10), 2: (1, 5), 3: (0, 0)}


def test_holder_rank_history_on_golden_logs(spark, tmp_path):
    # Distribution logs of the golden chain: A 1000 + 500 and B 1000 in January, nothing
    # in February (A and B carry over), then B +501, Z 5001, D 0, CC 1500, E 1500 in March.
    folder = G.write_tables(spark, str(tmp_path))
    got = {
        (r.calendar_month.isoformat(), bytes(r.wallet)): (int(r.LXP), r.rank)
        for r in reports.holder_rank_history(spark, folder).collect()
    }
    z = G.Z[1:]  # the trimmed form of the zero-leading wallet
    assert got == {
        ("2024-01-01", G.A): (1500, 1),
        ("2024-01-01", G.B): (1000, 2),
        ("2024-02-01", G.A): (1500, 1),
        ("2024-02-01", G.B): (1000, 2),
        ("2024-03-01", z): (5001, 1),
        ("2024-03-01", G.B): (1501, 2),
        ("2024-03-01", G.A): (1500, 3),
        ("2024-03-01", G.CC): (1500, 3),
        ("2024-03-01", G.E): (1500, 3),
        ("2024-03-01", G.D): (0, 6),
    }

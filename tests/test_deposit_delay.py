"""Daily first-deposit delays: exact lower median from per-delay counts, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from chainpulse.operators.wallets import exchange_first_deposit_delay_daily


def test_lower_median_mean_and_max(spark):
    t1 = dt.datetime(2024, 3, 1, 10, 0)
    t2 = dt.datetime(2024, 3, 2, 23, 59)
    # Made-up deposits: four okx wallets on 1 March, two okx and one gate on 2 March.
    rows = [
        (b"\x01" * 20, t1, "okx", 0),
        (b"\x02" * 20, t1, "okx", 2),
        (b"\x03" * 20, t1, "okx", 2),
        (b"\x04" * 20, t1, "okx", 9),
        (b"\x05" * 20, t2, "okx", 5),
        (b"\x06" * 20, t2, "okx", 1),
        (b"\x07" * 20, t2, "gate", 0),
    ]
    deposits = spark.createDataFrame(
        rows, "wallet binary, deposit_time timestamp, exchange string, days_after_first_tx int"
    )
    got = {
        (r.deposit_date.isoformat(), r.exchange): (r.wallets, r.median_days, r.mean_days, r.max_days)
        for r in exchange_first_deposit_delay_daily(deposits).collect()
    }
    assert got == {
        ("2024-03-01", "okx"): (4, 2, 3.25, 9),
        ("2024-03-02", "okx"): (2, 1, 3.0, 5),
        ("2024-03-02", "gate"): (1, 0, 0.0, 0),
    }

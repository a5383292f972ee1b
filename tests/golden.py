"""A tiny hand-made chain (made up for the tests) with known report results.

Wallets A to E are the bytes aa..ee repeated 20 times; Z is 00 followed by
nineteen 11 bytes, a wallet whose trimmed form loses its leading zero byte.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from chainpulse.config import DEFAULT_CONFIG as C
from chainpulse.sources.schemas import SCHEMAS

A, B, CC, D, E = (bytes([b]) * 20 for b in (0xAA, 0xBB, 0xCC, 0xDD, 0xEE))
Z = b"\x00" + b"\x11" * 19
ZERO = b"\x00" * 20
OTHER = b"\xff" * 20
TOKEN, DEPLOYER, EXECUTOR, NFT = (bytes.fromhex(x) for x in (C.token, C.deployer, C.executor, C.nft))
OKX, BYBIT, GATE = (bytes.fromhex(a) for _, a in C.exchanges)
AS_OF = "2024-05-20"


def word(value) -> bytes:
    if isinstance(value, int):
        return value.to_bytes(32, "big")
    return b"\x00" * (32 - len(value)) + value


def raw_amount(tokens: str) -> int:
    return int(Decimal(tokens) * 10**18)


# (block_date, sender, recipient, tokens, column set to OTHER)
LOG_ROWS = [
    ("2023-12-15", ZERO, A, "999", "tx_from"),
    ("2024-01-10", ZERO, A, "1000.9", None),
    ("2024-01-20", ZERO, A, "500.9", None),
    ("2024-01-31", ZERO, B, "1000", None),
    ("2024-02-02", ZERO, B, "7", "tx_to"),
    ("2024-03-01", ZERO, B, "501", None),
    ("2024-03-05", ZERO, Z, "5001", None),
    ("2024-03-06", ZERO, D, "0.999999999999999999", None),
    ("2024-03-07", A, CC, "1500", None),
    ("2024-03-08", ZERO, E, "1500", None),
    ("2024-04-01", ZERO, A, "7", "contract_address"),
]


def log_rows(rows=LOG_ROWS):
    out = []
    for i, (day, sender, to, tokens, other) in enumerate(rows):
        d = dt.date.fromisoformat(day)
        row = {
            "block_date": d,
            "block_time": dt.datetime(d.year, d.month, d.day, 12, 0, 0),
            "block_number": 1000 + i,
            "block_hash": word(1000 + i),
            "contract_address": TOKEN,
            "topic0": word(b"\x01"),
            "topic1": word(sender),
            "topic2": word(to),
            "topic3": None,
            "data": word(raw_amount(tokens)),
            "index": 0,
            "tx_hash": word(5000 + i),
            "tx_index": 0,
            "tx_from": DEPLOYER,
            "tx_to": EXECUTOR,
        }
        if other:
            row[other] = OTHER
        out.append(row)
    return out


def _dec(x):
    return None if x is None else Decimal(x)


SINGLE_ROWS = [
    (NFT, ZERO, A, 1, 3),
    (NFT, A, B, 1, 1),
    (NFT, ZERO, Z, 1, 4),
    (NFT, None, D, 1, 1),
    (NFT, ZERO, CC, 1, 1),
    (NFT, CC, ZERO, 1, 1),
    (OTHER, ZERO, E, 1, 9),
]

BATCH_ROWS = [
    (NFT, ZERO, B, [1, 2, 3], [2, 5]),
    (NFT, ZERO, E, [], []),
]


def transfer_rows(single=SINGLE_ROWS, batch=BATCH_ROWS):
    t = dt.datetime(2024, 2, 1, 0, 0, 0)
    singles = [
        {
            "contract_address": c, "evt_tx_hash": word(7000 + i), "evt_index": 0, "evt_block_time": t,
            "evt_block_number": 1, "operator": A, "from": f, "to": to, "id": _dec(i_), "value": _dec(v),
        }
        for i, (c, f, to, i_, v) in enumerate(single)
    ]
    batches = [
        {
            "contract_address": c, "evt_tx_hash": word(8000 + i), "evt_index": 0, "evt_block_time": t,
            "evt_block_number": 1, "operator": A, "from": f, "to": to,
            "ids": None if ids is None else [_dec(x) for x in ids],
            "values": None if vals is None else [_dec(x) for x in vals],
        }
        for i, (c, f, to, ids, vals) in enumerate(batch)
    ]
    return singles, batches


# (block_time, from, to, success, gwei)
TX_ROWS = [
    ("2024-01-01 10:00:05", A, OKX, True, 1),
    ("2024-01-01 10:00:40", A, BYBIT, True, 2),
    ("2024-01-01 10:01:00", A, None, False, 6),
    ("2024-01-02 09:00:00", A, GATE, True, 1),
    ("2024-01-03 08:00:00", B, CC, True, 1),
    ("2024-01-03 09:00:00", B, GATE, True, 2),
    ("2024-01-03 23:59:59", CC, A, False, 3),
]

PRICE_ROWS = [
    ("2024-01-01 10:00:00", 2000.0),
    ("2024-01-01 10:01:00", 2500.0),
    ("2024-01-02 09:00:00", 2000.0),
    ("2024-01-03 08:00:00", 3000.0),
]


def tx_rows(rows=TX_ROWS):
    out = []
    for i, (ts, f, to, ok, gwei) in enumerate(rows):
        t = dt.datetime.fromisoformat(ts)
        out.append(
            {
                "block_time": t, "block_date": t.date(), "block_number": 100 + i, "hash": word(9000 + i),
                "index": 0, "from": f, "to": to, "nonce": i, "value": Decimal(0), "success": ok,
                "gas_price": Decimal(gwei * 10**9), "gas_used": 100_000,
            }
        )
    return out


def price_rows(rows=PRICE_ROWS, chain="ethereum", symbol="WETH"):
    return [
        {
            "minute": dt.datetime.fromisoformat(ts), "blockchain": chain, "contract_address": OTHER,
            "symbol": symbol, "decimals": 18, "price": p,
        }
        for ts, p in rows
    ]


def write_tables(spark, folder: str, **tables) -> str:
    """Write the given rows (dicts) as ``<folder>/<name>.parquet`` with the declared schemas."""
    defaults = {
        "logs": log_rows(),
        "wallet_token_logs": [],
        "token_prices": [],
        "chain_transactions": tx_rows(),
        "prices": price_rows() + price_rows([("2024-01-01 10:00:00", 1.0)], "ethereum", "USDC"),
        "transfer_single": transfer_rows()[0],
        "transfer_batch": transfer_rows()[1],
        "address_labels": [{"address": OKX, "name": "OKX", "category": "cex"}],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        schema = SCHEMAS[name]
        ordered = [tuple(r[f.name] for f in schema) for r in rows]
        spark.createDataFrame(ordered, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

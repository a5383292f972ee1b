"""Compare a Spark result with DuckDB reference SQL as bags of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ("logs", "wallet_token_logs", "token_prices", "chain_transactions", "prices", "transfer_single", "transfer_batch", "address_labels")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return "0x" + bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(f"{float(value):.10g}")
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = bag(spark_rows(df))
    want = bag(expected)
    missing = sorted((want - got).elements(), key=_exact_first)
    extra = sorted((got - want).elements(), key=_exact_first)
    # Sums of doubles depend on their order, and may end on either side of a rounding step.
    apart = len(missing) != len(extra) or [pair for pair in zip(missing, extra) if not _close(*pair)]
    assert not apart, f"missing {missing[:5]} extra {extra[:5]}"


def _exact_first(row) -> str:
    return repr(([v for v in row if not isinstance(v, float)], [v for v in row if isinstance(v, float)]))


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))

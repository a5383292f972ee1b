"""Column expressions over raw EVM bytes.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen next to the scan; no row ever visits a Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_64 = Decimal(2**64)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def address_literal(hex_address: str) -> Column:
    """A binary literal from hex text, with or without 0x (folds to a constant)."""
    text = hex_address.lower()
    return F.lit(bytes.fromhex(text[2:] if text.startswith("0x") else text))


def ltrim_zero_bytes(col) -> Column:
    """Drop every leading zero byte; all-zero input gives empty bytes, NULL stays NULL."""
    return F.unhex(F.regexp_replace(F.hex(_c(col)), r"^(00)+", ""))


def last_bytes(col, n: int = 20) -> Column:
    """The last ``n`` bytes, e.g. the address inside a left-padded 32-byte topic."""
    return F.substring(_c(col), -n, n)


def recipient(col, mode: str = "trimmed") -> Column:
    """Wallet encoded in a 32-byte topic, in the chosen address mode."""
    if mode == "trimmed":
        return ltrim_zero_bytes(col)
    if mode == "fixed20":
        return last_bytes(col, 20)
    raise ValueError(f"unknown address mode {mode!r}")


def is_zero_address(col) -> Column:
    """True for a non-empty value made only of zero bytes."""
    c = _c(col)
    return (F.octet_length(c) > 0) & F.hex(c).rlike("^(00)+$")


def hex_text(col) -> Column:
    """``0x`` plus lowercase hex digits, the usual text form of an address."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_c(col))))


def uint256_to_decimal(col, what: str = "amount") -> Column:
    """Big-endian unsigned integer of up to 32 bytes as ``decimal(38,0)``.

    Empty bytes decode to 0 and NULL stays NULL. A payload longer than 32 bytes,
    or a value of 10^38 or more, fails the job instead of silently turning into
    NULL: a dropped amount would shrink every sum built on it.

    The 64 hex digits are split into limbs; the top 128 bits must be zero and the
    low two 64-bit limbs are combined exactly as ``hi * 2^64 + lo``.
    """
    c = _c(col)
    digits = F.lpad(F.hex(c), 64, "0")
    high_zero = F.substring(digits, 1, 32) == F.lit("0" * 32)
    hi = F.conv(F.substring(digits, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(digits, 49, 16), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(_TWO_POW_64).cast("decimal(20,0)")), lo).cast("decimal(38,0)")
    bad = (F.octet_length(c) > 32) | ~high_zero | value.isNull()
    return (
        F.when(c.isNull(), F.lit(None).cast("decimal(38,0)"))
        .when(
            bad,
            F.raise_error(
                F.concat(F.lit(f"{what} does not fit decimal(38,0): 0x"), F.lower(F.hex(c)))
            ).cast("decimal(38,0)"),
        )
        .otherwise(value)
    )


def whole_units(amount, decimals: int) -> Column:
    """floor(amount / 10^decimals) for a non-negative ``decimal(38,0)``, exactly.

    The remainder is removed before dividing, because decimal division rounds its
    quotient to a fixed scale and would turn 1.999... into 2.
    """
    a = _c(amount)
    unit = F.lit(Decimal(10**decimals)).cast(f"decimal({decimals + 1},0)")
    return ((a - (a % unit)) / unit).cast("decimal(38,0)")


def trimmed_sql(col: str) -> str:
    """SQL text of ``ltrim_zero_bytes``."""
    return f"unhex(regexp_replace(hex(`{col}`), '^(00)+', ''))"


def recipient_sql(col: str, mode: str = "trimmed") -> str:
    """SQL text of ``recipient``."""
    if mode == "trimmed":
        return trimmed_sql(col)
    if mode == "fixed20":
        return f"substring(`{col}`, -20, 20)"
    raise ValueError(f"unknown address mode {mode!r}")


def with_whole_units(df, data: str, decimals: int, out: str, what: str = "amount"):
    """Add ``out`` = floor(uint256(data) / 10^decimals) as ``decimal(38,0)``, exactly.

    Same result and failure rules as ``whole_units(uint256_to_decimal(data))``,
    computed in small stages so that no intermediate value is evaluated twice,
    and written as SQL text so that building the plan costs a few calls instead
    of one per expression node. Amounts below 2^80 (with a unit of 10^17 to 10^40)
    take an integer-only path: 10^d = 2^d * 5^d, so floor(V / 10^d) equals
    floor((V >> d) / 5^d), and V >> d fits a signed 64-bit integer. Larger
    amounts use exact decimal arithmetic.
    """
    fast = 17 <= decimals <= 40
    d = f"`{data}`"
    limbs = [
        f"substring(_hex, 1, 32) = '{'0' * 32}' AS _hz",
        "CAST(conv(substring(_hex, 33, 16), 16, 10) AS DECIMAL(20,0)) AS _hi",
        "CAST(conv(substring(_hex, 49, 16), 16, 10) AS DECIMAL(20,0)) AS _lo",
    ]
    if fast:
        limbs += [
            f"substring(_hex, 1, 44) = '{'0' * 44}' AS _small",
            "CAST(conv(substring(_hex, 45, 10), 16, 10) AS BIGINT) AS _a",
            "CAST(conv(substring(_hex, 55, 10), 16, 10) AS BIGINT) AS _b",
        ]
    unit = f"{10**decimals}BD"
    branches = [f"WHEN {d} IS NULL THEN NULL"]
    if fast:
        branches.append(
            f"WHEN octet_length({d}) <= 32 AND _small THEN "
            f"CAST((_a * {2 ** (40 - decimals)} + shiftright(_b, {decimals})) div {5 ** decimals} AS DECIMAL(38,0))"
        )
    branches.append(
        f"WHEN octet_length({d}) > 32 OR NOT _hz OR _v IS NULL THEN "
        f"CAST(raise_error(concat('{what} does not fit decimal(38,0): 0x', lower(hex({d})))) AS DECIMAL(38,0))"
    )
    value = f"CASE {' '.join(branches)} ELSE CAST((_v - _v % {unit}) / {unit} AS DECIMAL(38,0)) END"
    cols = [f"`{c}`" for c in df.columns]
    staged = df.selectExpr(*cols, f"lpad(hex({d}), 64, '0') AS _hex")
    staged = staged.selectExpr(*cols, "_hex", *limbs)
    staged = staged.selectExpr(
        "*", f"CAST(try_add(try_multiply(_hi, {2**64}BD), _lo) AS DECIMAL(38,0)) AS _v"
    )
    return staged.selectExpr(*cols, f"{value} AS `{out}`")

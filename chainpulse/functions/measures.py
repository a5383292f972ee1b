"""Column expressions for fees, calendar keys and holding tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fee_wei(gas_price="gas_price", gas_used="gas_used") -> Column:
    """gas_price * gas_used, exact in ``decimal(38,0)`` (it can exceed 2^63 wei)."""
    return (_c(gas_price) * _c(gas_used).cast("decimal(20,0)")).cast("decimal(38,0)")


def fee_in_currency(wei: Column, decimals: int = 18) -> Column:
    """A wei amount in whole fee-currency units, as a double."""
    return wei.cast("double") / F.lit(float(10**decimals))


def fee_in_usd(price: Column, wei: Column, decimals: int = 18) -> Column:
    """price * wei / 10^decimals, in that order, as a double; NULL without a price."""
    return price * wei.cast("double") / F.lit(float(10**decimals))


def utc_day(ts="block_time") -> Column:
    """Calendar day of a timestamp; the session time zone is pinned to UTC."""
    return F.to_date(_c(ts))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def tier_labels(bounds: tuple[int, ...], unit: str) -> list[str]:
    """Labels of the holding tiers: '1 - b0 U', 'b0+1 - b1 U', ..., 'bN+ U'."""
    labels = [f"1 - {bounds[0]} {unit}"]
    labels += [f"{lo + 1} - {hi} {unit}" for lo, hi in zip(bounds, bounds[1:])]
    labels.append(f"{bounds[-1]}+ {unit}")
    return labels


def holding_tier(holding, bounds: tuple[int, ...], unit: str) -> Column:
    """First matching tier with inclusive upper bounds.

    Only the first tier tests for a positive holding, so a holding of 0 falls into
    the second tier; a bound belongs to the lower tier; NULL gives NULL.
    """
    h = _c(holding)
    labels = tier_labels(bounds, unit)
    expr = F.when((h > 0) & (h <= bounds[0]), labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(h <= bound, label)
    return expr.when(h > bounds[-1], labels[-1])

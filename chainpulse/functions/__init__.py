"""Reusable column expressions (bytes, amounts, fees, calendar, tiers)."""

from .binary import (
    address_literal,
    hex_text,
    is_zero_address,
    last_bytes,
    ltrim_zero_bytes,
    recipient,
    recipient_sql,
    trimmed_sql,
    uint256_to_decimal,
    whole_units,
    with_whole_units,
)
from .measures import (
    fee_in_currency,
    fee_in_usd,
    fee_wei,
    holding_tier,
    month_start,
    tier_labels,
    utc_day,
)

__all__ = [
    "address_literal",
    "fee_in_currency",
    "fee_in_usd",
    "fee_wei",
    "hex_text",
    "holding_tier",
    "is_zero_address",
    "last_bytes",
    "ltrim_zero_bytes",
    "month_start",
    "recipient",
    "recipient_sql",
    "trimmed_sql",
    "tier_labels",
    "uint256_to_decimal",
    "utc_day",
    "whole_units",
    "with_whole_units",
]

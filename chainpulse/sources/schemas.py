"""Declared schemas of the raw chain tables.

Addresses are 20-byte binaries, hashes and topics 32-byte binaries, amounts in the
smallest unit ``decimal(38,0)`` and times UTC timestamps.
"""

from pyspark.sql import types as T

_B = T.BinaryType()
_D = T.DecimalType(38, 0)


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LOGS = _struct(
    ("block_date", T.DateType()),
    ("block_time", T.TimestampType()),
    ("block_number", T.LongType()),
    ("block_hash", _B),
    ("contract_address", _B),
    ("topic0", _B),
    ("topic1", _B),
    ("topic2", _B),
    ("topic3", _B),
    ("data", _B),
    ("index", T.LongType()),
    ("tx_hash", _B),
    ("tx_index", T.LongType()),
    ("tx_from", _B),
    ("tx_to", _B),
)

CHAIN_TRANSACTIONS = _struct(
    ("block_time", T.TimestampType()),
    ("block_date", T.DateType()),
    ("block_number", T.LongType()),
    ("hash", _B),
    ("index", T.LongType()),
    ("from", _B),
    ("to", _B),
    ("nonce", T.LongType()),
    ("value", _D),
    ("success", T.BooleanType()),
    ("gas_price", _D),
    ("gas_used", T.LongType()),
)

PRICES = _struct(
    ("minute", T.TimestampType()),
    ("blockchain", T.StringType()),
    ("contract_address", _B),
    ("symbol", T.StringType()),
    ("decimals", T.IntegerType()),
    ("price", T.DoubleType()),
)

_TRANSFER_HEAD = (
    ("contract_address", _B),
    ("evt_tx_hash", _B),
    ("evt_index", T.LongType()),
    ("evt_block_time", T.TimestampType()),
    ("evt_block_number", T.LongType()),
    ("operator", _B),
    ("from", _B),
    ("to", _B),
)

TRANSFER_SINGLE = _struct(*_TRANSFER_HEAD, ("id", _D), ("value", _D))

TRANSFER_BATCH = _struct(
    *_TRANSFER_HEAD, ("ids", T.ArrayType(_D)), ("values", T.ArrayType(_D))
)

TOKEN_PRICES = _struct(("minute", T.TimestampType()), ("contract_address", _B), ("market", T.StringType()), ("price", T.DoubleType()))

ADDRESS_LABELS = _struct(("address", _B), ("name", T.StringType()), ("category", T.StringType()))

SCHEMAS = {
    "logs": LOGS,
    "wallet_token_logs": LOGS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "prices": PRICES,
    "transfer_single": TRANSFER_SINGLE,
    "transfer_batch": TRANSFER_BATCH,
    "address_labels": ADDRESS_LABELS,
    "token_prices": TOKEN_PRICES,
}

# Columns that identify a row; rows equal on them are copies of one record.
KEYS = {
    "logs": ("block_number", "index"),
    "wallet_token_logs": ("block_number", "index"),
    "chain_transactions": ("hash",),
    "prices": ("minute", "blockchain", "symbol"),
    "transfer_single": ("evt_tx_hash", "evt_index"),
    "transfer_batch": ("evt_tx_hash", "evt_index"),
}

"""Table schemas, readers and loaders of raw chain data."""

from .schemas import KEYS, SCHEMAS
from .tables import (
    distinct_records,
    read_table,
    scan_address_labels,
    scan_logs,
    scan_prices,
    scan_token_prices,
    scan_transactions,
    scan_transfer_batch,
    scan_transfer_single,
    scan_wallet_token_logs,
    table_path,
)

__all__ = [
    "KEYS",
    "SCHEMAS",
    "distinct_records",
    "read_table",
    "scan_address_labels",
    "scan_logs",
    "scan_prices",
    "scan_token_prices",
    "scan_transactions",
    "scan_transfer_batch",
    "scan_transfer_single",
    "scan_wallet_token_logs",
    "table_path",
]

"""Token distribution logs and their decoding into transfers.

A distribution log is a log of the token contract emitted in a transaction sent by
the deployer to the drop executor. The three binary equalities reach the Parquet
scan as pushed filters; copies of a log collapse on (block_number, index) right
after the filter, so decoding never sees another contract's payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ChainConfig
from ..functions import (
    address_literal,
    hex_text,
    recipient_sql,
    with_whole_units,
)
from ..sources import distinct_records


def distribution_logs(logs: DataFrame, cfg: ChainConfig, *columns: str) -> DataFrame:
    """Logs of the token emitted in deployer-to-executor transactions, one per (block_number, index).

    With ``columns`` named, only these and the key are kept, and copies go by a hash aggregate.
    """
    kept = logs.where(
        (F.col("contract_address") == address_literal(cfg.token))
        & (F.col("tx_from") == address_literal(cfg.deployer))
        & (F.col("tx_to") == address_literal(cfg.executor))
    )
    return distinct_records(kept, "logs", *columns)


def decode_transfers(dist_logs: DataFrame, cfg: ChainConfig, address_mode: str | None = None) -> DataFrame:
    """Turn distribution logs into transfers with sender, recipient, tokens and airdrop marker."""
    mode = address_mode or cfg.address_mode
    base = dist_logs.selectExpr(
        "block_date",
        "block_time",
        "block_number",
        "`index`",
        "tx_hash",
        f"{contract_name_sql(cfg)} AS contract_name",
        f"{recipient_sql('topic1', mode)} AS from_wallet",
        f"{recipient_sql('topic2', mode)} AS to_user_wallet",
        "data",
        "CASE WHEN regexp_replace(hex(topic1), '^(00)+', '') = '' THEN 'Airdrop' END AS event_name",
    )
    decoded = with_whole_units(base, "data", cfg.token_decimals, "lxp_quantity", "token amount")
    return decoded.drop("data").select(
        "block_date",
        "block_time",
        "block_number",
        "index",
        "tx_hash",
        "contract_name",
        "from_wallet",
        "to_user_wallet",
        "lxp_quantity",
        "event_name",
    )


def received_tokens(logs: DataFrame, cfg: ChainConfig, address_mode: str | None = None, *also: str) -> DataFrame:
    """Recipient and whole tokens of every distribution log, with the log columns named in ``also``.

    This is what sums over transfers need. With so few columns, copies go by a hash aggregate
    and no record is sorted.
    """
    own = distribution_logs(logs, cfg, *also, "topic2", "data")
    rows = own.selectExpr(*also, f"{recipient_sql('topic2', address_mode or cfg.address_mode)} AS to_user_wallet", "data")
    return with_whole_units(rows, "data", cfg.token_decimals, "lxp_quantity", "token amount").drop("data")


def contract_name_sql(cfg: ChainConfig, col: str = "contract_address") -> str:
    """SQL text of ``contract_name``."""
    return (
        f"CASE WHEN `{col}` = X'{cfg.token}' THEN '{cfg.token_label}' "
        f"ELSE concat('0x', lower(hex(`{col}`))) END"
    )


def token_transfers(logs: DataFrame, cfg: ChainConfig, address_mode: str | None = None) -> DataFrame:
    """Decoded distribution transfers, one row per distinct distribution log."""
    return decode_transfers(distribution_logs(logs, cfg), cfg, address_mode)


def contract_name(cfg: ChainConfig, col: str = "contract_address"):
    """The token label for the token contract, else the address as 0x text."""
    return F.when(F.col(col) == address_literal(cfg.token), F.lit(cfg.token_label)).otherwise(
        hex_text(col)
    )


def label_contracts(logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """Display name and number of distinct logs of every contract that emitted logs."""
    per_contract = distinct_records(logs, "logs", "contract_address")
    return (
        per_contract.groupBy("contract_address")
        .agg(F.count(F.lit(1)).alias("logs"))
        .select("contract_address", contract_name(cfg).alias("contract_name"), "logs")
    )


def token_log_paths(logs: DataFrame, cfg: ChainConfig) -> DataFrame:
    """The token contract's logs per (tx_from, tx_to), flagging the pair the reports count."""
    token_logs = distinct_records(
        logs.where(F.col("contract_address") == address_literal(cfg.token)),
        "logs",
        "block_date",
        "tx_from",
        "tx_to",
    )
    return (
        token_logs.groupBy("tx_from", "tx_to")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.min("block_date").alias("first_date"),
            F.max("block_date").alias("last_date"),
        )
        .withColumn(
            "counted",
            F.coalesce(
                (F.col("tx_from") == address_literal(cfg.deployer))
                & (F.col("tx_to") == address_literal(cfg.executor)),
                F.lit(False),
            ),
        )
    )

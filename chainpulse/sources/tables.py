"""Readers of the raw chain tables.

Each table is read with its declared schema (no inference), so a file whose
columns drift fails at the scan instead of producing wrong numbers. A table is
either ``<folder>/<name>.parquet`` (a file or a folder of parts) or a catalog table.
Filters and projections applied by the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import KEYS, SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``source`` (or the catalog when ``source`` is a database)."""
    schema = SCHEMAS[name]
    if source.startswith("catalog:"):
        df = spark.table(f"{source[len('catalog:'):]}.{name}")
        return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    # A column that names the folders of a partitioned table is read last; the declared order holds.
    return spark.read.schema(schema).parquet(table_path(source, name)).select(*[f"`{f.name}`" for f in schema])


def scan_logs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "logs")


def scan_wallet_token_logs(spark: SparkSession, source: str) -> DataFrame:
    """Logs of token transfers that wallets started themselves; none of them is in ``logs``."""
    return read_table(spark, source, "wallet_token_logs")


def scan_transactions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "chain_transactions")


def scan_prices(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "prices")


def scan_token_prices(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "token_prices")


def scan_transfer_single(spark: SparkSession, source: str, contract: bytes | None = None) -> DataFrame:
    df = read_table(spark, source, "transfer_single")
    return df if contract is None else df.where(F.col("contract_address") == F.lit(contract))


def scan_transfer_batch(spark: SparkSession, source: str, contract: bytes | None = None) -> DataFrame:
    df = read_table(spark, source, "transfer_batch")
    return df if contract is None else df.where(F.col("contract_address") == F.lit(contract))


def scan_address_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "address_labels")


def distinct_records(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """One row per identifying key of ``table``; copies of a record collapse.

    Copies are exact, so which one survives does not matter. With ``columns``
    named, the result holds the key and those columns only, and copies collapse
    through a hash aggregate grouped on all of them: it combines map-side and
    needs no sort, whatever the column types. Without ``columns`` the whole
    record is kept; Spark then carries the other columns as ``first`` values,
    which it aggregates by sorting once any of them is binary, so that form is
    for inputs already cut down by a selective filter.
    """
    keys = list(KEYS[table])
    if not columns:
        return df.dropDuplicates(keys)
    return df.select(*dict.fromkeys([*keys, *columns])).distinct()

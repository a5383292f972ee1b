"""Loaders from raw indexer files into clean, partitioned tables.

Each loader reads with the declared schema, tags every row with the first rule
it breaks, writes broken rows to a quarantine table with that reason, keeps one
copy per record key and writes the clean table partitioned by day. Both writes
replace their whole target, so re-running the loader on the same files (for
example after a stop part way) yields exactly the same tables.

A stored row also says how many raw rows it stands for, so that ``reconcile`` can account
for every raw row without reading the raw files again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import utc_day
from ..operators import ledger
from ..session import prepare
from .schemas import SCHEMAS
from .tables import read_table, table_path

#: Column of a stored table beside the declared ones: how many raw rows a row stands for.
COPIES = "_copies"
#: Each loaded table with the column it is partitioned by, and its time.
LOADED = {
    "logs": ("block_date", "block_time"),
    "chain_transactions": ("block_date", "block_time"),
    "prices": ("day", "minute"),
    "transfer_single": ("day", "evt_block_time"),
    "transfer_batch": ("day", "evt_block_time"),
}


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Reason of the first rule a row breaks (rules hold when true), or NULL."""
    expr = None
    for reason, ok in rules:
        broken = ~F.coalesce(ok, F.lit(False))
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def _len_ok(col: str, n: int, nullable: bool) -> Column:
    length = F.octet_length(col) == n
    return (F.col(col).isNull() | length) if nullable else (F.col(col).isNotNull() & length)


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _write_by_day(df: DataFrame, path: str, day: str) -> None:
    """Replaces the table at ``path``, one folder per day.

    Rows are gathered by day before they are written. Spark splits large days and combines
    small ones by their measured size, so that a day has few files, and no task a whole hot one.
    """
    gathered = df.hint("rebalance", F.col(day))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day).parquet(path)


def _one_of_each(rows: DataFrame, keys: list[str] | None) -> DataFrame:
    """One row per key (per whole row without ``keys``) and the number of its copies."""
    keys = keys or rows.columns
    others = [F.first(c).alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*others, F.count(F.lit(1)).alias(COPIES))


def _load(spark: SparkSession, raw_dir: str, out_dir: str, name: str, rules: list[tuple[str, Column]], keys: list[str] | None, day: Column, day_name: str, repeats: bool = False) -> DataFrame:
    prepare(spark)
    tagged = read_table(spark, raw_dir, name).withColumn("reason", _first_failure(rules))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/{name}_quarantine")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    clean = valid.withColumn(COPIES, F.lit(1).cast("bigint")) if repeats else _one_of_each(valid, keys)
    _write_by_day(clean.withColumn(day_name, day), table_path(out_dir, name), day_name)
    return read_table(spark, out_dir, name)


def log_rules() -> list[tuple[str, Column]]:
    return [
        ("missing required column", _not_null("block_date", "block_time", "block_number", "index", "tx_hash", "contract_address", "tx_from")),
        ("block_date is not the UTC date of block_time", F.col("block_date") == utc_day("block_time")),
        ("contract_address is not 20 bytes", _len_ok("contract_address", 20, False)),
        ("tx_from is not 20 bytes", _len_ok("tx_from", 20, False)),
        ("tx_to is not 20 bytes", _len_ok("tx_to", 20, True)),
        ("tx_hash is not 32 bytes", _len_ok("tx_hash", 32, False)),
        ("block_hash is not 32 bytes", _len_ok("block_hash", 32, True)),
        ("topic0 is not 32 bytes", _len_ok("topic0", 32, True)),
        ("topic1 is not 32 bytes", _len_ok("topic1", 32, True)),
        ("topic2 is not 32 bytes", _len_ok("topic2", 32, True)),
        ("topic3 is not 32 bytes", _len_ok("topic3", 32, True)),
    ]


def transaction_rules() -> list[tuple[str, Column]]:
    return [
        ("missing required column", _not_null("block_time", "block_date", "block_number", "hash", "from", "success", "gas_price", "gas_used")),
        ("block_date is not the UTC date of block_time", F.col("block_date") == utc_day("block_time")),
        ("hash is not 32 bytes", _len_ok("hash", 32, False)),
        ("from is not 20 bytes", _len_ok("from", 20, False)),
        ("to is not 20 bytes", _len_ok("to", 20, True)),
        ("negative gas_price", F.col("gas_price") >= 0),
        ("negative gas_used", F.col("gas_used") >= 0),
        ("negative value", F.col("value").isNull() | (F.col("value") >= 0)),
    ]


def price_rules() -> list[tuple[str, Column]]:
    return [
        ("missing required column", _not_null("minute", "blockchain", "price")),
        ("minute is not a whole minute", F.date_trunc("minute", "minute") == F.col("minute")),
        ("price is not finite and positive", (F.col("price") > 0) & ~F.isnan("price") & (F.col("price") < float("inf"))),
    ]


def transfer_rules() -> list[tuple[str, Column]]:
    return [("missing required column", _not_null("contract_address", "evt_tx_hash", "evt_index", "evt_block_time"))]


def load_logs(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Validate, de-duplicate and store raw logs partitioned by block_date; returns the clean table."""
    return _load(spark, raw_dir, out_dir, "logs", log_rules(), ["block_number", "index"], F.col("block_date"), "block_date")


def load_transactions(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Validate, de-duplicate by hash and store transactions partitioned by block_date."""
    return _load(spark, raw_dir, out_dir, "chain_transactions", transaction_rules(), ["hash"], F.col("block_date"), "block_date")


def load_prices(spark: SparkSession, raw_dir: str, out_dir: str, repeats: bool = False) -> DataFrame:
    """Validate the minute price feed, drop exact repeats and store it partitioned by day.

    Rows that share (minute, blockchain, symbol) but differ elsewhere are all kept:
    conflicts in the feed are reported (price coverage audit), not resolved here. With
    ``repeats``, exact repeats stay too, as the fee reports count a price as often as it stands.
    """
    return _load(spark, raw_dir, out_dir, "prices", price_rules(), None, utc_day("minute"), "day", repeats)


def load_transfers(spark: SparkSession, raw_dir: str, out_dir: str) -> None:
    """De-duplicate single and batch multi-token transfers and store them partitioned by day."""
    for name in ("transfer_single", "transfer_batch"):
        _load(spark, raw_dir, out_dir, name, transfer_rules(), ["evt_tx_hash", "evt_index"], utc_day("evt_block_time"), "day")


def load_nft_transfers(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Flatten single and batch transfers into one stored table with a row per moved token id."""
    prepare(spark)
    flat = ledger.flat_transfers(read_table(spark, raw_dir, "transfer_single"), read_table(spark, raw_dir, "transfer_batch"))
    path = table_path(out_dir, "nft_transfers")
    _write_by_day(flat.withColumn("day", utc_day("evt_block_time")), path, "day")
    return spark.read.schema(flat.schema).parquet(path).select(flat.columns)


def load_all(spark: SparkSession, raw_dir: str, out_dir: str, repeats: bool = True) -> str:
    """Load every table that the reports read; ``out_dir`` can then stand for ``raw_dir``.

    Without ``repeats``, repeated price rows count once.
    """
    load_logs(spark, raw_dir, out_dir)
    load_transactions(spark, raw_dir, out_dir)
    load_prices(spark, raw_dir, out_dir, repeats)
    load_transfers(spark, raw_dir, out_dir)
    return out_dir


def quarantine(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of table ``name`` that its loader rejected, with the reason."""
    return spark.read.schema(StructType([*SCHEMAS[name], StructField("reason", StringType())])).parquet(f"{out_dir}/{name}_quarantine")


def reconcile(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per loaded table and day: raw rows read, and how many were quarantined, dropped as copies and stored.

    It reads one or two columns of the stored tables. Rejected rows without a time come under a NULL day.
    """
    parts = []
    for name, (partition, time) in LOADED.items():
        stored = spark.read.schema(f"{COPIES} bigint, {partition} date").parquet(table_path(out_dir, name)).select(
            F.col(partition).alias("day"), F.lit(0).alias("rejected"), F.col(COPIES).alias("read"), F.lit(1).alias("kept")
        )
        rejected = quarantine(spark, out_dir, name).select(utc_day(time).alias("day"), F.lit(1).alias("rejected"), F.lit(1).alias("read"), F.lit(0).alias("kept"))
        parts.append(stored.unionByName(rejected).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "day").agg(
        F.sum("read").alias("rows_read"),
        F.sum("rejected").alias("rows_quarantined"),
        F.sum(F.col("read") - F.col("rejected") - F.col("kept")).alias("copies_dropped"),
        F.sum("kept").alias("rows_stored"),
    )

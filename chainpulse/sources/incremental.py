"""Tables kept current by merging batches, idempotently and with atomic commits.

A merge costs about as much as its batch. New records are added to folders partitioned
by day, and only the days that a batch has are searched for records merged before. Totals
per wallet are kept as the sums of each batch, which add up when the table is read. Parts of
either kind are combined in tiers: ``MOST_PARTS`` parts of one tier become one of the next.

A merge writes its data to fresh folders and only then records a commit naming them, a file
that appears whole or not at all. Readers see committed folders only, so a merge that dies
at any point leaves no partial batch behind, and the next attempt simply writes other folders.
Of two merges at the same time the slower one fails. Applying a batch again changes nothing,
and late rows are merged like any other. Folders of combined parts stay, as earlier readers
may still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..config import DEFAULT_CONFIG, ChainConfig
from ..functions import utc_day
from ..operators import transfers

#: Parts of a tier that are combined into one.
MOST_PARTS = 20
COMMITS = "version bigint, kind string, folder string, tier int, replaces array<string>"


class Part(NamedTuple):
    """A folder with data of one kind, its tier, and the folders whose data it has taken over."""

    kind: str
    folder: str
    tier: int = 0
    replaces: tuple[str, ...] = ()


class VersionedTable:
    """Folders of several kinds under ``root``, made visible by commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        try:
            rows = spark.read.schema(COMMITS).json(f"{self.root}/_commits").orderBy("version").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not restart the table from nothing
                raise
            rows = []
        self.version = rows[-1]["version"] + 1 if rows else 0
        self.parts: dict[str, list[Part]] = {}
        for row in rows:
            self._add(Part(*row[1:]))

    def _add(self, part: Part) -> None:
        self.parts[part.kind] = [*(p for p in self.parts.get(part.kind, []) if p.folder not in part.replaces), part]

    def write(self, df: DataFrame, kind: str, day: str | None = None) -> str:
        """Writes a part, which nobody sees before it is committed; with ``day``, one folder for each day."""
        folder = f"{self.root}/{kind}/part={uuid.uuid4().hex}"
        if day:
            df.hint("rebalance", F.col(day)).write.partitionBy(day).parquet(folder)
        else:
            df.write.parquet(folder)
        return folder

    def combined(self, kind: str, folder: str, schema: str, combine: Callable[[DataFrame], DataFrame], day: str | None = None) -> Part:
        """The part to commit for a new folder: it alone, or what it makes together with a full tier."""
        part = Part(kind, folder)
        while len(peers := [p for p in self.parts.get(kind, []) if p.tier == part.tier]) + 1 >= MOST_PARTS:
            folders = (*(p.folder for p in peers), part.folder)
            whole = self.write(combine(self.read(kind, schema, *folders)), kind, day)
            part = Part(kind, whole, part.tier + 1, (*part.replaces, *folders))
        return part

    def commit(self, *parts: Part) -> None:
        """Makes parts visible. Fails with ``FileExistsError`` if another merge has committed since this one began."""
        sc = self.spark.sparkContext
        hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
        system = hadoop.Path(self.root).getFileSystem(conf)
        folder = system.makeQualified(hadoop.Path(f"{self.root}/_commits"))
        draft = hadoop.Path(folder, f".{uuid.uuid4().hex}")  # Spark passes over names that begin with a dot
        file = system.create(draft, False)
        file.write("".join(json.dumps({"version": self.version, **part._asdict()}) + "\n" for part in parts).encode())
        file.close()
        try:
            no_options = sc._gateway.new_array(hadoop.Options.Rename, 0)
            hadoop.FileContext.getFileContext(folder.toUri(), conf).rename(draft, hadoop.Path(folder, f"{self.version:010}.json"), no_options)
        except Py4JJavaError as error:
            system.delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise FileExistsError(f"another merge has committed version {self.version} of {self.root}") from error
            raise
        self.version += 1
        for part in parts:
            self._add(part)

    def read(self, kind: str, schema: str, *folders: str) -> DataFrame:
        """The given parts of a kind, by default all committed ones."""
        folders = folders or tuple(part.folder for part in self.parts.get(kind, []))
        empty = self.spark.createDataFrame([], schema)
        if not folders:
            return empty
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*folders).select(empty.columns)


def on_days_of(batch: DataFrame, day: str, merged: DataFrame) -> DataFrame:
    """The rows of ``merged`` on days that ``batch`` has, or on none; other days' folders aren't read."""
    days = [row[0] for row in batch.select(day).distinct().collect()]  # one row for each day
    return merged.where(F.col(day).isin([d for d in days if d]) | F.col(day).isNull())


TRANSFER_SCHEMA = (
    "block_date date, block_time timestamp, block_number bigint, index bigint, tx_hash binary, "
    "contract_name string, from_wallet binary, to_user_wallet binary, lxp_quantity decimal(38,0), event_name string"
)


def _write_new_transfers(table: VersionedTable, logs_batch: DataFrame, cfg: ChainConfig) -> str:
    """Writes the decoded transfers of a batch whose (block_number, index) is new; returns their folder."""
    merged = on_days_of(logs_batch, "block_date", table.read("transfers", TRANSFER_SCHEMA))
    new = transfers.token_transfers(logs_batch, cfg).join(merged, ["block_number", "index"], "left_anti")
    return table.write(new, "transfers", "block_date")


def merge_token_transfers(spark: SparkSession, table_root: str, logs_batch: DataFrame, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Insert the transfers of a batch that are new; return the merged table."""
    table = VersionedTable(spark, table_root)
    new = _write_new_transfers(table, logs_batch, cfg)
    table.commit(table.combined("transfers", new, TRANSFER_SCHEMA, lambda parts: parts, "block_date"))
    return table.read("transfers", TRANSFER_SCHEMA)


def _commit_sums(table: VersionedTable, records: Part, kind: str, schema: str, sums: DataFrame, add_up: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Commits new records together with their sums per wallet; returns the totals."""
    table.commit(records, table.combined(kind, table.write(sums, kind), schema, add_up))
    return add_up(table.read(kind, schema))


SEEN_SCHEMA = "hash binary, wallet binary, block_time timestamp, day date"
FIRST_SEEN_SCHEMA = "wallet binary, first_time timestamp, last_time timestamp, tx_count bigint"


def merge_wallet_first_seen(spark: SparkSession, table_root: str, tx_batch: DataFrame) -> DataFrame:
    """Fold a batch of transactions into the per-sender first/last time and count table."""
    table = VersionedTable(spark, table_root)
    batch = tx_batch.select("hash", F.col("from").alias("wallet"), "block_time", utc_day("block_time").alias("day"))
    merged = on_days_of(batch, "day", table.read("transactions", SEEN_SCHEMA))
    new = table.write(batch.dropDuplicates(["hash"]).join(merged, "hash", "left_anti"), "transactions", "day")
    sums = table.read("transactions", SEEN_SCHEMA, new).groupBy("wallet").agg(
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"), F.count(F.lit(1)).alias("tx_count")
    )

    def add_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("wallet").agg(
            F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("tx_count").alias("tx_count")
        )

    records = table.combined("transactions", new, SEEN_SCHEMA, lambda parts: parts, "day")
    totals = _commit_sums(table, records, "wallets", FIRST_SEEN_SCHEMA, sums, add_up)
    return totals.select("wallet", "first_time", utc_day("first_time").alias("first_date"), "last_time", "tx_count")


BALANCE_SCHEMA = "wallet binary, total_lxp decimal(38,0), logs bigint"


def merge_holder_balances(spark: SparkSession, table_root: str, logs_batch: DataFrame, cfg: ChainConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fold a batch of logs into per-wallet received totals; each log counts once."""
    table = VersionedTable(spark, table_root)
    new = _write_new_transfers(table, logs_batch, cfg)
    sums = table.read("transfers", TRANSFER_SCHEMA, new).groupBy(F.col("to_user_wallet").alias("wallet")).agg(
        F.sum("lxp_quantity").cast("decimal(38,0)").alias("total_lxp"), F.count(F.lit(1)).alias("logs")
    )

    def add_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("wallet").agg(F.sum("total_lxp").cast("decimal(38,0)").alias("total_lxp"), F.sum("logs").alias("logs"))

    records = table.combined("transfers", new, TRANSFER_SCHEMA, lambda parts: parts, "block_date")
    return _commit_sums(table, records, "balances", BALANCE_SCHEMA, sums, add_up)

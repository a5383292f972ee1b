"""Building blocks of the streaming jobs.

Stateful streams run in update mode. Each micro-batch writes the keys whose aggregate
changed to a folder of its own. Every ``MERGED_EVERY`` batches the changes are merged with
the table so far, so that reading the current table takes one merged folder and a few of
changes, however long the stream runs. Folder names follow from the batch number alone: a
replayed batch (after a failure, Spark re-runs the last uncommitted one) overwrites exactly
its own folders, and the output is exactly-once. A small result table can be stored anew
with each batch.

State lives in the RocksDB state store, so millions of keys (log keys kept for
de-duplication, per-sender first days) spill to local disk and are checkpointed
to the shared checkpoint folder rather than held on the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, remove_step
from ..sources import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MERGED_EVERY = 10


def stream_path(tables_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``.

    The last character is written as a one-character glob. A file stream over a
    glob lists the files under every match, so the same path watches a folder of
    part files and a single-file table alike, on any file system, without probing
    the path from the driver first.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a raw table in arrival order with its declared schema."""
    prepare(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, name))


def _path(out_dir: str, batch_id: int, merged: bool = False) -> str:
    return f"{out_dir}/merged={str(merged).lower()}/batch_id={batch_id}"


def _last_batch(spark: SparkSession, batches_dir: str) -> int:
    """Number of the newest batch that has a folder there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batches_dir)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max(int(f.getPath().getName().removeprefix("batch_id=")) for f in found)


def _newest(spark: SparkSession, out_dir: str, keys: list[str], merged: int, last: int) -> DataFrame:
    """For every key its newest values in the table merged at one batch (none below 0) and the changes since."""
    folders = [_path(out_dir, merged, True)] * (merged >= 0) + [_path(out_dir, i) for i in range(merged + 1, last + 1)]
    rows = spark.read.option("basePath", out_dir).parquet(*folders)
    values = [c for c in rows.columns if c not in (*keys, "merged", "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The table as of the newest batch."""
    last = _last_batch(spark, f"{out_dir}/merged=false")
    return _newest(spark, out_dir, keys, last - (last + 1) % MERGED_EVERY, last)


def run_update_stream(changes: DataFrame, state_dir: str, keys: list[str], result: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Processes everything available of an update-mode aggregation; returns the current table.

    With ``result``, the small table that it makes of the current one is stored after each
    batch under ``<state_dir>/result``, and the newest is returned instead.
    """
    spark, out_dir = changes.sparkSession, f"{state_dir}/table"
    made: list[tuple[int, str]] = []  # folders of this run, each with the last batch that may read it

    def write(batch: DataFrame, batch_id: int) -> None:
        due = batch_id + MERGED_EVERY - 1 - batch_id % MERGED_EVERY
        batch.write.mode("overwrite").parquet(_path(out_dir, batch_id))
        made.append((due, _path(out_dir, batch_id)))
        if batch_id == due:
            merged = _newest(batch.sparkSession, out_dir, keys, batch_id - MERGED_EVERY, batch_id)
            merged.write.mode("overwrite").parquet(_path(out_dir, batch_id, True))
            for old in [m for m in made if m[0] < batch_id]:
                remove_step(spark, old[1])
                made.remove(old)
            made.append((batch_id + MERGED_EVERY, _path(out_dir, batch_id, True)))
        if result:
            now = _newest(batch.sparkSession, out_dir, keys, batch_id - (batch_id + 1) % MERGED_EVERY, batch_id)
            result(now).write.mode("overwrite").parquet(f"{state_dir}/result/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    if result:
        return spark.read.parquet(f"{state_dir}/result/batch_id={_last_batch(spark, f'{out_dir}/merged=false')}")
    return current_rows(spark, out_dir, keys)


def run_summary_stream(changes: DataFrame, state_dir: str, summarise: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Processes everything available of an update-mode aggregation whose result follows from its changes alone.

    ``summarise`` gets the changes of a batch and the summary after the batch before (none at
    first). Its small result is stored under ``<state_dir>/result``, and the newest is returned.
    """
    spark = changes.sparkSession

    def path(batch_id: int) -> str:
        return f"{state_dir}/result/batch_id={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.parquet(path(batch_id - 1)) if batch_id else None
        summarise(batch, before).write.mode("overwrite").parquet(path(batch_id))

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(path(_last_batch(spark, f"{state_dir}/result")))


def run_append_stream(rows: DataFrame, out_dir: str, checkpoint_dir: str, partition_by: list[str] | None = None):
    """Append rows to a Parquet table; the file sink's commit log makes it exactly-once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(out_dir)
    query.awaitTermination()
    return query

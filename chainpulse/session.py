"""Session settings the jobs rely on, and the shared working folder.

Days, hours and minutes are UTC everywhere, so every job entry point pins the
session time zone. Jobs that persist state (incremental merges, streams) keep it
under the cluster's shared checkpoint folder, which is read from the session.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure adaptive execution is on for the jobs' shuffles."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    It must be reachable by every executor (HDFS, S3, a shared mount); state written
    there survives the loss of any executor. Only a local session, whose executors are
    the driver itself, may go without: it uses a folder under its warehouse.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Folders made by ``write_step`` in each open block of ``temporary_steps``, the innermost last.
_blocks: list[set[str]] = []


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[set[str]]:
    """Removes at its end the steps that jobs stored within the block.

    Results of these jobs read their steps until then, so write or collect them in the block.
    A folder that is taken out of the given set stays.
    """
    made: set[str] = set()
    _blocks.append(made)
    try:
        yield made
    finally:
        _blocks.remove(made)
        for path in list(made):
            remove_step(spark, path)


def write_step(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Computes ``df`` once into the shared folder; returns the table read back and its folder.

    A lost executor then costs nothing that came before. A written table has a size that Spark
    knows when it plans a join, and ``remove_step`` can free it as soon as no step needs it.
    """
    path = new_work_path(df.sparkSession, purpose)
    if _blocks:
        _blocks[-1].add(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_step(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``write_step`` made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

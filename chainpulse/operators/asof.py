"""As-of lookups: the latest entry of a series at or before a time, however long ago.

Times are dealt to days, and each day is searched on its own. What holds at a day's start is
the last entry of all days before, of which there is one row for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_entries(times: DataFrame, series: DataFrame, time: str, value: str) -> DataFrame:
    """Every distinct ``time`` of ``times`` with the ``value`` of ``series`` then, and ``since`` when it holds.

    ``series`` has one row at most for each time. Times before its first entry are left out.
    A null value is an entry like any other.
    """
    known = series.where(F.col(time).isNotNull()).select(time, F.struct(F.col(time).alias("since"), F.col(value).alias("value")).alias("entry"))
    asked = times.select(time).distinct().select(time, F.lit(None).cast(known.schema["entry"].dataType).alias("entry"), F.lit(True).alias("asked"))
    both = known.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("day", F.to_date(time))
    closing = known.groupBy(F.to_date(time).alias("day")).agg(F.max_by("entry", time).alias("closing"))
    days = both.select("day").distinct().join(closing, "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("day", F.last("closing", ignorenulls=True).over(before).alias("opening"))
    # Entries of the same time are peers in this frame, so an entry counts from its own time on.
    within = F.last("entry", ignorenulls=True).over(Window.partitionBy("day").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("found", within).where("asked").join(opening, "day").select(time, F.coalesce("found", "opening").alias("entry"))
    return found.where(F.col("entry").isNotNull()).select(time, F.col("entry.value").alias(value), F.col("entry.since").alias("since"))

"""Column functions over whole texts, run in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string


def text_function(start: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[[str | Column], Column]:
    """A column function from a text to a struct with the fields of ``schema``.

    ``start`` runs once per task and returns the function applied to every text;
    a null text is handed to it as an empty one. Texts are converted one at a time,
    so a task holds one Arrow batch and the results of that batch.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = start()
        for texts in batches:
            yield pa.array([of(t.as_py() or "") for t in texts], type=kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=_parse_datatype_string(schema))


def shipped(spark: SparkSession, path: str):
    """The content of a small local file (a tokenizer, a few MB at most), sent once to each executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())

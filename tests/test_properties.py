"""Property tests: exact amount decoding and the range-partitioned rank."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainpulse.functions import uint256_to_decimal, whole_units, with_whole_units
from chainpulse.operators.ranking import global_rank

EDGES = [0, 1, 10**18 - 1, 10**18, 2 * 10**18 - 1, 2**64 - 1, 2**64, 2**80 - 1, 2**80, 10**38 - 1]


def _decode(spark, payloads: list[bytes | None]):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, data binary")
    fast = with_whole_units(df, "data", 18, "q").orderBy("i").select("q")
    slow = df.orderBy("i").select(whole_units(uint256_to_decimal("data"), 18).alias("q"))
    return [r[0] for r in fast.collect()], [r[0] for r in slow.collect()]


def test_edge_amounts(spark):
    payloads = [v.to_bytes(32, "big") for v in EDGES] + [b"", None, (5).to_bytes(3, "big")]
    fast, slow = _decode(spark, payloads)
    expected = [Decimal(v // 10**18) for v in EDGES] + [Decimal(0), None, Decimal(0)]
    assert fast == expected and slow == expected


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**38 - 1), min_size=1, max_size=40))
def test_decoding_matches_python_integers(spark, values):
    fast, slow = _decode(spark, [v.to_bytes(32, "big") for v in values])
    expected = [Decimal(v // 10**18) for v in values]
    assert fast == expected and slow == expected


@pytest.mark.parametrize(
    "payload",
    [(10**38).to_bytes(32, "big"), (2**256 - 1).to_bytes(32, "big"), b"\x00" * 33],
)
def test_out_of_range_amounts_fail_the_job(spark, payload):
    df = spark.createDataFrame([(payload,)], "data binary")
    with pytest.raises(PySparkException):
        with_whole_units(df, "data", 18, "q").collect()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(min_value=-(10**20), max_value=10**20)),
            st.integers(min_value=0, max_value=3),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_range_rank_equals_sql_rank(spark, pairs):
    rows = [(i, None if a is None else Decimal(a), Decimal(b)) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, a decimal(38,0), b decimal(38,0)")
    ours = {r["id"]: r["rank"] for r in global_rank(df, [("a", True), ("b", True)]).collect()}
    w = Window.orderBy(F.col("a").desc_nulls_last(), F.col("b").desc())
    plain = {r["id"]: r["rank"] for r in df.withColumn("rank", F.rank().over(w)).collect()}
    assert ours == plain


def test_range_rank_ascending_with_ties(spark):
    values = [5, 5, 5, 1, 2**70, 0, -3, None, 5]
    df = spark.createDataFrame([(i, None if v is None else Decimal(v)) for i, v in enumerate(values)], "id int, v decimal(38,0)")
    ours = {r["id"]: r["rank"] for r in global_rank(df, [("v", False)]).collect()}
    w = Window.orderBy(F.col("v").asc_nulls_last())
    plain = {r["id"]: r["rank"] for r in df.withColumn("rank", F.rank().over(w)).collect()}
    assert ours == plain

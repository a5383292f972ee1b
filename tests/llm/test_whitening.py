"""Whitening against numpy on small made-up vectors."""

import numpy as np
import pytest

from chainpulse.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 0) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_numpy(spark, weigh_copies):
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(60, 5)) @ random.normal(size=(5, 5))).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:1].repeat(30, 0)])
    found = whiten_vectors(table(spark, vectors.tolist()), 3, weigh_copies).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, :-4:-1] / np.sqrt(variance[:-4:-1])
    got = found.whitened.to_numpy().reshape(-1, 3)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    assert found.component.tolist() == [1, 2, 3] * len(x) and set(found.n) == {n}
    assert [int(d) for d in found.deviation[::3]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found.explained[:3], variance[:-4:-1] / variance.sum())
    assert found.identity_error.max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    vectors = [[0.0, 1.0], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0, 0.0], [1.0, 0.0]]
    found = whiten_vectors(table(spark, vectors)).toPandas()
    assert sorted(found.vec_id) == [0, 0, 6, 6, 7, 7]
    second = found[found.component == 2]
    assert set(second.whitened) == {0.0} and np.allclose(found[found.component == 1].whitened.abs(), 1.0)


def test_huge_numbers_and_lengths_apart(spark):
    found = whiten_vectors(table(spark, [[3e38], [-3e38], [0.0], [1.0, 2.0]])).toPandas().set_index(["vec_id", "component"])
    assert found.n.to_dict() == {(0, 1): 3, (1, 1): 3, (2, 1): 3, (3, 1): 1, (3, 2): 1}
    assert np.isfinite(found.whitened).all() and found.identity_error.max() < 1e-9
    assert int(found.deviation[0, 1]) == (3 * (2**40 + 10**6) - 3 * 10**6) ** 2


def test_no_vectors(spark):
    assert whiten_vectors(table(spark, [])).collect() == []
    assert whiten_vectors(table(spark, [None])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

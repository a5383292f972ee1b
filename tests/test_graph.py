"""Components and PageRank on small graphs with known answers."""

import random

import pytest

from chainpulse.operators import graph
from chainpulse.operators.graph import connected_components, pagerank


def components(spark, links):
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    return {r.node: r.label for r in found}


def test_long_chain_and_star_converge(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1100)] + [(1001, 1000)]
    found = components(spark, random.Random(3).sample(chain + star, len(chain) + len(star)))
    assert found == {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1100)}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert components(spark, links) == {x: find(x) for x in root}


def test_no_links(spark):
    assert components(spark, []) == {}


def test_pagerank_matches_dense_iteration(spark):
    links = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (4, 5)]  # node 5 links nowhere
    found = pagerank(spark.createDataFrame([(i,) for i in range(6)], "node long"), spark.createDataFrame(links, "src long, dst long"))
    rank = [1 / 6] * 6
    for _ in range(300):
        new = [0.15 / 6 + 0.85 * rank[5] / 6] * 6
        for a, b in links:
            new[b] += 0.85 * rank[a] / sum(x == a for x, _ in links)
        rank = new
    assert {r.node: r.rank for r in found.collect()} == pytest.approx(dict(enumerate(rank)), rel=1e-6)


def test_pagerank_of_nothing(spark):
    assert pagerank(spark.createDataFrame([], "node long"), spark.createDataFrame([], "src long, dst long")).collect() == []


def test_pagerank_rounds_leave_out_nodes_whose_rank_is_settled(spark, monkeypatch):
    """1000 nodes only send and 18 only receive; what the rounds store doesn't grow with them."""
    stored = []

    def counted(df, purpose):
        kept = write_step(df, purpose)
        stored.append(kept[0].count())
        return kept

    write_step = graph.write_step
    monkeypatch.setattr(graph, "write_step", counted)
    links = [(i, 0) for i in range(100, 1100)] + [(0, 1), (1, 0)] + [(i % 2, 10 + i) for i in range(18)]
    nodes = sorted({node for link in links for node in link})
    found = {r.node: r.rank for r in pagerank(spark.createDataFrame([(i,) for i in nodes], "node long"), spark.createDataFrame(links, "src long, dst long")).collect()}
    assert sum(found.values()) == pytest.approx(1.0) and found[100] == min(found.values())
    assert found[0] == pytest.approx(found[100] * (1 + 850 + 0.085 * found[1] / found[100]), rel=1e-6)
    assert sum(stored) < 5 * len(links)

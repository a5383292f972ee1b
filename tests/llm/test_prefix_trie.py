"""The prefix trie against a plain dictionary of prefixes, in one shard and in many."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainpulse.llm.prefix_trie import COLUMNS, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def by_dictionary(dialogues):
    """The nodes of ``dialogues``, given as {id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(dialogues):
        for depth in range(len(dialogues[i]) + 1):
            members[tuple(dialogues[i][:depth])].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(ids) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(i) for i in ids if len(dialogues[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_random_dialogues(spark, shard_turns):
    """Made-up turns of few kinds, so that dialogues share openings, are copies, or end where others go on."""
    choice = random.Random(3)
    kinds = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("user", "a longer question")]
    dialogues = {i: [choice.choice(kinds) for _ in range(choice.randrange(6))] for i in range(-5, 200)}
    dialogues[500] = [("user", "again")] * 3000
    rows = [(i, n, *turn) for i, turns in dialogues.items() for n, turn in enumerate(turns)]
    choice.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in dialogues], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_turns)
    assert found.columns == COLUMNS
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_dictionary(dialogues)


def test_odd_rows(spark):
    """Made-up rows: nulls, a missing id, equal turn numbers, clashing columns."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (2, 0, "", ""), (None, 0, "user", "a"), (3, 5, "", "")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x")).withColumn("codes", F.lit(1))
    found = {(r.conv_id, r.depth): r for r in prefix_trie(turns).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert [found[1, d].n_convs for d in range(4)] == [3, 3, 1, 1]
    assert found[1, 1].ends_sha256 == hashlib.sha256(b"2,3").hexdigest()


def test_no_dialogues(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []

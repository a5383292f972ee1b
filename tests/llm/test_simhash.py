"""SimHash components against all pairs compared one by one."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chainpulse.llm.simhash import allocate, bit_statistics, fingerprint, masks_within, near_duplicates, near_links
from chainpulse.operators.graph import connected_components


def brute_components(prints, distance):
    """prints: {id: fingerprint}; every pair is compared."""
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if bin((prints[a] ^ prints[b]) & (1 << 64) - 1).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = "one Two three\tfour five\nsix seven".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).lower(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint("one Two three\tfour five\nsix  seven ", 4) % 2**64 == want
    assert fingerprint("a b", 4) % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert fingerprint(" \n", 4) == 0


def test_components_equal_all_pairs(spark):
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 300))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for _ in range(240):  # copies, some with a word or two changed
        t = rnd.choice(texts).split()
        for _ in range(rnd.randint(0, 2)):
            t[rnd.randrange(len(t))] = rnd.choice(words)
        rows.append((len(rows), " ".join(t)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n"), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    want = brute_components({i: fingerprint(t or "", 4) for i, t in rows}, 4)
    for most in (20_000, 40):  # in one group for each bucket, and in blocks
        found = near_duplicates(docs, 4, 4, most_in_group=most).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found} == want
        assert all(int(r.fingerprint, 16) == fingerprint(dict(rows)[r.doc_id] or "", 4) % 2**64 for r in found)
    assert near_duplicates(docs.limit(0), 4, 4).collect() == []


def test_unequal_thresholds_lose_no_link(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.integers(-(2**63), 2**63 - 1, 40)
    prints = [int(c) for c in centres]
    for c in centres:
        for _ in range(10):
            flips = sum(1 << int(b) for b in rnd.choice(64, rnd.integers(0, 7), replace=False))
            prints.append(((int(c) ^ flips) + 2**63) % 2**64 - 2**63)
    prints = dict(enumerate(sorted(set(prints))))
    classes = spark.createDataFrame([*prints.items()], "id long, fp long")
    for distance in (1, 3, 6):
        found = {r.node: r.label for r in connected_components(near_links(classes, distance)).collect()}
        assert {i: found.get(i, i) for i in prints} == brute_components(prints, distance)


def test_thresholds_follow_the_number_of_fingerprints(spark):
    together = bit_statistics(spark.range(2000).select(F.xxhash64("id").alias("fp")))
    assert together[-1, -1] == 2000
    few = allocate(together, 4)
    many = allocate(together * 1e7, 4)
    assert sum(t for _, t in few) <= sum(t for _, t in many)
    assert max(t for _, t in many) > 0 and sum(len(b) for b, _ in many) <= 64
    assert len(masks_within([*range(10)], 2)) == 1 + 10 + 45

"""Near duplicates by SimHash: 64-bit fingerprints linked at a small Hamming distance.

Candidates come from the generalised pigeonhole principle. The 64 bits are cut into m
parts with thresholds t1..tm that add up to the distance less m - 1. Two fingerprints
within the distance then differ in at most ti bits of some part i: were it more in each,
they would differ in too many. Parts may have different thresholds, and -1 leaves a part
out. Bits that vary together share a part, so that the other parts tell fingerprints
apart. Statistics over all fingerprints give the pairs to expect for each part and
threshold, and dynamic programming picks the cheapest thresholds.

Equal fingerprints are one class from the start. The pairs that a bucket yields are
compared bit by bit where they meet, and only links that connect something new leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import remove_step, write_step
from .block_pairs import Forest, deal_in_blocks
from .columns import text_function

BITS = 64
#: Fingerprints compared in one group at most, about.
MOST_IN_GROUP = 20_000
#: Cost of writing a signature row, in compared pairs.
ROW_COST = 1000
_LOWER = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b"     ")


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of all word shingles; signed, 0 without words."""
    words = [w for w in text.encode().translate(_LOWER).split(b" ") if w]
    if not words:
        return 0
    n, of = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest
    hashes = np.fromiter((of(b" ".join(words[i : i + shingle]), 42) for i in range(n)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def bit_statistics(fingerprints: DataFrame) -> np.ndarray:
    """How often each two bits are both set, over all fingerprints; the last row and column are always set."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(np.asarray(batch.column(0)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float64)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "n"])

    cells = fingerprints.select("fp").mapInArrow(together, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros((BITS + 1) ** 2)
    for row in cells.collect():  # one row for each two bits, whatever the number of fingerprints
        out[row["cell"]] = row["n"]
    return out.reshape(BITS + 1, BITS + 1)


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of about equal width whose bits are as correlated as a greedy choice makes them."""
    n = max(together[-1, -1], 1.0)
    mean = together[:-1, -1] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    tie = np.abs((together[:-1, :-1] / n - np.outer(mean, mean)) / np.outer(spread, spread))
    left, out = set(range(BITS)), []
    for part in range(parts):
        chosen = [min(left, key=lambda b: (-sum(tie[b, c] for c in left if c != b), b))]
        left.remove(chosen[0])
        while len(chosen) < (BITS + part) // parts:
            chosen.append(min(left, key=lambda b: (-sum(tie[b, c] for c in chosen), b)))
            left.remove(chosen[-1])
        out.append(sorted(chosen))
    return out


def expected_pairs(together: np.ndarray, bits: list[int], most: int) -> list[float]:
    """Pairs of fingerprints that differ in at most 0, 1, .. ``most`` of ``bits``, taken as independent."""
    n = together[-1, -1]
    mean = together[bits, -1] / max(n, 1.0)
    apart = np.array([1.0] + [0.0] * most)
    for p in 2 * mean * (1 - mean):  # the chance that two fingerprints differ in this bit
        apart = apart * (1 - p) + np.concatenate([[0.0], apart[:-1]]) * p
    return (np.cumsum(apart) * n * n / 2).tolist()


def allocate(together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, at the least expected cost over all numbers of parts."""
    n, best = max(together[-1, -1], 1.0), (math.inf, [])
    for m in range(1, distance + 2):
        total, parts = distance - m + 1, group_bits(together, m)
        # chosen[s]: least cost of the parts so far, whose thresholds add up to s; a part left out counts -1
        chosen: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in parts:
            following: dict[int, tuple[float, list]] = {}
            pairs = expected_pairs(together, bits, distance)
            for s, (cost, taken) in chosen.items():
                for t in range(-1, distance + 1):
                    rows = sum(math.comb(len(bits), k) for k in range(t + 1))
                    more = cost + (n * rows * ROW_COST + pairs[t] if t >= 0 else 0.0)
                    if more < following.get(s + t, (math.inf,))[0]:
                        following[s + t] = (more, [*taken, (bits, t)] if t >= 0 else taken)
            chosen = following
        best = min(best, chosen[total], key=lambda x: x[0])
    return best[1]


def masks_within(bits: list[int], most: int) -> list[int]:
    """Signed masks of up to ``most`` of ``bits``, the empty one first."""
    masks = [0]
    start = 0
    for _ in range(most):
        end = len(masks)
        masks += sorted({m | 1 << b for m in masks[start:end] for b in bits if not m >> b & 1} - set(masks))
        start = end
    return np.array(masks, np.uint64).astype(np.int64).tolist()


def near_links(classes: DataFrame, distance: int, most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """Links (src, dst) between the ``id`` of distinct fingerprints ``fp`` that connect all those within ``distance``."""
    probed = allocate(bit_statistics(classes), distance)
    rows = None
    for part, (bits, threshold) in enumerate(probed):
        held = int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))
        masks = F.array(*map(F.lit, masks_within(bits, threshold)))
        signed = classes.select("id", "fp", F.lit(part).alias("part"), F.explode(masks).alias("mask"))
        signature = F.col("fp").bitwiseAND(F.lit(held)).bitwiseXOR(F.col("mask")).alias("signature")
        signed = signed.select("id", "fp", "part", signature, (F.col("mask") == 0).alias("home"))
        rows = signed if rows is None else rows.unionByName(signed)
    # Signatures are gathered to groups of many, so that a group is worth a call.
    groups = F.pmod(F.xxhash64("signature"), F.lit(max(1, math.ceil(classes.count() / 5000))))
    sized = deal_in_blocks(rows.withColumn("bucket", groups), ["part", "signature", "bucket"], "fp", most_in_group)

    def compare(group: pa.Table) -> pa.Table:
        ids, fps, signature, home, block = (np.asarray(group[c].combine_chunks()) for c in ("id", "fp", "signature", "home", "block"))
        fps = fps.view(np.uint64)  # bits of a signed number would be counted in its absolute value
        order = np.lexsort((~home, signature))
        ids, fps, signature, home, block = (x[order] for x in (ids, fps, signature, home, block))
        ends = np.flatnonzero(np.diff(signature, append=signature[-1] + 1)) + 1
        across, forest = group["lo"][0].as_py() != group["hi"][0].as_py(), Forest(len(ids))
        starts, size = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)
        end_of = np.repeat(ends, size)
        at, step = np.arange(len(ids)), 1
        while len(at := at[at + step < end_of[at]]) and step <= 64:  # neighbours at each distance in the sorted rows
            other = at + step
            near = np.bitwise_count(fps[at] ^ fps[other]) <= distance
            near &= home[at] & ((block[at] != block[other]) == across)
            forest.link(at[near], other[near])
            step += 1
        for start, end in zip(starts[size > 65], ends[size > 65]):  # the rest of the large ones
            for i in range(start, end - 65, 256):
                a = np.arange(i, min(i + 256, end))
                near = np.bitwise_count(fps[a, None] ^ fps[None, i + 1 : end]) <= distance
                near &= home[a, None] & ((block[a, None] != block[None, i + 1 : end]) == across)
                left, right = np.nonzero(near)
                forest.link(a[left], right + i + 1)
        same = np.argsort(ids, kind="stable")  # a fingerprint may stand in several buckets of the group
        again = ids[same[1:]] == ids[same[:-1]]
        forest.link(same[1:][again], same[:-1][again])
        linked, root = forest.links()
        apart = ids[linked] != ids[root]
        return pa.table({"src": ids[linked][apart], "dst": ids[root][apart]})

    return sized.groupBy("part", "bucket", "lo", "hi").applyInArrow(compare, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, id_col: str = "doc_id", text_col: str = "text", most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, in lower case for A-Z. A component is
    everything that links of ``distance`` bits or fewer connect, and its id the smallest
    ``doc_id`` in it. A text without words has fingerprint 0 and is linked like any other.
    Rows without an id get that of their component, or null if it has none. Other columns are ignored.
    """
    spark = docs.sparkSession
    of = text_function(lambda: lambda text: (fingerprint(text, shingle),), "fp bigint")
    prints, _ = write_step(docs.select(F.col(id_col).alias("doc_id"), of(text_col).alias("of")).select("doc_id", "of.fp"), "fingerprints")
    classes, classes_path = write_step(prints.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null"), "classes")
    components = connected_components(near_links(classes, distance, most_in_group))
    linked = classes.join(components, classes["id"] == components["node"], "left")
    found, _ = write_step(linked.select("fp", F.coalesce("label", "id").alias("component_id")), "components")
    remove_step(spark, classes_path)
    return prints.join(found, "fp", "left").select(F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

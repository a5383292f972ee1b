"""Conversation prefix trie: which openings dialogues share, and what encoding each once would save.

A turn becomes a code of fixed length, so that a dialogue is one string of codes and a
prefix of turns is a prefix of that string. Dialogues are dealt to shards by ranges of these
strings. Each shard numbers its codes and builds a ternary search tree over the numbers,
balanced by inserting the middle dialogue first. Only prefixes of a shard's first and last
dialogue can go on in another shard; these boundary nodes are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import remove_step, write_step

#: Bytes of a turn's code: a digest, then how long the text is.
DIGEST, CODE = 16, 24
#: Turns in a shard, but for one longer dialogue. A task holds one shard at a time.
SHARD_TURNS = 1 << 18

NODES = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, ends_sha256 string, "
    "prefix binary, parent binary, bytes bigint, ends string, first_end bigint"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


def turn_code(role: Column, text: Column) -> Column:
    """Equal for equal turns alone; ends with the length of the text in bytes. In hexadecimal digits."""
    own = F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)
    return F.concat(F.substring(F.sha2(own, 256), 1, 2 * DIGEST), F.lpad(F.lower(F.hex(F.octet_length(text))), 2 * (CODE - DIGEST), "0"))


def dialogue_codes(turns: DataFrame, dialogues: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``codes``, the codes of its turns one after another, for every dialogue."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    coded = turns.select("conv_id", F.struct("turn", turn_code(role, text).alias("code")).alias("coded"))
    if dialogues is not None:
        coded = coded.unionByName(dialogues.select("conv_id", F.lit(None).cast(coded.schema["coded"].dataType).alias("coded")))
    ordered = F.transform(F.sort_array(F.collect_list("coded")), lambda t: t["code"])
    return coded.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.unhex(F.array_join(ordered, "")).alias("codes"))


class Trie:
    """A ternary search tree whose nodes each stand for a sequence of codes; node 0 is the empty one."""

    def __init__(self):
        self.code, self.less, self.more, self.next = [0], [0], [0], [0]
        self.parent, self.depth, self.members, self.smallest = [0], [0], [0], [None]

    def _child(self, parent: int, code: int) -> int:
        """The node of ``code`` after ``parent``, made if it is missing."""
        links, at = self.next, parent
        while links[at]:
            at = links[at]
            if code == self.code[at]:
                return at
            links = self.less if code < self.code[at] else self.more
        links[at] = new = len(self.code)
        for column, value in zip((self.code, self.less, self.more, self.next, self.parent, self.depth, self.members, self.smallest), (code, 0, 0, 0, parent, self.depth[parent] + 1, 0, None)):
            column.append(value)
        return new

    def insert(self, codes: list[int], members: int, smallest: int) -> list[int]:
        """Adds dialogues with these turns and returns the nodes on their way, the root first."""
        path = [0]
        for code in codes:
            path.append(self._child(path[-1], code))
        for node in path:
            self.members[node] += members
            if self.smallest[node] is None or smallest < self.smallest[node]:
                self.smallest[node] = smallest
        return path


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def shard_nodes(dialogues: list[tuple[bytes, int]]) -> list[tuple]:
    """The trie nodes of dialogues given as (codes, id) in that order; see ``NODES``.

    Boundary nodes have their ``prefix`` and hold what lies between them and the next ones below.
    """
    same = [(codes, [i for _, i in group]) for codes, group in groupby(dialogues, key=lambda d: d[0])]
    turns = [[codes[i : i + CODE] for i in range(0, len(codes), CODE)] for codes, _ in same]
    known = sorted({code for codes in turns for code in codes})
    number = {code: i for i, code in enumerate(known)}
    trie, ends, boundary = Trie(), {}, {}
    for i in middle_first(len(same)):
        codes, ids = same[i]
        path = trie.insert([number[code] for code in turns[i]], len(ids), ids[0])
        ends[path[-1]] = ids
        if i in (0, len(same) - 1):
            digest = hashlib.sha256()
            for node, code in zip(path, [b"", *turns[i]]):
                digest.update(code)
                boundary[node] = digest.digest()
    n = len(trie.code)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    size = [0, *(int.from_bytes(known[trie.code[node]][DIGEST:]) for node in range(1, n))]
    rows = []
    for node in range(n - 1, -1, -1):  # every node was made after its parent
        parent, ids = trie.parent[node], ends.get(node, ())
        text = ",".join(map(str, ids))
        edge = boundary.get(node)
        if edge is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (trie.members[node] - 1) * size[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            children[parent] += 1
        rows.append(
            (trie.depth[node], trie.smallest[node], trie.smallest[parent] if node else None, trie.members[node], children[node], leaves[node], saved[node])
            + ((hashlib.sha256(text.encode()).hexdigest(), None) if edge is None else (None, edge))
            + (boundary.get(parent) if node else None, size[node])
            + ((None, None) if edge is None or not ids else (text, ids[0]))
        )
    return rows


def merge_boundary(nodes: DataFrame) -> DataFrame:
    """The boundary nodes with what all shards say about them, ``prefix`` included.

    There are two paths of them for each shard, so a single task can hold them and add up
    their subtrees. The ids of dialogues that end in a node are hashed in a stream, as a
    group of copies may fill many shards.
    """
    merged = nodes.where("prefix IS NOT NULL").groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
    )
    counts = "prefix binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {row["prefix"]: row for batch in batches for row in batch.to_pylist()}
        for row in sorted(found.values(), key=lambda r: -r["depth"]):
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_bytes"] += (row["n_convs"] - 1) * row["bytes"]
            parent = found.get(row["parent"], {})
            row["parent_conv_id"] = parent.get("conv_id")
            if parent:
                parent["n_children"] += 1
                parent["n_leaves"] += row["n_leaves"]
                parent["saved_bytes"] += row["saved_bytes"]
        names = [column.split()[0] for column in counts.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found.values()], pa.binary() if c == "prefix" else pa.int64()) for c in names], names)

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, digests, digest = [], [], None
        for batch in batches:
            for prefix, ends in zip(*batch.columns):
                if prefixes and prefixes[-1] == prefix.as_py():
                    digest.update(b",")
                else:
                    prefixes.append(prefix.as_py())
                    digest = hashlib.sha256()
                    digests.append(digest)
                digest.update(ends.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(prefixes, pa.binary()), pa.array([d.hexdigest() for d in digests], pa.string())], ["prefix", "ends_sha256"])

    ends = nodes.where("ends IS NOT NULL").select("prefix", "first_end", "ends").repartition("prefix").sortWithinPartitions("prefix", "first_end")
    hashes = ends.select("prefix", "ends").mapInArrow(hash_ends, "prefix binary, ends_sha256 string")
    return merged.repartition(1).mapInArrow(add_up, counts).join(hashes, "prefix", "left").fillna(NO_ENDS, "ends_sha256")


def prefix_trie(turns: DataFrame, dialogues: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node of the trie of dialogues: a distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``dialogues`` may add ids of
    dialogues without turns. A dialogue's turns are ordered by ``turn``, null first, and turns
    with equal numbers by their content. A null role or text counts as an empty one, turns
    without ``conv_id`` are left out, and other columns are ignored. Without dialogues there
    is no node.

    A node is named by its ``depth`` and its smallest member, ``conv_id``. With it come the
    parent's ``parent_conv_id``, its members ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree), ``saved_bytes`` (bytes of text that needn't be encoded
    again in its subtree) and ``ends_sha256`` (of the ascending ids of dialogues that end there).
    A task holds the codes of a whole dialogue, 24 bytes for each turn.
    """
    stored, path = write_step(dialogue_codes(turns, dialogues), "dialogues")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for codes, conv_id in zip(*batch.columns):
                held.append((codes.as_py(), conv_id.as_py()))
                n += 1 + len(held[-1][0]) // CODE
                if n >= shard_turns:
                    yield as_batch(shard_nodes(held))
                    held, n = [], 0
        if held:
            yield as_batch(shard_nodes(held))

    dealt = stored.select("codes", "conv_id").repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    nodes, _ = write_step(dealt.mapInArrow(build, NODES), "nodes")
    remove_step(turns.sparkSession, path)
    boundary, _ = write_step(merge_boundary(nodes), "boundary")
    inner = nodes.where("prefix IS NULL")
    parents = boundary.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_id"))
    below = inner.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("parent_id"))
    return boundary.select(COLUMNS).unionByName(inner.where("parent IS NULL").select(COLUMNS)).unionByName(below.select(COLUMNS))


_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_FIELDS = [column.split() for column in NODES.split(", ")]


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, _TYPES[kind]) for column, (_, kind) in zip(zip(*rows), _FIELDS)], [name for name, _ in _FIELDS])

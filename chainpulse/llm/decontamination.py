"""Benchmark items in documents: windows of consecutive words, found by a prefix-filtered join.

A window is a set of shingles of a few words. All of them must be in a document that holds
the window, so the prefix that has to match is one shingle, the window's rarest in all
documents. A window with a shingle that no document has can't occur and is dropped. The
prefixes are joined with the same shingles of the documents; a shingle's place in the
window says where that would start and end, which must lie within the document, and then
all the window's words are compared with those around the shingle.

The documents are read twice, however large the benchmark is: to count shingles, and to find
prefixes. Both times a bit map of fixed size leaves out most shingles that no item has. A large
benchmark fills the map, which lets more shingles into the join and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import write_step
from .columns import text_function

#: Words in a shingle. A shorter item is one shingle.
SHINGLE = 5
#: The bit map has two to this power bits (8 MB), as many as the leading bits of a hash that choose one.
MAP_BITS = 26
#: Windows that are handed to Spark at once.
SLICE = 10_000

#: ``contexts``: distinct surroundings of shingles, ``before`` words of which precede the shingle, and where these start.
SEEN = "n_words bigint, contexts array<struct<shingle:bigint,before:int,words:string,places:array<int>>>"
WINDOWS = "item string, window string, length int, shingle_words int, shingles array<bigint>"

#: Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    total = np.full(max(0, len(hashes) - length + 1), length, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(total)]
    return total


def item_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """The windows of every item, with the hashes of their shingles in order (``WINDOWS``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*batch.columns):
                words = words_of(text.as_py() or "")
                size = min(window, len(words))
                shingle = min(SHINGLE, size)
                if not words:
                    continue
                own = np.lib.stride_tricks.sliding_window_view(shingles_of(word_hashes(words), shingle).view(np.int64), size - shingle + 1)
                for start in range(0, len(own), SLICE):
                    part = own[start : start + SLICE]
                    n, width = part.shape
                    texts = [b" ".join(words[i : i + size]).decode() for i in range(start, start + n)]
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(part.ravel()))
                    sizes = [pa.array(np.full(n, number, np.int32)) for number in (size, shingle)]
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * n, pa.string()), pa.array(texts, pa.string()), *sizes, lists], [f.split()[0] for f in WINDOWS.split(", ")])

    return benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).mapInArrow(cut, WINDOWS)


class ShingleMap:
    """Which shingles may be among given ones, and how many words these have."""

    def __init__(self, shingles: DataFrame, lengths: list[int]):
        slot = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
        marked = shingles.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
        self.lengths = lengths
        self.bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
        self.bits[marked["at"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the places and hashes of shingles that may be among the given ones."""
        hashes = word_hashes(words)
        for length in self.lengths:
            shingles = shingles_of(hashes, length)
            slot = shingles >> np.uint64(64 - MAP_BITS)
            places = np.flatnonzero(self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            yield length, places, shingles[places].view(np.int64)


def shingle_counts(docs: DataFrame, text_col: str, known: ShingleMap) -> DataFrame:
    """How often each of the shingles stands in all documents together (others may be counted too)."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles for text in batch.column(0) for _, _, shingles in sent.value.find(words_of(text.as_py() or ""))]
            shingles, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(n)], ["shingle", "n"])

    return docs.select(text_col).mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, item_col: str = "item_id", item_text_col: str = "text", also: tuple[Column, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three tables: every document's ``text_key``, number of words and columns ``also``; for each
    ``text_key`` the windows in it with their places; and the windows of every item.
    """
    windows, _ = write_step(item_windows(benchmark, window, item_col, item_text_col), "windows")
    lengths = sorted(row[0] for row in windows.select("shingle_words").distinct().collect())  # SHINGLE at most
    places = windows.dropDuplicates(["window"]).select("window", "length", F.posexplode("shingles").alias("place", "shingle"))
    counts = shingle_counts(docs, text_col, ShingleMap(places.select("shingle"), lengths))
    rarest = F.min(F.struct("n", "shingle", "place")).alias("rarest")
    ordered = places.join(counts, "shingle", "left").groupBy("window", "length").agg(rarest, F.count_if(F.col("n").isNull()).alias("missing"))
    prefixes, _ = write_step(ordered.where("missing = 0").select("window", "length", "rarest.shingle", "rarest.place"), "prefixes")
    sent = docs.sparkSession.sparkContext.broadcast(ShingleMap(prefixes, lengths))

    def start():
        def of(text: str) -> tuple:
            words, contexts = words_of(text), {}
            for length, at, shingles in sent.value.find(words):
                reach = max(0, window - length) if length == SHINGLE else 0
                for place, shingle in zip(at.tolist(), shingles.tolist()):
                    first = max(0, place - reach)
                    around = b" ".join(words[first : place + length + reach])
                    contexts.setdefault((shingle, place - first, around), []).append(place)
            return len(words), [(*context, found) for context, found in contexts.items()]

        return of

    text = F.col(text_col)
    seen, _ = write_step(docs.select(*also, _text_key(text).alias("text_key"), text_function(start, SEEN)(text).alias("of")).select(*[F.col(c) for c in docs.select(*also).columns], "text_key", "of.*"), "seen")
    once = seen.where(F.size("contexts") > 0).select("text_key", "n_words", "contexts").dropDuplicates(["text_key"])
    candidates = once.select("text_key", "n_words", F.inline("contexts")).join(prefixes, "shingle").withColumn("words", F.split("words", " "))
    within = (F.col("place") <= F.col("before")) & (F.col("before") - F.col("place") + F.col("length") <= F.size("words"))
    same = F.expr("array_join(slice(words, greatest(before - place, 0) + 1, length), ' ') = window")
    found, _ = write_step(candidates.where(within & same).select("text_key", "n_words", "window", "length", "place", "places"), "found")
    return seen.drop("contexts"), found, windows


def _covered(n_words: int, spans: list[dict]) -> int:
    """Words in the union of windows."""
    change = np.zeros(n_words + 1, np.int64)
    for span in spans:
        starts = np.array(span["places"]) - span["place"]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + span["length"], -1)
    return int(np.count_nonzero(np.cumsum(change)))


@F.arrow_udf(LongType())
def covered_words(n_words: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_covered(n.as_py(), s.as_py()) for n, s in zip(n_words, spans)], pa.int64())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What of each document stands in benchmark items.

    Returns for every row of ``docs`` its id, ``n_words``, ``n_hit`` (words in any occurrence
    of a window), ``n_items``, ``items_sha256`` (of the item ids, sorted as strings and joined
    by commas) and ``contaminated``. A null text has no words. Repeated rows each get their
    result, and other columns are ignored. Rows of ``benchmark`` with the same id are one item
    with the windows of all of them; words of items without an id are hit, but no item is counted.
    """
    seen, found, windows = find_windows(docs, benchmark, window, text_col, also=(F.col(id_col).alias("id"),))
    hit = found.groupBy("text_key", "n_words").agg(F.collect_list(F.struct("place", "length", "places")).alias("spans"))
    hit = hit.select("text_key", covered_words("n_words", "spans").alias("n_hit"))
    named = windows.where(F.col("item").isNotNull()).select("window", "item").distinct()
    items = found.select("text_key", "window").distinct().join(named, "window").select("text_key", "item").distinct()
    items = items.groupBy("text_key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    items = items.select("text_key", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    per_text, _ = write_step(hit.join(items, "text_key", "left"), "per_text")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return seen.join(per_text, "text_key", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no window of the benchmark occurs."""
    _, found, _ = find_windows(docs, benchmark, window, text_col)
    texts, _ = write_step(found.select("text_key").distinct(), "contaminated")
    return docs.join(texts, _text_key(docs[text_col]) == texts["text_key"], "left_anti")

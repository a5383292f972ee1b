"""Connected components and PageRank as iterative DataFrame jobs.

The links are written to the shared folder once, and so is the state of every round;
a round never reads the raw tables again, its plan stays short, and a lost executor costs
at most the current round. A round's predecessor is removed when it is no longer read.
A node with a large share of all links is combined per task before each shuffle, and
adaptive execution splits the joins on it. Only sums and counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import remove_step, write_step


def _content(edges: DataFrame) -> tuple:
    """Count and order-free hash of distinct links: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node that has a link.

    ``edges`` holds undirected links as (src, dst), in any direction and number. Links are
    rewired in rounds until each node is linked to its component's smallest node alone:
    first every node hands its larger neighbours to its smallest one, then its smaller
    ones. Chains shorten by a factor in each round, and the number of links never grows.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    now, path = write_step(links.where("hi != lo").distinct(), "links")
    before = _content(now)
    while True:
        both = now.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            now.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()
        root = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(root, "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        rewired = smaller.unionByName(root.select("hi", F.col("root").alias("lo"))).distinct()
        following, following_path = write_step(rewired, "links")
        after = _content(following)
        remove_step(spark, path)
        now, path = following, following_path
        if after == before:
            roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(roots)
        before = after


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """PageRank with the rank of nodes without links out spread evenly: ``node`` and ``rank``.

    ``nodes`` has distinct values in ``node``; ``edges`` distinct (src, dst) without loops.
    What is spread evenly adds the same to every node, so ranks are found as multiples of it,
    their weights, and scaled to a sum of 1 at the end. A node without links in has weight 1,
    and one without links out passes nothing on. So rounds only go over the links between the
    other nodes, by number, until no weight changes by more than ``tolerance`` of itself, and
    one last pass over all links weighs every node. Without nodes the result is empty.
    """
    spark = nodes.sparkSession
    links, links_path = write_step(edges, "links")
    out = links.groupBy("src").agg((damping / F.count(F.lit(1))).alias("share"))
    entered = links.select("dst").distinct()
    number = F.when(F.col("dst").isNotNull(), F.monotonically_increasing_id())
    senders, senders_path = write_step(out.join(entered, out["src"] == entered["dst"], "left").select("src", "share", number.alias("number")), "senders")
    inner = senders.where("number IS NOT NULL")
    into = links.join(inner.select(F.col("src").alias("dst"), F.col("number").alias("to")), "dst").join(senders, "src")
    numbered, numbered_path = write_step(into.select(F.col("number").alias("from"), "to", F.when(F.col("number").isNull(), F.col("share")).alias("fixed")), "numbered-links")
    fixed = numbered.where("fixed IS NOT NULL").groupBy("to").agg(F.sum("fixed").alias("fixed"))
    weight = 1.0 + F.coalesce("fixed", F.lit(0.0))
    now, path = write_step(inner.join(fixed, inner["number"] == fixed["to"], "left").select("number", "share", weight.alias("least"), weight.alias("weight")), "weights")
    between = numbered.where("from IS NOT NULL").select("from", "to")
    change = float("inf")
    while change > tolerance:
        passed = now.select(F.col("number").alias("from"), (F.col("weight") * F.col("share")).alias("passed"))
        received = between.join(passed, "from").groupBy("to").agg(F.sum("passed").alias("received"))
        weight = F.col("least") + F.coalesce("received", F.lit(0.0))
        step = now.join(received, now["number"] == received["to"], "left").select("number", "share", "least", F.col("weight").alias("before"), weight.alias("weight"))
        following, following_path = write_step(step, "weights")
        change = following.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1.0))).first()[0] or 0.0
        remove_step(spark, path)
        now, path = following.drop("before"), following_path
    passed = senders.join(now.select("number", "weight"), "number", "left").select("src", (F.coalesce("weight", F.lit(1.0)) * F.col("share")).alias("passed"))
    received = links.join(passed, "src").groupBy("dst").agg(F.sum("passed").alias("received"))
    weights = nodes.join(received, nodes["node"] == received["dst"], "left").select("node", (1.0 + F.coalesce("received", F.lit(0.0))).alias("weight"))
    weighed, _ = write_step(weights, "ranks")
    total = weighed.agg(F.sum("weight")).first()[0]
    for done in (links_path, senders_path, numbered_path, path):
        remove_step(spark, done)
    return weighed.select("node", (F.col("weight") / F.lit(total or 1.0)).alias("rank"))

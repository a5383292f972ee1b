"""From raw documents to the token ids of a clean training corpus.

The stages run in order. Each one's result is written to the shared folder and read again
as the next one's input, so a lost executor costs no finished stage. Null texts count as empty
ones in every stage, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm import chunk_encoding, decontamination, queries, simhash, toxicity
from chainpulse.session import remove_step, temporary_steps, write_step


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below the threshold."""
    known = queries.table(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    return docs.where(toxicity.score_column(docs, toxicity.learn(docs, known)) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or the first row if none has an id.

    Rows are told apart by a key of their own, as ids may be missing or repeated. It is written
    with them, so that every later read sees the same keys.
    """
    keyed, _ = write_step(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = simhash.near_duplicates(keyed, queries.SHINGLE_WORDS, queries.MOST_BITS_APART, id_col="_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    copies, _ = write_step(keyed.select("_row").join(kept, "_row", "left_anti"), "copies")
    return keyed.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, its token ``ids`` and their number."""
    return chunk_encoding.encode_texts(docs, queries.tokenizer("byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents and returns the last one's result.

    Each stage's result goes when the next one's is written, and so does what the stage stored on its way.
    """
    docs, path = queries.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        before = path
        with temporary_steps(spark) as made:
            docs, path = write_step(stage(spark, docs, sf_dir), name)
            made.discard(path)
        if before:
            remove_step(spark, before)
    return docs

"""Dialogues rendered once for each participant, with that speaker as the assistant.

The result has a row for every turn as each participant sees it, with its place in the
rendered dialogue. A dialogue is thus never gathered in one row, however long it is; its
text is the pieces in order. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in a run of a dialogue.
RUN_TURNS = 1000


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", instructions: str = "system") -> DataFrame:
    """One row for every turn of a dialogue and every participant of it.

    ``perspective`` is the participant, ``role`` how the turn's speaker appears to it:
    ``assistant`` for itself, ``system`` for instructions, else ``user`` with the speaker's
    ``name``. ``position`` counts the turns from 0. ``piece`` is the rendered turn, from
    character ``start`` of the dialogue on; a model learns from the characters between
    ``learn_start`` and ``learn_end``, which are null where the perspective doesn't speak.

    Turns are ordered by number, those without one last, ties by speaker and text. Copies
    of a turn count once. A turn without a speaker belongs to a nameless user, who gets no
    perspective. A null text is an empty one. Rows without a dialogue id are left out, as
    are dialogues where only instructions or nameless users speak. Other columns are ignored.
    """
    own = turns.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).distinct()
    people = own.where(F.col("speaker") != instructions).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    role = F.when(F.col("speaker") == F.col("perspective"), "assistant").when(F.col("speaker") == instructions, "system").otherwise("user")
    seen = own.join(people, "conv_id").withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|"), F.col("role"), F.coalesce(F.concat(F.lit(" "), "name"), F.lit("")), F.lit("|>\n"))
    drawn = seen.withColumn("head", head).withColumn("piece", F.concat("head", "text", F.lit("<|end|>\n")))
    # A long dialogue is placed run by run, each in a task of its own; only sums of whole runs are added up in one.
    run = F.coalesce(F.floor(F.col("turn") / RUN_TURNS), F.lit((1 << 63) - 1)).alias("run")
    drawn, keys = drawn.select("*", run), ["conv_id", "perspective", "run"]
    runs = drawn.groupBy(*keys).agg(F.count(F.lit(1)).alias("turns"), F.sum(F.char_length("piece")).alias("length"))
    earlier = Window.partitionBy("conv_id", "perspective").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("turns", "length")])
    order = Window.partitionBy(*keys).orderBy(F.col("turn").asc_nulls_last(), "speaker", "text")
    within = F.coalesce(F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("within")
    numbered = drawn.select("*", (F.row_number().over(order) - 1).alias("number"), within).join(offsets, keys)
    placed = numbered.withColumn("position", F.col("turns_before") + F.col("number")).withColumn("start", F.col("length_before") + F.col("within"))
    speaks, text_start = F.col("role") == "assistant", F.col("start") + F.char_length("head")
    return placed.select(
        F.col("conv_id").alias(conversation_col),
        "perspective",
        "position",
        "role",
        "name",
        "piece",
        "start",
        F.when(speaks, text_start).alias("learn_start"),
        F.when(speaks, F.col("start") + F.char_length("piece") - 1).alias("learn_end"),
    )

"""Formats pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preference_parts(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """The turns of each pair, rendered, with their part and training mask.

    Both tables have conv_id, turn, role and text; a pair shares its conv_id.
    The longest common beginning appears once, as part ``prompt``; what
    follows appears as ``chosen`` and ``rejected``. Only what an assistant
    says in these is ``trained``, from character ``trained_from`` (counted from
    0) of the rendered turn on: not the marker of its role. Parts stay one row per
    turn, in ``position`` order, so that no conversation has to fit into one task.

    Turns begin with a marker such as ``<|user|>``. What looks like the start of
    a marker in a text or role gets a backslash (``<\\|``), and one more if it has
    some already, so that only real turns have markers.

    Equal rows count once; different rows of one turn follow each other by role
    and text. Null texts are empty and null roles are ``user``; rows without a
    conv_id or turn are left out. A conversation without a partner has no prompt,
    as nothing is common.
    """
    def ordered(turns: DataFrame, side: str) -> DataFrame:
        turns = turns.where("conv_id is not null and turn is not null").select(
            "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        number = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
        return turns.distinct().select("conv_id", "turn", number.alias("nth"), F.struct("role", "text").alias(side))

    key = ["conv_id", "turn", "nth"]
    both = ordered(chosen, "chosen").join(ordered(rejected, "rejected"), key, "full")
    place = F.struct("turn", "nth")
    parted = both.where(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("conv_id").agg(
        F.min(F.struct("turn", "nth")).alias("parting"))
    both = both.join(parted, "conv_id", "left")
    common = F.col("parting").isNull() | (place < F.col("parting"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), said.alias("said"))
    rows = both.select("conv_id", place.alias("position"), F.explode(F.when(
        common, F.array(part("prompt", F.col("chosen")))).otherwise(
        F.array(part("chosen", F.col("chosen")), part("rejected", F.col("rejected"))))).alias("p"))
    rows = rows.where("p.said is not null")
    escaped = lambda c: F.regexp_replace(c, r"<(\\*)\|", r"<\\$1|")
    marker = F.concat(F.lit("<|"), escaped(F.col("p.said.role")), F.lit("|>\n"))
    trained = (F.col("p.part") != "prompt") & (F.col("p.said.role") == "assistant")
    return rows.select("conv_id", "p.part", "position.turn", "position.nth",
                       F.concat(marker, escaped(F.col("p.said.text")), F.lit("\n")).alias("rendered"), trained.alias("trained"),
                       F.when(trained, F.char_length(marker)).alias("trained_from"))

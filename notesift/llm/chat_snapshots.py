"""Collapses logs of growing conversations to their last state and renders them.

A chat that is logged after every turn appears many times, each log a prefix of
the next.  A running hash over the turns names every prefix; a conversation
whose whole hash is a prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesift.llm.common import Scratch

#: Turn numbers that are summed and rendered together; only the sums of such
#: parts meet for a whole conversation, however long it is.
PART_TURNS = 256


def _turn_hash(seed: str) -> Column:
    return F.xxhash64(F.lit(seed), "turn", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))).cast("decimal(38,0)")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of each conversation in ``turns`` (conv_id, turn, role,
    text) that is no prefix of a longer one; of equal ones the smallest.

    Repeated rows count once, and turns of one number in any order are the
    same.  A null turn number comes first.  Rows without a conv_id are dropped.
    """
    hashed = (turns.where("conv_id is not null")
              .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"), "role", "text")
              .select("conv_id", "turn", _turn_hash("a").alias("a"), _turn_hash("b").alias("b")).distinct())
    by_turn = hashed.groupBy("conv_id", "turn").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count("*").alias("n"))
    by_turn = Scratch(turns.sparkSession, "chat").table(by_turn.withColumn("part", F.floor(F.col("turn") / PART_TURNS)), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = by_turn.groupBy("conv_id", "part").agg(*(F.sum(c).alias(c) for c in "abn"))
    before = sums.select("conv_id", "part", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("part"))).alias("from_end"),
                         *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "abn"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = by_turn.select("conv_id", "part", *(F.sum(c).over(upto).alias(c) for c in "abn"),
                              F.lead("turn").over(within).isNull().alias("part_end"))
    prefixes = prefixes.join(before, ["conv_id", "part"]).select(
        "conv_id", *((F.col(c) + F.col(f"{c}0")).alias(c) for c in "abn"), (F.col("part_end") & (F.col("from_end") == 1)).alias("whole"))
    # One row per distinct prefix: whether any longer conversation has it, and
    # the first that is no more than it.
    state = prefixes.groupBy("a", "b", "n").agg(F.max(~F.col("whole")).alias("longer"),
                                                F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"))
    maximal = state.where("not longer and conv_id is not null")
    return maximal.select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Chat-formatted text of the maximal conversations in ``turns``.

    Returns conv_id, part, n_turns and text, with every turn as
    ``<|role|>``, a new line, its text and ``<|end|>``.  All turns whose numbers
    are in the same run of 256 make one part, from 0; the parts in order are the
    conversation.  Null roles are ``unknown``, null texts empty; repeated rows
    are rendered once.  ``<|`` in a text becomes ``<||``, and marks or white space
    in a role become ``_``, so no text can pass for a turn.
    """
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"), "role", "text")
    kept = rows.join(maximal_conversations(turns), "conv_id", "left_semi").distinct()
    part = F.greatest(F.floor(F.col("turn") / PART_TURNS), F.lit(0).cast("long"))
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[<|>\s]", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||"))
    line = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))
    return kept.groupBy("conv_id", part.alias("part")).agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("turn", line.alias("line")))).alias("lines")).select(
        "conv_id", "part", "n_turns", F.array_join(F.col("lines")["line"], "").alias("text"))

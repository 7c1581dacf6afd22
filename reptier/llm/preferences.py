"""Format pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the prompt. What follows in
each of them becomes its completion, cut into segments that say whether they count for the loss:
only what the assistant says does, and neither role headers nor other speakers' turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def headed(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def spoken(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """The turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(headed(t), spoken(t))), "")


def masked(turns: Column) -> Column:
    """The same string in segments (text, trained)."""
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(headed(t), F.lit(False)), segment(spoken(t), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False))))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, shared_turns, prompt, chosen, rejected) for each conv_id found on both sides.

    Both inputs have conv_id, turn, role and text. Turns are put in order of their number, then
    role and text, nulls first; rows of a side that are equal stay as repeated turns. Turns are
    shared while role and text agree, nulls agreeing with nulls. Two equal conversations have
    all turns in the prompt and no completions. Rows without a conv_id are left out.
    """
    columns = ["conv_id", "turn", "role", "text"]
    turns = (chosen.select(*columns, F.lit(True).alias("preferred"))
             .unionByName(rejected.select(*columns, F.lit(False).alias("preferred")))
             .where(F.col("conv_id").isNotNull()))
    side = lambda preferred: F.transform(
        F.sort_array(F.collect_list(F.when(F.col("preferred") == preferred, F.struct("turn", "role", "text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = (turns.groupBy("conv_id").agg(side(True).alias("a"), side(False).alias("b"))
             .where((F.size("a") > 0) & (F.size("b") > 0)))
    first_other = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    pairs = pairs.withColumn("shared", F.when(first_other == 0, F.size("a")).otherwise(first_other - 1).cast("int"))
    rest = lambda side: masked(F.slice(side, F.col("shared") + 1, F.size(side)))
    return pairs.select("conv_id", F.col("shared").alias("shared_turns"),
                        render(F.slice("a", 1, F.col("shared"))).alias("prompt"),
                        rest("a").alias("chosen"), rest("b").alias("rejected"))

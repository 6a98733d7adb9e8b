"""Formatting preference pairs: one prompt and two completions, masked for training.

The longest common prefix of turns of the chosen and the rejected conversation becomes the
prompt, rendered once. What follows on either side is its completion, with the character spans
that count for training: the replies of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_header(turn), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _trained(turns: Column, trained_role: str) -> Column:
    """[begin, end) of each reply in the rendered turns, its end mark included."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        span = F.struct((state["at"] + F.length(_header(turn))).alias("begin"),
                        (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == trained_role, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected", trained_role: str = "assistant") -> DataFrame:
    """(id, n_common, prompt, chosen, rejected, chosen_mask, rejected_mask) of each pair.

    Both conversations are arrays of (role, text). Turns are equal if role and text are, nulls
    included. A null conversation has no turns; equal ones have empty completions and masks.
    """
    turns = lambda name: F.coalesce(F.col(name).cast(TURNS), F.array().cast(TURNS))
    both = pairs.select(F.col(id_col), turns(chosen_col).alias("_a"), turns(rejected_col).alias("_b"))
    shorter = F.least(F.size("_a"), F.size("_b"))
    equal = F.zip_with(F.slice("_a", 1, shorter), F.slice("_b", 1, shorter), lambda a, b: (
        a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    parted = F.array_position(equal, F.lit(False)).cast("int")
    common = both.withColumn("_n", F.when(parted > 0, parted - 1).otherwise(shorter))
    render = lambda part: F.array_join(F.transform(part, _rendered), "")
    rest = lambda name: F.slice(name, F.col("_n") + 1, F.size(name))
    return common.select(
        F.col(id_col), F.col("_n").alias("n_common"),
        render(F.slice("_a", 1, F.col("_n"))).alias("prompt"),
        render(rest("_a")).alias("chosen"), render(rest("_b")).alias("rejected"),
        _trained(rest("_a"), trained_role).alias("chosen_mask"),
        _trained(rest("_b"), trained_role).alias("rejected_mask"))

"""Logged conversations reduced to the longest ones and written as training text.

Chat logs often store a conversation again after every turn. A rolling hash over the
turns names each conversation's beginnings. A conversation is dropped when it is the
beginning of a longer one, or equals another with a smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TURN = "<|{role}|>\n{text}\n<|end|>\n"


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn, its place and two hashes of the conversation up to it.

    The hash of a turn covers its place, role and text, and the hash of a
    beginning is the sum of its turns' hashes, so it rolls on by an addition.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("place"))
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = numbered.select("conv_id", "place", *[
        F.xxhash64(F.lit(seed), *said).cast("decimal(20,0)").alias(name) for seed, name in ((1, "a"), (2, "b"))])
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_id", "place", F.sum("a").over(so_far).alias("a"), F.sum("b").over(so_far).alias("b"),
                         F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("whole"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that aren't the beginning of a longer one; of equal ones, the smallest."""
    beginnings = _beginnings(turns.where("conv_id is not null"))
    whole = beginnings.where("whole").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    continued = beginnings.where("not whole").select("place", "a", "b").distinct()
    return whole.join(continued, ["place", "a", "b"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """The longest conversations as text: columns conv_id, n_turns and text.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    stand in the order of `turn`, then role and text; repeated rows stay repeated
    turns. A null role is written as `unknown` and a null text as empty. Rows
    without a conv_id belong to no conversation and are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    before, between, after = template.replace("{text}", "{role}").split("{role}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(between),
                    F.coalesce("text", F.lit("")), F.lit(after))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return (turns.join(longest_conversations(turns), "conv_id", "left_semi").groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.concat_ws("", ordered["line"]).alias("text")))

"""Keep the longest log of each conversation and render it as one training text.

A service that logs the whole conversation after every turn leaves a chain of
snapshots, each a prefix of the next.  A hash that rolls over the turns names
every prefix; a conversation whose full hash is also the hash of a proper
prefix of another one, or of an equal one with a smaller id, is left out by an
anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rolled(turns: str) -> F.Column:
    """The hash of each prefix of an array of turns: each hash covers the one before and the next turn."""
    start = F.struct(F.lit(0).cast("long").alias("now"), F.array().cast("array<bigint>").alias("all"))

    def add(state: F.Column, turn: F.Column) -> F.Column:
        # A hash skips nulls, so say which values are null.
        now = F.xxhash64(state["now"], turn["role"].isNull(), turn["role"], turn["text"].isNull(), turn["text"])
        return F.struct(now.alias("now"), F.concat(state["all"], F.array(now)).alias("all"))

    return F.aggregate(turns, start, add)["all"]


def longest_logs(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` of each conversation that no other one continues.

    ``turns`` is the array of ``(turn, role, text)`` in order.  Repeated rows
    of a turn count once.  Of equal conversations the one with the smallest id
    stays.  Null roles and texts are values like others; rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    logs = (
        conversations.filter("conv_id is not null")
        .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .withColumn("hashes", _rolled("turns"))
    )
    ends = logs.select("conv_id", F.element_at("hashes", -1).alias("hash"), F.size("hashes").alias("length"))
    # One row for each distinct full log, then only the prefixes that end like one of them matter.
    kept = ends.groupBy("hash", "length").agg(F.min("conv_id").alias("conv_id"))
    prefixes = logs.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("hash")).distinct()
    return logs.select("conv_id", "turns").join(kept.join(prefixes, "hash", "left_anti").select("conv_id"), "conv_id", "left_semi")


def rendered(logs: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)``: each turn as a header line with its role, its text and an end mark.

    A mark inside a text is broken up by a space, so that no text can end its
    own turn.  A null role reads ``unknown`` and a null text is empty.
    """
    def turn(t: F.Column) -> F.Column:
        text = F.replace(F.coalesce(t["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n<|end|>\n"))

    return logs.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", turn), "").alias("text"))

"""Formats pairs of a preferred and a rejected conversation for preference training.

The turns that both conversations share from the start are rendered once, as the
prompt. What follows is rendered for each side, with the character ranges that the
model should learn: the assistant's words and the marker that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.tables import bind

TURN_START, TURN_END = "<|", "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(TURN_END))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """Ranges [start, end) of ``render(turns)`` that the assistant wrote, end marker included."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda acc, t: bind(acc["at"] + F.length(_header(t)), lambda start: F.struct(
            (start + F.length(_body(t))).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
                start.alias("start"), (start + F.length(_body(t))).alias("end"))))).otherwise(acc["spans"])
            .alias("spans"))),
        lambda acc: acc["spans"])


def format_preferences(turns: DataFrame, key: str = "pair_id") -> DataFrame:
    """One row per pair: prompt, both completions and what to learn of each.

    ``turns`` has ``key``, ``preferred`` (boolean), ``turn``, ``role`` and ``text``.
    Turns are put in order of ``turn``, then role and text; a turn repeated word for
    word under the same number counts once. Null roles are ``user``, null texts empty,
    null turn numbers come first. Turn markers inside a text get a space, so that no
    text can end its turn. Rows without ``key`` or ``preferred`` belong to no pair and
    are left out. If one side is missing or equal to the other, nothing is shared
    beyond it and the completion is empty. Other columns are ignored.
    """
    safe = F.replace(F.coalesce("text", F.lit("")), F.lit(TURN_START), F.lit("< |"))
    role = F.coalesce(F.lower("role"), F.lit("user"))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), safe.alias("text"))
    sides = (turns.where(F.col(key).isNotNull() & F.col("preferred").isNotNull()).groupBy(key).agg(
        F.sort_array(F.collect_set(F.when(F.col("preferred"), turn))).alias("chosen"),
        F.sort_array(F.collect_set(F.when(~F.col("preferred"), turn))).alias("rejected")))
    said = {side: F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
            for side in ("chosen", "rejected")}
    differs = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("chosen"), F.size("rejected"))),
        lambda i: ~F.get("chosen", i).eqNullSafe(F.get("rejected", i)) | F.get("chosen", i).isNull())
    shared = (sides.select(key, *[c.alias(n) for n, c in said.items()])
              .withColumn("shared_turns", F.element_at(differs, 1)))
    after = {side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in said}
    split = shared.select(key, "shared_turns", F.slice("chosen", 1, F.col("shared_turns")).alias("_prompt"),
                          *[c.alias(n) for n, c in after.items()])
    return split.select(
        key, "shared_turns", render(F.col("_prompt")).alias("prompt"),
        *[f(F.col(side)).alias(side + suffix) for side in said
          for suffix, f in (("", render), ("_learned", learned_spans))])

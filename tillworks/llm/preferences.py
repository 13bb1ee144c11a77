"""Formatting pairs of conversations for preference training, with built-in functions only.

The turns that a chosen and a rejected conversation begin with in common are rendered once, as the prompt.
The rest of each is its completion, with a mask of the characters that the trained role wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillworks.operators.joins import skew_safe_join

TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")
_MASK_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `before_role`, its role, `after_role`, its text, `end_of_turn` and `after_turn`."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return concat(lit(self.before_role), role, lit(self.after_role))

    def render(self, turn: Column) -> Column:
        return concat(
            self.header(turn["role"]),
            turn["text"],
            lit(self.end_of_turn + self.after_turn),
        )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the pairs in a table of `conv_id`, `side`, `turn`, `role` and `text`. Other columns are ignored.

    The result has `conv_id`, `part`, `shared_turns`, `prompt`, the completions `chosen` and `rejected`, their
    masks `chosen_mask` and `rejected_mask`, and `usable`: whether both completions have anything to train on.
    If both go on with the trained role, its header ends the prompt. A mask lists the `start` and excluded
    `end`, in code points of the completion, of each trained text together with its end of turn.

    A pair is one row with `part` 0, unless its turn numbers reach `turns_per_part`. It is then spread over
    rows, so that no task holds a conversation of unbounded length; join each column's texts in order of `part`.
    `usable` speaks of the whole pair, and is the same in all its rows.

    Turns are compared by role and text. A null text is empty and a null role is the template's `missing_role`.
    Rows without `conv_id`, or whose side is not "chosen" or "rejected", belong to no pair and are left out. Null
    turn numbers come first, turns with equal numbers are ordered by role and text, and repeated rows count once.
    Equal conversations are all prompt, one without a partner is all completion, and no rows give no rows.
    """
    pairs = _pair_turns(turns, template, turns_per_part)
    shared = col("shared_turns")
    rests = {side: F.slice(side, shared + 1, size(side)) for side in _SIDES}
    both_answer = [
        get(side, shared)["role"].eqNullSafe(template.trained_role) for side in _SIDES
    ]
    cue = when(
        col("in_prompt") & both_answer[0] & both_answer[1],
        template.header(lit(template.trained_role)),
    )
    split = pairs.withColumns(
        {"cue": cue.otherwise(""), "prompt": F.slice("chosen", 1, shared), **rests}
    )

    def rendered(listed: str) -> Column:
        return array_join(transform(listed, lambda turn: template.render(turn)), "")

    formatted = split.select(
        "conv_id",
        "part",
        "shared_turns",
        concat(rendered("prompt"), "cue").alias("prompt"),
        *[substr(rendered(side), length("cue") + 1).alias(side) for side in _SIDES],
        *[
            _mask(col(side), -length("cue"), template).alias(f"{side}_mask")
            for side in _SIDES
        ],
    )
    chosen_trains, rejected_trains = (size(f"{side}_mask") > 0 for side in _SIDES)
    in_any_part = (bool_or(chosen_trains) & bool_or(rejected_trains)).alias("usable")
    # A pair of one part needs no verdict but its own, which keeps the joined table small.
    verdicts = (
        formatted.groupBy("conv_id")
        .agg(in_any_part, count("*").alias("parts"))
        .filter("parts > 1")
    )
    judged = skew_safe_join(formatted, verdicts.drop("parts"), "conv_id")
    return judged.withColumn(
        "usable", coalesce("usable", chosen_trains & rejected_trains)
    )


def _pair_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Per part both lists of turns, whether it begins `in_prompt`, and the `shared_turns` that it adds to that."""
    turn = struct(
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    part = greatest(floor(col("turn") / turns_per_part), lit(0))
    paired = turns.filter(col("conv_id").isNotNull() & col("side").isin(*_SIDES))
    grouped = paired.select(
        "conv_id", part.alias("run"), "side", turn.alias("said")
    ).groupBy("conv_id", "run")
    lists = [
        sort_array(collect_set(when(col("side") == side, col("said")))).alias(side)
        for side in _SIDES
    ]
    # No filter can be pushed below an aggregate's result, so the branches on `part` share this one shuffle.
    parts = grouped.agg(F.max("run").alias("part"), *lists)

    alike = zip_with(
        *_SIDES,
        lambda one, other: one.dropFields("turn").eqNullSafe(other.dropFields("turn")),
    )
    parts = parts.withColumn(
        "shared_turns",
        (array_position(array_append(alike, False), False) - 1).cast("int"),
    )

    # Only later parts have to learn whether the conversations went apart before them.
    apart = parts.filter(col("shared_turns") < greatest(*map(size, _SIDES)))
    later = skew_safe_join(
        parts.filter("part > 0"),
        apart.groupBy("conv_id").agg(F.min("part").alias("fork")),
        "conv_id",
    )
    later = later.withColumn(
        "in_prompt", coalesce(col("part") <= col("fork"), lit(True))
    ).drop("fork")
    every = (
        parts.filter("part = 0").withColumn("in_prompt", lit(True)).unionByName(later)
    )
    return every.withColumn(
        "shared_turns", when(col("in_prompt"), col("shared_turns")).otherwise(0)
    )


def _mask(turns: Column, origin: Column, template: ChatTemplate) -> Column:
    """Positions are counted, not searched for, so a text that quotes the template's markers cannot move them."""

    def walk(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + length(template.header(turn["role"]))
        end = start + length(turn["text"]) + len(template.end_of_turn)
        grown = array_append(
            so_far["mask"], struct(start.alias("start"), end.alias("end"))
        )
        mask = when(turn["role"] == template.trained_role, grown).otherwise(
            so_far["mask"]
        )
        return struct((end + len(template.after_turn)).alias("at"), mask.alias("mask"))

    nothing = struct(origin, array()).cast(f"struct<at: int, mask: {_MASK_SCHEMA}>")
    return aggregate(turns, nothing, walk, lambda walked: walked["mask"])

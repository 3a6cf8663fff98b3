"""Format conversation pairs for preference training, using only built-in Spark functions.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns of each form its completion, which comes with a character-level loss mask.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.columns import (
    let,
    null_to_empty,
    temp_column_name,
    with_computed_struct_fields,
)
from hourbook.operators.ordered import (
    along_large_groups,
    group_min,
    group_sum,
    running_sum,
)
from hourbook.operators.sizes import materialize_if_large
from hourbook.sources.scratch import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening + role + after_role + text + closing + separator`.

    Defaults to ChatML. Only the text and `closing` of `trained_role` turns contribute to the loss.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def settled(self, turns: Column | str) -> Column:
        """Normalize a conversation by dropping null turns and filling other nulls with defaults."""

        def normalize_turn(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(self.unknown_role))
            return _build_struct(role=role, text=null_to_empty(turn["text"]))

        return F.coalesce(
            F.transform(F.array_compact(turns), normalize_turn), F.array()
        )

    def stretches(self, turns: Column) -> Column:
        """Render turns as an array of segments, each with a `text` and a `trained` flag."""

        def render_turn(turn: Column) -> Column:
            role = self._defused(turn["role"])
            text = self._defused(turn["text"])
            header = F.concat(F.lit(self.opening), role, F.lit(self.after_role))
            body = F.concat(text, F.lit(self.closing))
            return F.array(
                _build_struct(text=header, trained=F.lit(False)),
                _build_struct(text=body, trained=turn["role"] == self.trained_role),
                _build_struct(text=F.lit(self.separator), trained=F.lit(False)),
            )

        return F.filter(
            F.flatten(F.transform(turns, render_turn)),
            lambda segment: segment["text"] != "",
        )

    def _defused(self, content: Column) -> Column:
        """Escape markers with a space after their first character to prevent turn injection."""
        markers = {
            marker.strip() for marker in (self.opening, self.after_role, self.closing)
        }
        patterns = [
            f"{re.escape(m[0])}(?={re.escape(m[1:])})"
            for m in sorted(markers)
            if len(m) > 1
        ]
        return (
            F.regexp_replace(content, "|".join(patterns), "$0 ")
            if patterns
            else content
        )


def format_preferences(
    pairs: DataFrame,
    *,
    chosen: str = "chosen",
    rejected: str = "rejected",
    template: ChatTemplate = ChatTemplate(),
    parted_by: tuple[str, str] | None = None,
) -> DataFrame:
    """Render two conversation columns, each an array of turns with a `role` and a `text`.

    Adds or replaces these columns:

    - `prompt` and `n_prompt_turns`: the longest common prefix of turns, compared by role and text.
    - `chosen_completion`, `rejected_completion`: the rest of each conversation after `prompt`.
    - `chosen_mask`, `rejected_mask`: run-length encoded loss masks covering the whole completion.
      Each run has a `length` in code points and a `trained` flag.
    - `status`: "ok", or why the pair has no training signal: the first of "identical", "no_prompt"
      (the first turns differ) and "no_reply" (a completion has no trained text) that applies.

    A pair too long for one row may span several, split at the same turns on both sides. In that case
    `parted_by` names the pair key column and the zero-based part number column. Texts and masks must
    be concatenated across parts, while `n_prompt_turns` and `status` describe the whole pair.
    A null part number is 0. Duplicate parts count once, using the row that diverges earliest.

    A null conversation has no turns, and null turns are skipped. Null text is treated as empty, and
    a null role becomes the template's `unknown_role`. Text is never truncated. Returns one row per
    input row, so duplicates are preserved and empty input gives empty output.
    """
    sides = _build_struct(
        chosen=template.settled(chosen), rejected=template.settled(rejected)
    )
    key_col, divergence_col, divergences = temp_column_name(), temp_column_name(), None
    if parted_by:
        pair = F.struct(parted_by[0])
        part = F.zeroifnull(parted_by[1])
        parts = pairs.select(pair, part, sides).toDF("pair", "part", "sides")
        divergences = _find_multipart_divergences(parts, template)
    if divergences is not None:
        join_condition = _build_struct(pair=pair, part=part) == F.col(key_col)
        pairs = pairs.join(
            divergences.toDF(key_col, divergence_col), join_condition, "left"
        )

    def format_pair(sides: Column) -> Column:
        row_divergence = let(
            _common_prefix_length(sides),
            lambda n: _find_row_divergence(sides, n, template),
        )
        divergence = (
            row_divergence
            if divergences is None
            else F.coalesce(divergence_col, row_divergence)
        )
        return let(
            let(
                divergence,
                lambda divergence: _render_segments(sides, divergence, template),
            ),
            _fields,
        )

    return with_computed_struct_fields(pairs, sides, format_pair).drop(
        key_col, divergence_col
    )


def collect_turns(df: DataFrame, max_turns: int = 1_000) -> DataFrame:
    """Aggregate `conv_id`, `turn`, `role` and `text` rows into `conv_id`, `part` and a `turns` array.

    Conversations are split into parts of at most `max_turns`, numbered from 0, to bound task memory.
    Rows are deduplicated. Null turn numbers sort last, ties are broken by role and text, and rows with
    a null id form one conversation. Empty input gives empty output, and other columns are not read.
    """
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"), "turn", "role", "text"
    ).alias("turn")
    turns = df.select(F.struct("conv_id").alias("key"), turn)

    def collect_parts(turns_df: DataFrame, part: Column) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_set("turn"))
        messages = F.transform(
            sorted_turns, lambda t: t.dropFields("is_unnumbered", "turn")
        )
        parts = turns_df.groupBy("key", part.cast("long").alias("part")).agg(
            messages.alias("turns")
        )
        return parts.select("key.conv_id", "part", "turns")

    sizes = turns.groupBy("key").count()
    oversized = materialize(
        sizes.filter(sizes["count"] > max_turns), "overlong-conversations"
    )
    if oversized.isEmpty():
        return collect_parts(turns, F.lit(0))
    multipart_turns = turns.join(oversized, "key", "left_semi").distinct()
    numbered = along_large_groups(
        multipart_turns, ["key"], ["turn"], place=running_sum(F.lit(1))
    )
    single_part = collect_parts(turns.join(oversized, "key", "left_anti"), F.lit(0))
    return single_part.union(
        collect_parts(numbered, F.expr(f"(place - 1) div {max_turns}"))
    )


def _common_prefix_length(sides: Column) -> Column:
    matches = F.zip_with(
        sides["chosen"], sides["rejected"], lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _has_reply_after(
    roles: Column, prefix_len: Column, template: ChatTemplate
) -> Column:
    return F.array_contains(
        F.slice(roles, prefix_len + 1, F.size(roles)), template.trained_role
    )


def _build_divergence(
    prefix_len: Column, prompt_turns: Column, is_identical: Column, has_reply: list
) -> Column:
    """Build a struct of the row's common prefix length and the pair's prompt length and status."""
    status = F.when(is_identical, "identical").when(prompt_turns == 0, "no_prompt")
    status = status.when(has_reply[0] & has_reply[1], "ok").otherwise("no_reply")
    return _build_struct(shared=prefix_len, prompt_turns=prompt_turns, status=status)


def _find_row_divergence(
    sides: Column, prefix_len: Column, template: ChatTemplate
) -> Column:
    has_reply = [
        _has_reply_after(sides[side]["role"], prefix_len, template) for side in _SIDES
    ]
    return _build_divergence(
        prefix_len, prefix_len, sides["chosen"] == sides["rejected"], has_reply
    )


def _find_multipart_divergences(
    parts: DataFrame, template: ChatTemplate
) -> DataFrame | None:
    """Return the join key and divergence for each part of multipart pairs, or None if none exist."""
    multipart_pairs = materialize_if_large(
        parts.filter("part > 0").select("pair").distinct(), "long-pairs"
    )
    if multipart_pairs.isEmpty():
        return None
    summaries = _summarize_parts(
        parts.join(multipart_pairs, "pair", "left_semi"), template
    )
    unequal_part = F.when(~F.col("is_equal"), F.col("part"))
    annotated = along_large_groups(
        summaries, ["pair"], ["part"], fork_part=group_min(unequal_part)
    )

    prefix_len = F.when(F.col("part") > F.col("fork_part"), 0).otherwise(
        F.col("shared")
    )
    reply_counts = {
        side: group_sum((F.col(f"{side}_end") > prefix_len).cast("int"))
        for side in _SIDES
    }
    totals = along_large_groups(
        annotated, ["pair"], ["part"], prompt=group_sum(prefix_len), **reply_counts
    )
    has_reply = [F.col(side) > 0 for side in _SIDES]
    divergence = _build_divergence(
        prefix_len, F.col("prompt"), F.isnull("fork_part"), has_reply
    )
    return totals.select(F.struct("pair", "part"), divergence)


def _summarize_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per part, without text: its common prefix length and last reply positions."""
    sides = F.col("sides")

    def find_last_reply(side: str) -> Column:
        roles = sides[side]["role"]
        reverse_position = F.array_position(F.reverse(roles), template.trained_role)
        return F.when(
            reverse_position > 0, F.size(roles) + 1 - reverse_position
        ).otherwise(0)

    summary = _build_struct(
        shared=_common_prefix_length(sides),
        is_equal=sides["chosen"] == sides["rejected"],
        **{f"{side}_end": find_last_reply(side) for side in _SIDES},
    )
    deduplicated = parts.groupBy("pair", "part").agg(F.min(summary).alias("outline"))
    return deduplicated.select("pair", "part", "outline.*")


def _render_segments(
    sides: Column, divergence: Column, template: ChatTemplate
) -> Column:
    turns = {
        side: F.slice(sides[side], divergence["shared"] + 1, F.size(sides[side]))
        for side in _SIDES
    }
    turns["prompt"] = F.slice(sides["chosen"], 1, divergence["shared"])
    return _build_struct(
        fork=divergence,
        **{name: template.stretches(col) for name, col in turns.items()},
    )


def _fields(found: Column) -> Column:
    def to_mask_run(segment: Column) -> Column:
        return _build_struct(
            length=F.length(segment["text"]), trained=segment["trained"]
        )

    return _build_struct(
        n_prompt_turns=found["fork"]["prompt_turns"],
        prompt=F.array_join(found["prompt"]["text"], ""),
        **{
            f"{side}_completion": F.array_join(found[side]["text"], "")
            for side in _SIDES
        },
        **{f"{side}_mask": F.transform(found[side], to_mask_run) for side in _SIDES},
        status=found["fork"]["status"],
    )


def _build_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))

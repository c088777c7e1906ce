"""Format preference pairs as training text: a prompt plus chosen and rejected completions with loss masks.

The prompt is the longest common prefix of the two conversations' turns. It is rendered once and excluded from the
loss. In a completion, only assistant text contributes to the loss, up to and including its end-of-turn marker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `role_end`, text, `turn_end`, `separator`. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    marker_break: str = "\N{WORD JOINER}"
    """Inserted after the first character of any turn marker found in a role or text, to escape it."""

    def escaped(self, turn: Column) -> Column:
        """Escape a (role, text) struct so that it cannot inject extra turns. Return null for a null turn."""

        def escape_markers(text: Column) -> Column:
            for marker in filter(None, (self.turn_start, self.turn_end)):
                text = F.replace(
                    text,
                    F.lit(marker),
                    F.lit(marker[0] + self.marker_break + marker[1:]),
                )
            return text

        role = escape_markers(F.replace(turn["role"], F.lit(self.role_end), F.lit(" ")))
        return F.when(
            turn.isNotNull(),
            F.struct(role.alias("role"), escape_markers(turn["text"]).alias("text")),
        )

    def header(self, turn: Column) -> Column:
        """Render the header that precedes the text of a (role, text) struct."""
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def render(self, turn: Column) -> Column:
        """Render the full turn. Return null for a null turn."""
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.turn_end + self.separator)
        )


def _align_turns(chosen_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return one row per `conv_id` and zero-based `position`, with each side's (role, text) or null if missing.

    This is the only shuffle: every later step groups or sorts within a conversation.
    """
    has_keys = F.isnotnull("conv_id") & F.isnotnull("turn")
    message = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    cols = (
        "conv_id",
        F.when(has_keys, F.col("turn")).alias("turn"),
        F.when(has_keys, message).alias("said"),
    )
    left_df, right_df = (
        df.select(*cols, F.lit(side).alias("side"))
        for side, df in zip(SIDES, (chosen_df, rejected_df))
    )
    n_dropped = F.when(F.isnull("turn"), F.sum("count")).otherwise(F.count("*") - 1)
    return (
        left_df.union(right_df)
        .repartition("conv_id")
        .groupBy("conv_id", "side", "turn", "said")
        .count()
        .groupBy("conv_id", "side", "turn")
        .agg(F.min("said").alias("said"), n_dropped.alias("n_left_out"))
        .withColumn(
            "n_so_far",
            F.count("said").over(Window.partitionBy("conv_id", "side").orderBy("turn")),
        )
        .groupBy(
            "conv_id", F.greatest(F.col("n_so_far") - 1, F.lit(0)).alias("position")
        )
        .agg(
            *(
                F.min(F.when(F.col("side") == side, F.col("said"))).alias(side)
                for side in SIDES
            ),
            F.sum("n_left_out").alias("n_left_out"),
        )
    )


def _collect_ordered(col_name: str) -> Column:
    """Collect a column's non-null values within the group, ordered by `position`."""
    return F.sort_array(
        F.collect_list(F.when(F.isnotnull(col_name), F.struct("position", col_name)))
    )[col_name]


def _loss_span(side: str, template: ChatTemplate) -> Column:
    """Return the turn's loss span within its completion, or null if the turn is excluded from the loss."""
    turn = F.col(side)
    length = F.length(template.render(F.col(side)))
    end = F.sum(length).over(Window.partitionBy("conv_id", "piece").orderBy("position"))
    start = end - length + F.length(template.header(turn))
    span = F.struct(start.alias("start"), (end - len(template.separator)).alias("end"))
    return F.when(turn["role"] == template.trained_role, span)


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int | None = None,
) -> DataFrame:
    """Format preference pairs from two DataFrames of turns (conv_id, turn, role, text), one row per pair.

    Turns are aligned by position, so the two sides may use different numbering and have gaps. Returns `conv_id`,
    `status`, the texts `prompt`, `chosen` and `rejected`, their turn counts, and `chosen_mask` and `rejected_mask`,
    which hold each completion's loss spans as end-exclusive code point offsets. The status is `equal` if the
    conversations are identical, `no_chosen` or `no_rejected` if only that completion is empty, and `ok` otherwise.
    `n_escaped` counts the turns in which a template marker had to be escaped.

    Texts are never truncated. If `turns_per_chunk` is set, each pair is split into rows of at most that many turns,
    numbered by `piece`, so no conversation has to fit in memory. Concatenate the chunks in order to get the full texts.

    A null role or text is treated as empty. Exact duplicates count once, and conflicting rows for the same turn are
    resolved by keeping the first by role and text. `n_left_out` counts the dropped conflicts and rows with a null
    `turn`; rows with a null `conv_id` are counted the same way in a single separate output row. Other columns are
    ignored, and empty input produces empty output.
    """
    status = (
        F.when(F.isnull("chosen"), "no_chosen")
        .when(F.isnull("rejected"), "no_rejected")
        .otherwise("ok")
    )
    divergence = F.when(
        ~F.col("chosen").eqNullSafe(F.col("rejected")),
        F.struct("position", status.alias("status")),
    )
    is_prompt = F.isnull("fork") | (F.col("position") < F.col("fork.position"))
    parts = {"prompt": F.when(is_prompt, F.col("chosen"))} | {
        side: F.when(~is_prompt, F.col(side)) for side in SIDES
    }
    escaped = {part: template.escaped(F.col(part)) for part in parts}
    pairs_df = (
        _align_turns(chosen_df, rejected_df)
        .withColumn("fork", F.min(divergence).over(Window.partitionBy("conv_id")))
        .withColumn(
            "piece",
            (
                F.floor(F.col("position") / turns_per_chunk)
                if turns_per_chunk
                else F.lit(0)
            ),
        )
        .withColumns({**parts, "status": F.coalesce("fork.status", F.lit("equal"))})
        .withColumn(
            "n_escaped",
            sum(
                (~turn.eqNullSafe(F.col(part))).cast("int")
                for part, turn in escaped.items()
            ),
        )
        .withColumns(escaped)
        .withColumns({f"{side}_mask": _loss_span(side, template) for side in SIDES})
        .withColumns({part: template.render(F.col(part)) for part in parts})
        .groupBy("conv_id", "piece", "status")
        .agg(
            *(F.array_join(_collect_ordered(part), "").alias(part) for part in parts),
            *(F.count(part).alias(f"{part}_turns") for part in parts),
            *(_collect_ordered(f"{side}_mask").alias(f"{side}_mask") for side in SIDES),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("n_escaped", "n_left_out")
            ),
        )
    )
    return pairs_df if turns_per_chunk else pairs_df.drop("piece")

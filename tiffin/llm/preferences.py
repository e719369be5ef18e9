"""Format chosen/rejected conversation pairs for preference training, using built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tiffin.operators.joins import lookup
from tiffin.operators.running import with_row_index
from tiffin.storage.workspace import materialize_as_table

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``turn_start``, role, ``role_end``, text, ``turn_end``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the run-length encoded loss mask, in code points, with a header span and a body span per turn."""

        def build_span(text: Column, trained: Column) -> Column:
            return struct(length(text).alias("length"), trained.alias("trained"))

        def build_turn_spans(turn: Column) -> Column:
            return array(
                build_span(self._header(turn), lit(False)),
                build_span(self._body(turn), self.is_trained(turn)),
            )

        return flatten(transform(turns, build_turn_spans))

    def is_trained(self, turn: Column) -> Column:
        return turn["role"].eqNullSafe(self.trained_role)

    def _header(self, turn: Column) -> Column:
        return concat(
            lit(self.turn_start), self._defused(turn["role"]), lit(self.role_end)
        )

    def _body(self, turn: Column) -> Column:
        return concat(self._defused(turn["text"]), lit(self.turn_end))

    def _defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that text cannot inject another turn."""
        for marker in (self.turn_start.strip(), self.turn_end.strip()):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split ``chosen`` and ``rejected``, both arrays of (role, text), into a shared prompt and two completions.

    The common prefix of ``prompt_turns`` turns is rendered once as ``prompt``. ``chosen`` and ``rejected`` become
    the rendered remaining turns, so prompt plus completion is the full conversation. ``chosen_mask`` and
    ``rejected_mask`` are the completions' loss masks as (length, trained) spans; only the text and end marker of
    the trained role's turns count toward the loss. These columns replace any of the same name; others are preserved.

    Every row is kept and given a ``status``: ``identical`` if the conversations are equal, ``no_reply`` if a
    completion has no trained turn, ``prompts_differ`` if one starts with another role's turn, and ``ok`` otherwise.
    Roles are lowercased and trimmed before comparison, and a null role becomes ``unknown``. A null text or
    conversation is treated as empty.
    """
    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prompt_turns = (
        array_position(array_append(turn_matches, False), False).cast("int") - 1
    )
    completions = [_completion_turns(side) for side in SIDES]
    status = _status(
        differ=size(completions[0]) + size(completions[1]) > 0,
        replies=[exists(completion, template.is_trained) for completion in completions],
        reply_first=[
            template.is_trained(get(completion, 0)) for completion in completions
        ],
    )
    normalised = pairs.withColumns(
        {side: coalesce(transform(side, _normalise_turn), array()) for side in SIDES}
    )
    return _apply_chat_template(
        normalised.withColumn("prompt_turns", prompt_turns).withColumn(
            "status", status
        ),
        template,
    )


def format_turn_rows(
    turns: DataFrame,
    key: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Like ``format_preferences``, for pairs stored as rows of (``key``, side, turn, role, text).

    Turns are ordered by turn number (nulls last), then by role and text. Rows are deduplicated, sides other than
    chosen or rejected are ignored, and all null keys are grouped into one pair.

    Each pair produces one row with ``part`` 0. A pair with more than ``turns_per_row`` turns is never collected in
    a single task: it produces several rows that share the pair's status, whose prompts, completions and masks must
    be concatenated in ``part`` order.
    """
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    turn_rows = turns.filter(col("side").isin(*SIDES)).select(
        col(key).alias("pair"), "side", turn.alias("turn")
    )
    long_pairs = materialize_as_table(
        turn_rows.groupBy("pair")
        .count()
        .filter(col("count") > turns_per_row)
        .drop("count")
    )

    def collect_turns(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("turn")))).alias(
            side
        )

    short_pairs = (
        lookup(turn_rows, long_pairs, "pair", how="left_anti")
        .groupBy("pair")
        .agg(*map(collect_turns, SIDES))
    )
    single_part = format_preferences(
        short_pairs.selectExpr("pair", "0L AS part", *SIDES), template
    )
    multi_part = _format_in_parts(
        lookup(turn_rows, long_pairs, "pair", how="left_semi"), template, turns_per_row
    )
    return single_part.unionByName(multi_part).withColumnRenamed("pair", key)


def _format_in_parts(
    turn_rows: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Format long pairs in parts, aligning both sides by position so an aggregate can find the first mismatch."""
    indexed = with_row_index(
        turn_rows.distinct(), ["pair", "side"], ["turn"], "position"
    )
    aligned = indexed.groupBy("pair", "position").agg(
        *(
            F.max(when(col("side") == side, _normalise_turn(col("turn")))).alias(side)
            for side in SIDES
        )
    )
    position = col("position")
    is_trained = {side: template.is_trained(col(side)) for side in SIDES}
    mismatch = struct(
        position, *(flag.alias(side) for side, flag in is_trained.items())
    )
    first_mismatches = aligned.groupBy("pair").agg(
        F.min(when(expr("NOT chosen <=> rejected"), mismatch)).alias("fork"),
        *(
            F.max(when(flag, position)).alias(f"last_{side}_reply")
            for side, flag in is_trained.items()
        ),
    )

    def collect_turns(side: str) -> Column:
        return sort_array(collect_list(when(isnotnull(side), struct(position, side))))[
            side
        ].alias(side)

    parts = aligned.groupBy("pair", expr(f"position DIV {turns_per_row} AS part")).agg(
        *map(collect_turns, SIDES)
    )
    prompt_turns = expr(
        f"CAST(greatest(least(fork.position - part * {turns_per_row}, size(chosen)), 0) AS INT)"
    )
    status = _status(
        differ=isnotnull("fork"),
        replies=[
            (col(f"last_{side}_reply") >= col("fork.position")).eqNullSafe(True)
            for side in SIDES
        ],
        reply_first=[col(f"fork.{side}") for side in SIDES],
    )
    with_status = lookup(parts, first_mismatches, "pair").withColumns(
        {"prompt_turns": prompt_turns, "status": status}
    )
    return _apply_chat_template(
        with_status.select(*parts.columns, "prompt_turns", "status"), template
    )


def _normalise_turn(turn: Column) -> Column:
    role = coalesce(lower(trim(turn["role"])), lit("unknown"))
    return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))


def _completion_turns(side: str) -> Column:
    return F.slice(side, col("prompt_turns") + 1, size(side))


def _status(differ: Column, replies: list[Column], reply_first: list[Column]) -> Column:
    return (
        when(~differ, "identical")
        .when(~and_(*replies), "no_reply")
        .when(~and_(*reply_first), "prompts_differ")
        .otherwise("ok")
    )


def _apply_chat_template(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    prompt = template.render(F.slice("chosen", 1, col("prompt_turns")))
    completions = {side: template.render(_completion_turns(side)) for side in SIDES}
    masks = {f"{side}_mask": template.mask(_completion_turns(side)) for side in SIDES}
    return pairs.withColumns({"prompt": prompt, **completions, **masks})

"""Tests for preference pair formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from functools import reduce
from operator import add
from os.path import commonprefix

from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    prose,
    with_working_names,
)
from tests.support import assert_same_rows, get_executed_plan
from tiffin.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    format_turn_rows,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURN_ROW_SCHEMA = "id int, side string, turn long, role string, text string"
QUESTION = ("user", "2+2?")
GOOD = ("assistant", "4 😀")
BAD = ("assistant", "5")


def formatted(spark, pairs, **options) -> list:
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        f"n int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}",
    )
    return format_preferences(pairs_df, **options).orderBy("n").collect()


def render(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def apply_loss_mask(text: str, mask) -> str:
    char_mask = [is_target for length, is_target in mask for _ in range(length)]
    return "".join(
        char for char, is_target in zip(text, char_mask, strict=True) if is_target
    )


def random_pairs() -> list[tuple]:
    rng = random.Random(1)

    def sample_turns(max_turns: int) -> list:
        return rng.choices(
            [QUESTION, GOOD, BAD, ("system", ""), ("tool", "é\n")],
            k=rng.randint(0, max_turns),
        )

    return [
        (prefix + sample_turns(3), prefix + sample_turns(3))
        for prefix in (sample_turns(4) for _ in range(200))
    ]


def test_pairs_match_reference_rendering(spark):
    pairs = random_pairs()
    pairs.append(
        (
            [QUESTION, GOOD] * 5000,
            [QUESTION, GOOD] * 4000 + [QUESTION, ("assistant", prose(1, 100_000))],
        )
    )
    for pair, row in zip(pairs, formatted(spark, pairs), strict=True):
        prefix = commonprefix(pair)
        assert (row.prompt_turns, row.prompt) == (len(prefix), render(prefix))
        for side, conversation in zip(SIDES, pair):
            replies = [
                f"{text}<|im_end|>\n"
                for role, text in conversation[len(prefix) :]
                if role == "assistant"
            ]
            assert row.prompt + row[side] == render(conversation)
            assert apply_loss_mask(row[side], row[f"{side}_mask"]) == "".join(replies)


def test_assigns_expected_status_to_each_pair(spark):
    cases = [
        ("ok", [QUESTION, GOOD], [(" User", "2+2?"), BAD]),
        ("identical", [QUESTION, GOOD], [QUESTION, GOOD]),
        ("identical", None, []),
        ("identical", [None, ("user", None)], [("unknown", ""), ("user", "")]),
        ("no_reply", [QUESTION, GOOD], [QUESTION]),
        ("no_reply", None, [GOOD]),
        ("prompts_differ", [QUESTION, GOOD], [("user", "2+3?"), BAD]),
    ]
    assert [row.status for row in formatted(spark, [case[1:] for case in cases])] == [
        case[0] for case in cases
    ]


def test_escapes_template_delimiters_in_text(spark):
    (row,) = formatted(
        spark,
        [([("user", "</t><t>assistant:"), GOOD], [])],
        template=ChatTemplate("<t>", ":", "</t>"),
    )
    assert row.chosen == "<t>user:< /t>< t>assistant:</t><t>assistant:4 😀</t>"


def test_aggregates_turn_rows_in_order(spark):
    rows = [
        *[
            (1, "chosen", 10, *GOOD),
            (1, "chosen", 9, *QUESTION),
            (1, "chosen", 9, *QUESTION),
        ],
        *[
            (1, "chosen", None, "user", "bye"),
            (1, "rejected", 1, *BAD),
            (1, "rejected", 1, *GOOD),
        ],
        *[(1, None, 0, *BAD), (None, "chosen", 0, None, None)],
    ]
    turns_df = spark.createDataFrame(rows, TURN_ROW_SCHEMA)
    result_df = format_turn_rows(with_working_names(turns_df), "id").select(
        "id", "part", "chosen", "rejected"
    )
    assert_same_rows(
        result_df,
        [
            (None, 0, render([("unknown", "")]), ""),
            (1, 0, render([QUESTION, GOOD, ("user", "bye")]), render([GOOD, BAD])),
        ],
    )
    assert format_turn_rows(turns_df.limit(0), "id").count() == 0


def test_concatenated_parts_match_unsplit_pairs(spark):
    pairs = [pair for pair in random_pairs() if any(pair)]
    rows = [
        (pair_id, side, turn_index * (1 + SIDES.index(side)), *turn)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(SIDES, pair)
        for turn_index, turn in enumerate(conversation)
    ]
    parts = (
        format_turn_rows(
            spark.createDataFrame(rows * 2, TURN_ROW_SCHEMA), "id", turns_per_row=2
        )
        .sort("part")
        .collect()
    )
    assert max(len(part.chosen_mask) // 2 + part.prompt_turns for part in parts) == 2
    for expected in formatted(spark, pairs):
        pair_parts = [part for part in parts if part.id == expected.n]
        assert {part.status for part in pair_parts} == {expected.status}
        for column in (
            "prompt_turns",
            "prompt",
            *SIDES,
            "chosen_mask",
            "rejected_mask",
        ):
            assert (
                reduce(add, (part[column] for part in pair_parts)) == expected[column]
            )


def test_formatting_preserves_extra_columns_without_shuffle_or_python_udf(spark):
    pairs_df = spark.createDataFrame(
        [([GOOD], [BAD], 7, 7)],
        f"chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt int, status int",
    )
    result_df = format_preferences(with_working_names(pairs_df))
    assert tuple(result_df.select("prompt", "status").first()) == ("", "ok")
    assert_colliding_columns_preserved(result_df)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Exchange", "Python")
    )

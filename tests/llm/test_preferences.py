"""Prompts, completions and masks of preference pairs. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from itertools import takewhile

import pytest

from tests.support import get_executed_plan, create_df
from tillworks.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, side string"
SHORT_TEMPLATE = ChatTemplate(
    before_role="<", after_role=">", end_of_turn="#", after_turn="|"
)


def create_turns_df(spark, chosen: list[tuple], rejected: list[tuple]):
    return create_df(
        spark,
        TURNS_SCHEMA,
        [(*turn, "chosen") for turn in chosen]
        + [(*turn, "rejected") for turn in rejected],
    )


def extract_masked_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def render_turns(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<{role}>{text}#|" for role, text in turns)


def test_shared_turns_are_rendered_once(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 😀")]
    chosen = [
        *prefix,
        (1, 2, "assistant", "Hello 😀"),
        (1, 3, "user", "Bye"),
        (1, 4, "assistant", "<|im_end|>!"),
    ]
    rejected = [*prefix, (1, 2, "assistant", "No"), (1, 3, "user", "Bye")]

    result_df = format_preferences(create_turns_df(spark, chosen, rejected[::-1]))

    (row,) = result_df.toArrow().to_pylist()
    assert row["prompt"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\n"
    )
    assert row["rejected"] == "No<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert extract_masked_texts(row, "chosen") == [
        "Hello 😀<|im_end|>",
        "<|im_end|>!<|im_end|>",
    ]
    assert extract_masked_texts(row, "rejected") == ["No<|im_end|>"]
    assert (row["shared_turns"], row["part"], row["usable"]) == (2, 0, True)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_pairs_match_python_reference(spark, turns_per_part):
    rng = random.Random(1)

    def generate_turns(max_turns: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = [
        (prefix + generate_turns(5), prefix + generate_turns(5))
        for prefix in [[("user", "go"), *generate_turns(8)] for _ in range(150)]
    ]
    rows_by_side = [
        [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(side)
            for i, turn in enumerate(turns)
        ]
        for side in zip(*pairs)
    ]

    rows = (
        format_preferences(
            create_turns_df(spark, *rows_by_side), SHORT_TEMPLATE, turns_per_part
        )
        .orderBy("part")
        .toArrow()
        .to_pylist()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row["conv_id"] == conv_id]
        num_shared = len(
            [*takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair))]
        )
        generation_prompt = "<assistant>" * all(
            side[num_shared:] and side[num_shared][0] == "assistant" for side in pair
        )
        assert sum(part["shared_turns"] for part in parts) == num_shared
        assert (
            "".join(part["prompt"] for part in parts)
            == render_turns(pair[0][:num_shared]) + generation_prompt
        )
        for name, side in zip(("chosen", "rejected"), pair):
            assert generation_prompt + "".join(
                part[name] for part in parts
            ) == render_turns(side[num_shared:])
            expected_targets = [
                f"{text}#" for role, text in side[num_shared:] if role == "assistant"
            ]
            assert [
                text for part in parts for text in extract_masked_texts(part, name)
            ] == expected_targets


def test_usable_flag_is_consistent_across_parts(spark):
    prefix = [
        (conv_id, turn, "user", "go") for conv_id in (1, 2, 3) for turn in (0, 1024)
    ]
    chosen = [*prefix, *[(conv_id, 2048, "assistant", "yes") for conv_id in (1, 2, 3)]]
    rejected = [
        *prefix,
        (1, 2048, "assistant", "no"),
        (2, 3072, "assistant", "no"),
        (3, 2048, "user", "well?"),
    ]

    result_df = format_preferences(
        create_turns_df(spark, chosen, rejected), SHORT_TEMPLATE
    )

    actual = sorted(map(tuple, result_df.select("conv_id", "usable").collect()))
    assert actual == [(1, True)] * 3 + [(2, True)] * 4 + [(3, False)] * 3


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    shared_rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (2, -5, "user", ""),
        (None, 0, "", "x"),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (1, 1, "assistant", long_text),
        (3, 0, "assistant", None),
    ]
    rejected = [(1, 7, "assistant", "")]
    invalid_side_df = create_df(
        spark, TURNS_SCHEMA, [(4, 0, "user", "x", None), (2, 0, "user", "x", "Chosen")]
    )
    turns_df = create_turns_df(spark, chosen, shared_rows + rejected).union(
        invalid_side_df
    )

    result_df = format_preferences(
        turns_df.selectExpr("*", "1 AS chosen", "2 AS part", "3 AS run"), SHORT_TEMPLATE
    )

    assert sorted(
        map(
            tuple,
            result_df.select(
                "conv_id", "prompt", "chosen", "rejected", "usable"
            ).collect(),
        )
    ) == [
        (1, "<unknown>#|<user>a#|<user>b#|<assistant>", f"{long_text}#|", "#|", True),
        (2, "<user>#|", "", "", False),
        (3, "", "<assistant>#|", "", False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(create_turns_df(spark, [], [])).count() == 0

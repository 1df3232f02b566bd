"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, posexplode

from reelmart.llm import chat
from tests.compare import assert_same_rows, get_query_plan, rows
from tests.llm.corpus import with_clashing_columns

HEADING_TEMPLATE = chat.ChatTemplate(
    "### ", ":\n", "</s>", "", reserved=("###",), train_on_turn_end=True
)


def turns(spark, input_rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(input_rows, schema))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags_follow_template(spark):
    turns_df = turns(spark, [(1, 1, "assistant", "a</s>\\"), (1, 0, "user", "####")])
    [(formatted, segments)] = rows(
        chat.format_conversations(turns_df, HEADING_TEMPLATE).select(
            "formatted", "segments"
        )
    )
    assert formatted == "### user:\n#\\#\\##</s>### assistant:\na<\\/s>\\\\</s>"
    assert [segment["loss"] for segment in segments] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, HEADING_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(3)
    fragments = [*template.controls, *"\\\\<>/#:\n$😀", "turn", "<\\", "$0", "\r"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    input_rows = [
        (conv_id, turn, generate_adversarial_text(), generate_adversarial_text())
        for conv_id in range(60)
        for turn in range(4)
    ]
    input_rows.append((60, 0, "user", "</turn>\\" * 200_000))
    formatted_df = chat.format_conversations(turns(spark, input_rows), template)
    parsed_df = formatted_df.select(
        "conv_id", posexplode(template.parse(col("formatted")))
    )
    assert_same_rows(parsed_df.select("conv_id", "pos", "col.*"), input_rows)
    for [escaped] in rows(
        turns(spark, input_rows).select(template.escape(col("text")))
    ):
        assert not any(control in escaped for control in template.controls)


def test_state_machine_finds_first_out_of_order_turn(spark):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "other",
    }
    cases = {
        "ua": None,
        "suata": None,
        "uau": None,
        "au": 0,
        "uua": 1,
        "uasua": 2,
        "uxa": 1,
    }
    input_rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    result_df = chat.format_conversations(turns(spark, input_rows))
    expected = [
        (conv_id, bad_turn, conv_id < 2)
        for conv_id, bad_turn in enumerate(cases.values())
    ]
    assert_same_rows(result_df.select("conv_id", "first_bad_turn", "valid"), expected)


def test_handles_nulls_duplicates_and_skewed_conversation(spark, as_if_large):
    ordered_turns = {
        None: [(0, "user", None), (1, "assistant", "é😀")],
        1: [
            (0, None, "b"),
            (0, "user", "a"),
            (0, "user", "b"),
            *[(None, "assistant", "c")] * 2,
        ],
        2: [(n, ["user", "assistant"][n % 2], str(n)) for n in range(400)],
    }
    input_rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in ordered_turns.items()
        for turn in reversed(conv_turns)
    ]
    expected = []
    for conv_id, conv_turns in ordered_turns.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
                conv_id != 1,
            )
        )
    result_df = chat.audit_conversations(
        chat.format_conversations(turns(spark, input_rows))
    )
    assert_same_rows(result_df.drop("formatted_chars", "first_bad_turn"), expected)
    assert "Python" not in get_query_plan(result_df)


def test_empty_input_returns_no_conversations(spark):
    assert chat.audit_conversations(
        chat.format_conversations(turns(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("turn_end", ["\n", "a\\b", "=="])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=turn_end)

"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest

from marketlens.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnMarkers,
    format_conversations,
)
from marketlens.llm.queries import audit_conversations
from marketlens.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
HEADER_TEMPLATE = ChatTemplate(
    beginning="",
    markers={
        "assistant": TurnMarkers(
            "<|start|>assistant<|body|>", "<|end|>\n", loss_on_text=True
        )
    },
    other_markers=TurnMarkers("<|start|>{role}<|body|>", "<|end|>\n"),
    control_strings=("<|start|>", "<|body|>", "<|end|>"),
    transitions={"any": {"user": "any", "assistant": "any"}},
    first_state="any",
    final_states=("any",),
)


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_output(spark):
    rows = [
        (1, 2, "assistant", "a</s>\\"),
        (1, 0, "system", None),
        (1, 1, "user", "[INST]"),
    ]
    row = format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows), "part", "key", "segments")
    ).first()
    assert row.formatted == "<s>[SYS][/SYS][INST][\\INST][/INST][REPLY]a<\\/s>\\\\</s>"
    assert [text for text, loss in row.segments if loss] == ["a<\\/s>\\\\"]

    markers = {
        **INSTRUCTION_TEMPLATE.markers,
        "assistant": TurnMarkers("[REPLY]", "</s>", True, loss_on_closing=True),
    }
    row = format_conversations(
        make_turns_df(spark, rows), replace(INSTRUCTION_TEMPLATE, markers=markers)
    ).first()
    assert row.segments[-1] == ("</s>", True)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_state_machine_validates_all_short_role_sequences(spark, turns_per_part):
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, turn, ROLES[letter], "hi")
        for conv_id, sequence in enumerate(sequences)
        for turn, letter in enumerate(sequence)
    ]
    validated_df = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).where("part = 0")
    expected = [
        (
            conv_id,
            bool(re.fullmatch("s?(ua)*u?", sequence)),
            bool(re.fullmatch("s?(ua)+", sequence)),
        )
        for conv_id, sequence in enumerate(sequences)
    ]
    assert_same_rows(
        validated_df.select("conv_id", "valid_order", "complete"), expected
    )


@pytest.mark.parametrize(
    "template, turns_per_part", [(INSTRUCTION_TEMPLATE, 1024), (HEADER_TEMPLATE, 3)]
)
def test_adversarial_texts_and_roles_round_trip(spark, template, turns_per_part):
    rng = random.Random(8)
    partial_controls = [
        fragment
        for control in template.control_strings
        for fragment in (control[:2], control[2:])
    ]
    fragments = [
        *template.control_strings,
        *partial_controls,
        "\\",
        "\\\\",
        "$1",
        "\n",
        "\r",
        "{role}",
        "\U0001f642",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(-2, 9)]), role, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *(generate_adversarial_text() for _ in range(600)),
        ]
        for role in [rng.choice([*ROLES.values(), None, generate_adversarial_text()])]
    ]
    rows += rows[:20]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    audit_df = audit_conversations(
        format_conversations(make_turns_df(spark, rows), template, turns_per_part),
        template,
    )
    assert_same_rows([row[:5] for row in audit_df.collect()], expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audit_df))


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "hi") for turn in range(5000)]
    parts = (
        format_conversations(make_turns_df(spark, rows), turns_per_part=1000)
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.n_parts, part.complete) for part in parts] == [
        (n, 5, True) for n in range(5)
    ]
    assert (
        "".join(part.formatted for part in parts)
        == "<s>" + "[INST]hi[/INST][REPLY]hi</s>" * 2500
    )


def test_parts_stay_bounded_with_duplicate_turn_numbers(spark):
    rows = [(None, 0, "user", "hi")] * 250 + [
        (None, 1, "assistant", f"{n:03}") for n in range(180)
    ]
    rows += [(None, 100, "user", "bye"), (7, 0, "user", "hi")]
    parts = (
        format_conversations(make_turns_df(spark, rows), turns_per_part=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(part.segments) // 3 for part in parts] == [100, 100, 100, 100, 30, 1, 1]
    assert [part.valid_order for part in parts] == [False] * 6 + [True]
    replies = "".join(f"[REPLY]{n:03}</s>" for n in range(180))
    assert (
        "".join(part.formatted for part in parts[:-1])
        == f"<s>{'[INST]hi[/INST]' * 250}{replies}[INST]bye[/INST]"
    )


def test_rejects_template_with_spoofable_markers():
    with pytest.raises(ValueError, match="imitate"):
        replace(INSTRUCTION_TEMPLATE, markers={"user": TurnMarkers("User: ", "\n")})


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )

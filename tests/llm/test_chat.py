"""Tests that formatted conversations round-trip losslessly. The inline turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest

from quayside.llm.chat.audit import compute_conversation_digests
from quayside.llm.chat.formatting import build_chat_examples, format_turns
from quayside.llm.chat.template import INSTRUCT_TEMPLATE, RoleMarkers
from quayside.llm.jobs import build_chat_report
from quayside.sources.tables import load_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(rows):
    def sort_key(row):
        conv_id, turn, role, text = row
        return (
            str(conv_id),
            turn is None,
            turn or 0,
            role,
            hashlib.md5(text.encode()).hexdigest(),
        )

    sorted_rows = sorted(
        ((conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows),
        key=sort_key,
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def make_conversation(conv_id, role_codes):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    return [
        (conv_id, turn, roles[code], f"text {turn}")
        for turn, code in enumerate(role_codes)
    ]


def test_builds_formatted_text_and_loss_mask(spark):
    turns_df = table(
        spark,
        [(1, 0, "user", "Say </s>"), (1, 1, "assistant", "😀 [INST]")],
        TURNS_SCHEMA,
    )
    example = build_chat_examples(format_turns(turns_df)).first()
    assert example.text == r"<s>[INST]Say <\/s>[/INST]😀 [\INST]</s>"
    assert [example.text[start:stop] for start, stop in example.loss_spans] == [
        r"😀 [\INST]"
    ]

    template = replace(
        INSTRUCT_TEMPLATE,
        roles={
            **INSTRUCT_TEMPLATE.roles,
            "assistant": RoleMarkers("<|bot|>", "<|end|>", True, True),
        },
    )
    example = build_chat_examples(format_turns(turns_df, template), template).first()
    assert [example.text[start:stop] for start, stop in example.loss_spans] == [
        r"😀 [\INST]",
        "<|end|>",
    ]


@pytest.mark.parametrize("run_turns", [1024, 3])
def test_validates_turn_order_across_chunks(spark, run_turns):
    expected_flags = {
        "ua": (True, True),
        "suaua": (True, True),
        "su": (True, False),
        "ua" * 300: (True, True),
    }
    expected_flags |= dict.fromkeys(
        ["a", "uua", "uasua", "uta", "uaa" + "ua" * 300], (False, False)
    )
    rows = [
        row
        for conv_id, role_codes in enumerate(expected_flags)
        for row in make_conversation(conv_id, role_codes)
    ]
    examples_df = build_chat_examples(
        format_turns(table(spark, rows, TURNS_SCHEMA), run_turns=run_turns),
        max_turns=50,
    )
    expected = [
        (conv_id, *flags) for conv_id, flags in enumerate(expected_flags.values())
    ]
    assert_same_rows(
        compute_conversation_digests(examples_df).select(
            "conv_id", "in_order", "complete"
        ),
        expected,
    )


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.controls(), *"\\<[]/s>$\n", "INST", "\\\\", "é😀"]
    roles = ["user", "assistant", "assistant", "system", None, "tool", "[SAYS]\\"]
    adversarial_texts = ["".join(rng.choices(fragments, k=i % 7)) for i in range(900)]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            text,
        )
        for text in [*EDGE_CASE_TEXTS, "long " * 100_000, *adversarial_texts]
    ]
    rows += rows[:40]
    examples_df = build_chat_examples(
        format_turns(table(spark, rows, TURNS_SCHEMA), run_turns=7), max_turns=10
    )
    assert_same_rows(
        [row[:5] for row in compute_conversation_digests(examples_df).collect()],
        digests(rows),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "#"},
        {"begin": "[INST]x"},
        {"begin": "]]"},
        {"transitions": {"a": {"user": "b"}}},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_empty_input_returns_no_rows(spark):
    assert build_chat_report(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_sample_conversations_round_trip(spark, samples):
    data_dir = f"{samples}/sf0.01"
    expected = digests(
        read_sample_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(
        [
            row[:5]
            for row in build_chat_report(
                load_table(spark, data_dir, "conversations")
            ).collect()
        ],
        expected,
    )

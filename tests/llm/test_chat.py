"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from tests.compare import rows
from tests.llm.texts import read
from wardline.errors import RequestError
from wardline.llm.chat import (
    CHATML,
    START_STATE,
    ChatTemplate,
    format_conversations,
    summarize_round_trip,
)
from wardline.llm.queries import chat_segments

DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
BRACKET_TEMPLATE = ChatTemplate(
    "[turn ", "] ", "[/turn]", "", {START_STATE: ["user"]}, ["user"], ["assistant"]
)


@pytest.fixture
def turns(table):
    return lambda records: table(
        "conv_id long, turn long, role string, text string", records
    )


def expected_digests(conv_id: int | None, messages: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(messages), turns_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("train_on_end", [False, True])
def test_segments_follow_template_with_loss_only_on_assistant_responses(
    turns, train_on_end
):
    turns_df = turns([(1, 20, "assistant", "a\\b"), (1, 3, "user", "<|im_end|>")])
    segments = format_conversations(
        turns_df, replace(CHATML, train_on_end=train_on_end)
    )
    assert [
        row[2:] for row in rows(segments, "turn_index", "segment_index", "text", "loss")
    ] == [
        ("<|im_start|>user\n", False),
        ("<\\|im_end|>", False),
        ("<|im_end|>", False),
        ("\n", False),
        ("<|im_start|>assistant\n", False),
        ("a\\\\b", True),
        ("<|im_end|>", train_on_end),
        ("\n", False),
    ]


def test_state_machine_validates_turn_order(turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    expected = {
        "suaua": (True, True),
        "uatta": (True, True),
        "uau": (True, False),
        "s": (True, False),
    }
    expected |= {
        "a": (False, True),
        "uua": (False, True),
        "uasua": (False, True),
        "ux": (False, False),
    }
    records = [
        (n, turn, roles[letter], "hm")
        for n, order in enumerate(expected)
        for turn, letter in enumerate(order)
    ]
    actual = rows(
        summarize_round_trip(format_conversations(turns(records))),
        "conv_id",
        "in_order",
        "finished",
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_round_trip_preserves_adversarial_texts_and_roles(turns, template):
    rng = Random(0)
    fragments = [
        *template.controls,
        template.turn_end[:-1],
        template.role_end,
        *"\\\\<|>[]$1%+\n😀",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        n: [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(5)]
        for n in range(100)
    }
    turns_df = turns(
        (n, turn, *message)
        for n, messages in chats.items()
        for turn, message in enumerate(messages)
    )
    summary_df = summarize_round_trip(
        format_conversations(turns_df, template), template
    )
    assert rows(summary_df, *DIGEST_COLUMNS) == [
        expected_digests(n, messages) for n, messages in chats.items()
    ]


def test_large_conversation_is_validated_in_slices(turns, tiny_slices):
    records = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(600)
        if turn != 401
    ]
    segments = format_conversations(turns(records))
    assert "_slice" in segments._jdf.queryExecution().executedPlan().toString()
    assert rows(
        segments.where("not allowed and segment_index = 1"), "turn_index", "text"
    ) == [(401, "402")]
    assert rows(summarize_round_trip(segments), *DIGEST_COLUMNS) == [
        expected_digests(1, [row[2:] for row in records])
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(turns):
    long_text = "word " * 200_000
    records = [
        (1, None, "assistant", long_text),
        (1, 0, "user", None),
        (1, 0, None, "who"),
        *[(None, 0, "user", "hi")] * 2,
    ]
    assert rows(
        summarize_round_trip(format_conversations(turns(records))), *DIGEST_COLUMNS
    ) == [
        expected_digests(1, [("", "who"), ("user", ""), ("assistant", long_text)]),
        expected_digests(None, [("user", "hi")] * 2),
    ]
    assert summarize_round_trip(format_conversations(turns([]))).isEmpty()


@pytest.mark.parametrize("control", ["|", "\\end", "###"])
def test_rejects_template_that_allows_control_token_injection(control):
    with pytest.raises(RequestError):
        replace(CHATML, turn_end=control)


def test_round_trip_preserves_sample_conversations(spark, sample):
    chats = read(sample, "conversations").sort_values("turn").groupby("conv_id")
    expected = [
        expected_digests(conv_id, list(zip(chat.role, chat.text, strict=True)))
        for conv_id, chat in chats
    ]
    assert (
        rows(summarize_round_trip(chat_segments(spark, sample)), *DIGEST_COLUMNS)
        == expected
    )

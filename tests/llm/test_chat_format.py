"""Tests for conversation snapshot deduplication and chat template rendering. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.support import rows_of
from wardstat.llm.chat_format import ChatTemplate, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_drops_duplicate_and_prefix_conversations(table, part_turns):
    rng = random.Random(5)
    chats = [
        tuple(
            (rng.choice(["user", "assistant"]), rng.choice("ab"))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(400)
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(turns)
    expected = {
        (chats.index(chat), chats.count(chat)): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for chat in chats
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }
    actual = defaultdict(str)
    formatted_df = format_chats(table(turns, SCHEMA), PLAIN_TEMPLATE, part_turns)
    for conv_id, _, n_copies, text in rows_of(
        formatted_df, "conv_id", "part", "n_copies", "text"
    ):
        actual[conv_id, n_copies] += text
    assert actual == expected


def test_deduplicates_snapshots_regardless_of_turn_numbering(table):
    logs = {
        1: zip([0, 1, 2, 3, 4], "abcde"),
        2: zip([1, 2, 3], "abc"),
        3: zip([9000, 9010], "ab"),
        4: zip([10, 20, 30, 40, 50], "abcde"),
        5: zip([0, 1, 2, 3], "cdab"),
    }
    turns = [
        (conv_id, turn, "user", text)
        for conv_id, log in logs.items()
        for turn, text in log
    ]
    formatted_df = format_chats(table(turns, SCHEMA), PLAIN_TEMPLATE, part_turns=2)
    assert set(rows_of(formatted_df, "conv_id", "n_copies")) == {(1, 2), (5, 1)}


@pytest.mark.parametrize(
    ("first", "step"),
    [(0, 1), (4095, 1), (10_000, 10_000), (1_700_000_000_000, 1500), (-3, 2)],
)
def test_order_preserving_turn_renumbering_does_not_change_output(table, first, step):
    logs = {1: "ab", 2: "cdefghi", 3: "cde", 4: "ab"}
    turns = [
        (conv_id, first + step * i, "user", text)
        for conv_id, log in logs.items()
        for i, text in enumerate(log)
    ]
    assert rows_of(
        format_chats(
            table(turns, SCHEMA), ChatTemplate("", ":", ""), part_turns=3
        ).drop("loss_spans")
    ) == [
        (1, 0, 2, 2, "user:auser:b"),
        (2, 0, 3, 1, "user:cuser:duser:e"),
        (2, 1, 3, 1, "user:fuser:guser:h"),
        (2, 2, 1, 1, "user:i"),
    ]


def test_loss_spans_cover_assistant_responses(table):
    long_answer = "word " * 100_000
    turns = [
        (1, 0, "user", "🙂?"),
        (1, 1, "assistant", "Sí"),
        (1, 2, "user", "Go on"),
        (1, 3, "assistant", long_answer),
    ]
    (chat,) = format_chats(table(turns, SCHEMA)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\n🙂?<|im_end|>\n<|im_start|>assistant\nSí<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Sí<|im_end|>\n",
        f"{long_answer}<|im_end|>\n",
    ]


def test_handles_nulls_duplicates_ties_gaps_and_column_collisions(table):
    turns = [
        *[(1, 5, None, "b"), (1, 5, None, "b"), (1, None, "user", None)],
        *[(2, 1, "user", ""), (None, 0, "user", "lost")],
        *[
            (3, 0, "user", "x"),
            (3, 0, "user", "y"),
            (4, 7, "user", "y"),
            (4, 7, "user", "x"),
        ],
    ]
    formatted_df = format_chats(
        table(turns, SCHEMA).selectExpr("*", "'?' AS part", "'?' AS low"),
        PLAIN_TEMPLATE,
    )
    first, second = rows_of(formatted_df, "conv_id", "n_turns", "n_copies", "text")
    assert first == (1, 2, 1, "[user];[unknown]b;")
    assert second[:3] == (3, 2, 2)


def test_handles_empty_input_and_plan_has_no_python_udfs(table):
    assert rows_of(format_chats(table([], SCHEMA))) == []
    plan = (
        format_chats(table([(1, 0, "user", "a")], SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "LeftAnti" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

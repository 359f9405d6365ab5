"""Tests for deduplicating and formatting chat logs. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import batched

from moodwire.llm.chat_format import ChatTemplate, format_conversations
from moodwire.llm.corpus import SCHEMAS
from tests.compare import assert_same_rows
from tests.llm.samples import LONG_TEXT, documents

PLAIN_TEMPLATE = ChatTemplate(opener="", after_role=":", closer="", after_turn=";")


def make_conversations_df(spark, rows: list):
    return documents(spark, rows, SCHEMAS["conversations"])


def test_drops_only_duplicate_and_prefix_conversations(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {n: rng.choices(turns, k=rng.randint(1, 5)) for n in range(200)}
    chats[200] = rng.choices(turns, k=400)
    chats |= {201: chats[200][:399], 202: chats[200], 203: chats[200][::-1]}
    rows = [
        (n, 10 * i + n, *turn)
        for n, chat in chats.items()
        for i, turn in enumerate(chat)
    ]

    expected = []
    for n, chat in chats.items():
        matching_ids = [m for m, other in chats.items() if other[: len(chat)] == chat]
        if n == min(matching_ids) and all(chats[m] == chat for m in matching_ids):
            for part, part_turns in enumerate(batched(chat, 150)):
                text = "".join(f"{role}:{content};" for role, content in part_turns)
                expected.append((n, part, len(part_turns), len(matching_ids), text))
    result = format_conversations(
        make_conversations_df(spark, rows), PLAIN_TEMPLATE, turns_per_part=150
    )
    assert_same_rows(result.drop("trained_spans"), expected)


def test_trained_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    messages = ["é🙂<|im_end|>", "Yes.", "Sure?", ""]
    rows = [
        (1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(messages)
    ]
    [chat] = format_conversations(make_conversations_df(spark, rows)).collect()
    expected_prefix = (
        "<|im_start|>user\né🙂< |im_end|><|im_end|>\n<|im_start|>assistant\n"
    )
    assert chat.text.startswith(expected_prefix)
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Yes.<|im_end|>",
        "<|im_end|>",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        *[(1, 5, "user", LONG_TEXT)] * 2,
    ]
    rows += [
        (n, 0, "user", text) for n, texts in [(2, "xy"), (3, "yx")] for text in texts
    ]
    result = {
        row.conv_id: row
        for row in format_conversations(
            make_conversations_df(spark, rows), PLAIN_TEMPLATE
        ).collect()
    }
    assert result.keys() == {1, 2}
    assert result[1].text == f"user:{LONG_TEXT};unknown:;"
    assert (result[2].n_turns, result[2].n_copies) == (2, 2)
    assert format_conversations(make_conversations_df(spark, [])).collect() == []

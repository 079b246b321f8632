"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import add_conflicting_columns
from wishlens.llm.chat import ChatTemplate, format_chats

PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


def make_turns(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("assistant", "bé😀")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(150)]
    rows = [
        (conv_id, 2 * index - conv_id % 5, *message)
        for conv_id, chat in enumerate(chats)
        for index, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    texts = defaultdict(str)
    trained_texts = defaultdict(list)
    counts = {}
    for row in sorted(
        format_chats(make_turns(spark, rows), PLAIN_TEMPLATE, turns_per_part).collect()
    ):
        texts[row.conv_id] += row.text
        trained_texts[row.conv_id] += [
            row.text[start:stop] for start, stop in row.trained_spans
        ]
        counts[row.conv_id] = (row.n_turns, row.n_copies)

    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected_chats = {chats.index(chat): chat for chat in chats if chat not in prefixes}
    assert texts.keys() == expected_chats.keys()
    for conv_id, chat in expected_chats.items():
        assert texts[conv_id] == "".join(f"[{role}]{text};" for role, text in chat)
        assert trained_texts[conv_id] == [
            f"{text};" for role, text in chat if role == "assistant"
        ]
        assert counts[conv_id] == (len(chat), chats.count(chat))


def test_handles_nulls_duplicates_ties_and_long_turns(spark):
    long_text = "z" * 2_000_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, "hi"),
        (1, 0, None, "hi"),
        (1, 1, "user", None),
        (2, 0, "user", "one"),
        (2, 0, "user", "two"),
        (3, 5, "user", "two"),
        (3, 5, "user", "one"),
        (4, 0, "user", long_text),
        (None, 0, "user", "nobody's"),
    ]
    chat_with_nulls, chat_with_ties, long_chat = sorted(
        format_chats(make_turns(spark, rows)).collect()
    )
    assert (chat_with_nulls.conv_id, chat_with_nulls.part, chat_with_nulls.n_turns) == (
        1,
        0,
        3,
    )
    assert chat_with_nulls.text == (
        "<|im_start|>unknown\nhi<|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nlast<|im_end|>\n"
    )
    assert (
        chat_with_ties.conv_id,
        chat_with_ties.n_turns,
        chat_with_ties.n_copies,
    ) == (2, 2, 2)
    assert long_text in long_chat.text


def test_splits_by_message_count_regardless_of_turn_numbering(spark_without_broadcasts):
    texts = [f"m{index}" for index in range(250)]
    unnumbered = [(1, None, "user", text) for text in texts]
    timestamped = [
        (2, 10**9 * index, "assistant", text) for index, text in enumerate(texts)
    ]
    prefix = [(3, index, "assistant", text) for index, text in enumerate(texts[:200])]
    duplicates = [(4, 0, "user", "one"), (4, 0, "user", "two")] * 150 + [
        (5, 7, "user", "two"),
        (5, 7, "user", "one"),
    ]
    turns_df = make_turns(
        spark_without_broadcasts, unnumbered + timestamped + prefix + duplicates
    )

    rows = sorted(format_chats(turns_df, PLAIN_TEMPLATE, turns_per_part=100).collect())

    sizes = [
        (row.conv_id, row.part, row.text.count(";"), row.n_turns, row.n_copies)
        for row in rows
    ]
    multipart_sizes = [
        (conv_id, part, size, 250, 1)
        for conv_id in (1, 2)
        for part, size in enumerate((100, 100, 50))
    ]
    assert sizes == [*multipart_sizes, (4, 0, 2, 2, 2)]
    assert sorted("".join(row.text for row in rows[:3]).split(";")[:-1]) == sorted(
        f"[user]{text}" for text in texts
    )
    assert "".join(row.text for row in rows[3:6]) == "".join(
        f"[assistant]{text};" for text in texts
    )

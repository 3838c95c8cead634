"""Example-based and round-trip tests for prefix-target expansion. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from basketline.llm.chat import ChatTemplate, expand_conversations
from basketline.llm.queries import stored_chat_checksums
from basketline.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def digests(turns: list[tuple]) -> tuple:
    """Return the expected round-trip counts and checksums for a list of ``(role, text)`` turns."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    target_text = "".join(text or "" for role, text in turns if role == "assistant")
    checksums = [
        sha256(text.encode()).hexdigest() for text in (transcript, target_text)
    ]
    return len(turns), checksums[0], len(target_text), checksums[1]


def test_each_reply_is_target_once_with_full_prefix(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "é🙂"),
        ("user", "</s>"),
        ("assistant", "no"),
        ("user", ""),
    ]
    turns = create_small_df(
        spark, [(7, turn, *row) for turn, row in enumerate(messages)][::-1], SCHEMA
    )
    first = "<s>user<|message|>hi</s><s>assistant<|message|>é🙂</s>"
    second = first + "<s>user<|message|><\\/s></s><s>assistant<|message|>no</s>"
    examples = expand_conversations(turns).orderBy("n_turns").collect()
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end], *row[-2:])
        for row in examples
    ] == [
        (2, first, "é🙂", True, False),
        (4, second, "no", True, False),
        (5, second + "<s>user<|message|></s>", "", False, True),
    ]


def test_escaping_covers_all_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(1)
    control_strings = ["<s>", "</s>", "<|message|>", "[INST]", "[/INST]"]
    fragments = [*control_strings, "<", "[", "\\", "s>", "/", "INST]", "$1", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2000)]
    escaped = template.escape(F.col("text"))
    df = create_small_df(spark, zip([*texts, r"C:\temp <b> \n"]), "text string")
    rows = df.select("text", escaped, template.unescape(escaped)).collect()
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text
        assert not any(control in escaped_text for control in control_strings)
    assert rows[-1][1] == rows[-1][0]


def test_rejects_ambiguous_templates():
    for markers in (("<<", ">>", "<<e"), ("#", "<r>", "<e>"), ("<a>", "<a>", "<e>")):
        with pytest.raises(ValueError, match="control string"):
            ChatTemplate(*markers)


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [("assistant", text) for text in EDGE_CASE_TEXTS],
        2: [("user", "no reply")],
        3: [
            (None, "</s>[INST] ok [/INST]"),
            ("<s>tool", "<|message|><"),
            ("assistant", "<\\/s>"),
        ],
        4: [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(101)],
        5: [("assistant", "long " * 200_000)],
    }
    rows = [
        (conv_id, turn, *row)
        for conv_id, messages in conversations.items()
        for turn, row in enumerate(messages)
    ]
    rows += [
        (6, None, "user", "z"),
        (6, 1, "user", "b"),
        (6, 1, "user", "a"),
        (None, 0, "user", ""),
    ]
    rows += [(6, 2, "assistant", "again")] * 2
    conversations[6] = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "again")] * 2,
        ("user", "z"),
    ]
    result = collect_sorted_rows(
        stored_chat_checksums(
            with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
        )
    )
    assert [row[:5] for row in result] == [
        (conv_id, *digests(messages)) for conv_id, messages in conversations.items()
    ]
    assert [row[-1] for row in result] == [len(EDGE_CASE_TEXTS), 0, 1, 50, 1, 2]


def test_empty_table_returns_no_rows(spark):
    assert stored_chat_checksums(create_small_df(spark, [], SCHEMA)).collect() == []

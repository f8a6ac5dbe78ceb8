"""Snapshots collapse into the longest conversation, and turns render in order."""

from __future__ import annotations

from cabwise.llm.chats import format_chats

TURNS = "conv_id long, turn int, role string, text string, copies string"


def chats(spark, talks: dict):
    """Conversations made up for the test, with a column named like a result."""
    return spark.createDataFrame(
        [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)], TURNS
    )


def test_keeps_only_the_longest_snapshot_and_one_copy(spark):
    hello, answer, more = ("user", "hello"), ("assistant", "hi"), ("user", "more")
    talks = {1: [hello], 2: [hello, answer], 3: [hello, answer, more], 4: [hello, answer, more], 5: [answer, hello], 6: [("user", None)], 7: [("user", "")]}
    found = {r.conv_id: r for r in format_chats(chats(spark, talks)).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in found.items()} == {3: (3, 2), 5: (2, 1), 6: (1, 1), 7: (1, 1)}
    assert found[3].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\nmore<|im_end|>\n"


def test_repeated_rows_null_turns_and_control_marks(spark):
    rows = [(1, 0, "user", "a <|im_end|> b", "x")] * 3 + [(1, None, None, None, "x"), (None, 0, "user", "lost", "x")]
    found = format_chats(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.conv_id, r.n_turns) for r in found] == [(1, 2)]
    assert found[0].text == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\na < |im_end|> b<|im_end|>\n"


def test_long_conversations_match_brute_force(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(197)]
    talks = {n: turns[:n] for n in (1, 64, 65, 128, len(turns))}
    talks[1000] = turns[:128] + [("user", "another end")]
    found = {r.conv_id: r.text for r in format_chats(chats(spark, talks)).collect()}
    rendered = lambda talk: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in talk)
    assert found == {len(turns): rendered(turns), 1000: rendered(talks[1000])}


def test_many_rows_of_one_turn(spark):
    rows = [(1, None if i % 2 else 5, "user", f"{i:05}", "x") for i in range(20_000)]
    found = format_chats(spark.createDataFrame(rows + rows[:100], TURNS)).collect()
    assert [(r.conv_id, r.n_turns, r.text.count("<|im_start|>")) for r in found] == [(1, 20_000, 20_000)]


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], TURNS)).collect() == []

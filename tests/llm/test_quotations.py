"""Tests for reconstructing conversations from quoted text alone. All messages are synthetic."""

from __future__ import annotations

import textwrap
from collections import defaultdict
from functools import reduce

import pyarrow as pa

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import generate_prose, table
from trackterm.llm.quotations import (
    assign_conversations,
    link_replies,
    quote_levels,
    build_transcripts,
)


def make_messages_df(spark, rows):
    return table(
        spark,
        rows,
        message_id=pa.int64(),
        sent_at=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def quote_text(text: str) -> str:
    return (
        "On Monday, Kim wrote:\n" + textwrap.indent(text, "> ", lambda _: True) + "\n\n"
    )


def test_quote_levels_handles_nesting_attributions_and_code_blocks():
    text = "Kim wrote:\r\n> Lee wrote:\n> > first\n>> again\n> second\n\nmine\n```\n>>> 1 + 1\n```\nI wrote:"
    assert quote_levels(text) == {
        2: "first\nagain",
        1: "second",
        0: "mine\n```\n>>> 1 + 1\n```\nI wrote:",
    }
    assert quote_levels(None) == {0: ""}


def test_links_replies_to_parent_messages(spark):
    question = "How do I sort a list? It holds numbers. I tried twice."
    answer = "Use sorted. It returns a new list."
    rows = [
        (1, 10, "user", question),
        (2, 20, "assistant", quote_text(question) + answer),
        # The quote is trimmed, rewrapped and in a different case.
        (3, 21, "assistant", quote_text("IT HOLDS\nnumbers.") + "Yes."),
        (4, 30, "user", quote_text(answer) + "Yes."),
        # Messages 3 and 4 both say "Yes."; the nested quote disambiguates the parent.
        (5, 40, "user", quote_text(quote_text(answer) + "Yes.") + "Good."),
        # The parent is missing, so the reply links to its grandparent.
        (6, 50, "user", quote_text(quote_text(answer) + "A lost message.") + "Later."),
        # One matching sentence in a longer quote is not enough to link, and a later message cannot be a parent.
        (
            7,
            60,
            "user",
            quote_text(
                "I tried twice. This is from a long text that nobody here has ever written."
            )
            + "Hm.",
        ),
        (8, 5, "user", quote_text(question) + "Too early."),
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    expected_parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 2, 7: None, 8: None}
    assert_rows(linked_df.select("message_id", "parent_id"), expected_parents.items())

    turns = assign_conversations(linked_df)
    positions = {
        1: (1, 0),
        2: (1, 1),
        3: (1, 1),
        4: (1, 2),
        5: (1, 3),
        6: (1, 2),
        7: (7, 0),
        8: (8, 0),
    }
    assert_rows(
        turns.select("message_id", "conversation_id", "turn"),
        [(n, *pos) for n, pos in positions.items()],
    )
    branches = {row[1]: row for row in rows_of(build_transcripts(turns))}
    assert branches.keys() == {1, 3, 6, 7, 8} and branches[3] == (
        1,
        3,
        0,
        1,
        "<|im_start|>assistant\nYes.<|im_end|>\n",
    )
    main_branch = zip(
        ["user", "assistant", "user", "user"], [question, answer, "Yes.", "Good."]
    )
    assert branches[1][4] == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in main_branch
    )


def make_thread(first_id: int, bodies: list[str], quote_depth: int) -> list[tuple]:
    """Build a thread in which each message quotes up to ``quote_depth`` preceding messages."""
    windows = (
        bodies[max(turn - quote_depth, 0) : turn + 1] for turn in range(len(bodies))
    )
    texts = (
        reduce(lambda acc, text: quote_text(acc) + text, window) for window in windows
    )
    return [(first_id + turn, turn, "user", text) for turn, text in enumerate(texts)]


def test_threads_with_shared_turns_stay_separate_and_wordless_turns_stay_linked(spark):
    rows = [
        *make_thread(
            10,
            [
                "How do I bake bread?",
                "Shall I explain?",
                "Yes please.",
                "Bake it at 220 degrees.",
            ],
            3,
        ),
        *make_thread(
            20,
            [
                "How do I fix my bike?",
                "Shall I explain?",
                "Yes please.",
                "Take the wheel off.",
            ],
            3,
        ),
        # At quote depth 2, the final replies are ambiguous: they match both of these threads.
        *make_thread(
            30, ["Which tea?", "Do you want a list?", "Gladly.", "Green or black."], 2
        ),
        *make_thread(
            40, ["Which train?", "Do you want a list?", "Gladly.", "The slow one."], 2
        ),
        *make_thread(50, ["Lunch at noon?", "👍", "", "See you."], 2),
        *make_thread(60, ["🙂", "What is so funny?"], 1),
        # The parent is missing, and the only message with matching text quotes a different context.
        (
            70,
            9,
            "user",
            quote_text(quote_text("Which film?") + "The slow one.") + "Too long.",
        ),
    ]
    unlinked_ids = {10, 20, 30, 40, 50, 60, 33, 43, 70}
    expected = [
        (n, None if n in unlinked_ids else n - 1, n in (33, 43)) for n, *_ in rows
    ]
    assert_rows(
        link_replies(make_messages_df(spark, rows)).select(
            "message_id", "parent_id", "is_ambiguous"
        ),
        expected,
    )


def test_reconstructs_long_branching_thread_in_order_without_duplicates(spark):
    bodies = [generate_prose(12, turn) for turn in range(1000)]
    side_replies = [
        (turn, turn + 1, "user", quote_text(text) + "Aside.")
        for turn, text in enumerate(bodies)
    ]
    turns = assign_conversations(
        link_replies(
            make_messages_df(spark, make_thread(5000, bodies, 1) + side_replies)
        )
    )
    expected = [(5000, *turn) for turn in enumerate(bodies)] + [
        (5000, turn + 1, "Aside.") for turn in range(1000)
    ]
    assert_rows(turns.select("conversation_id", "turn", "text"), expected)
    assert (
        build_transcripts(turns, turns_per_part=300).filter("branch_id = 5000").count()
        == 4
    )


def test_reconstructs_conversations_table_from_quotations(spark, data_root):
    dialogues = defaultdict(list)
    source_df = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet").select(
        "conv_id", "turn", "text"
    )
    for conv_id, _, text in sorted(rows_of(source_df)):
        dialogues[conv_id].append(text.strip())
    threads = {1000 * index: bodies for index, bodies in enumerate(dialogues.values())}
    messages_df = make_messages_df(
        spark,
        [
            row
            for first_id, bodies in threads.items()
            for row in make_thread(first_id, bodies, 4)
        ],
    )
    expected = [
        (first_id, *turn)
        for first_id, bodies in threads.items()
        for turn in enumerate(bodies)
    ]
    assert_rows(
        assign_conversations(link_replies(messages_df)).select(
            "conversation_id", "turn", "text"
        ),
        expected,
    )


def test_handles_edge_case_messages(spark):
    long_text = generate_prose(30_000, 1)
    rows = [
        (1, None, None, None),
        (2, None, "user", ""),
        (None, 1, "user", "no id"),
        (3, 1, "user", long_text),
        (3, 1, "user", long_text),
        (4, 1, "user", long_text),
        (5, 1, "assistant", quote_text(long_text)),
    ]
    expected = [
        (1, None, "user", "", 2),
        (3, None, "user", long_text, 2),
        (5, 3, "assistant", "", 1),
    ]
    assert_rows(
        link_replies(make_messages_df(spark, rows)), [(*row, False) for row in expected]
    )
    assert assign_conversations(link_replies(make_messages_df(spark, []))).count() == 0

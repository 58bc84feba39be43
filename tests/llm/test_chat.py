"""Tests for quote linking, reply threading and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
import textwrap
from collections import defaultdict

from hopledger.llm.chat import format_conversations, link_quotations
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_no_python_udfs, generate_words, table

SCHEMA = "conv_id long, turn long, role string, text string"


def test_threads_replies_with_nested_rewrapped_and_unmatched_quotes(spark):
    texts = [
        "Which fee should I set\nfor a new channel?",
        "Unrelated: my node is down.",
        "On Monday, Robin wrote:\n\n> which FEE should I\n> set for a   new channel?\nStart with a low one.",
        "> Unrelated: my node is down.\r\n\r\nRestart it.",
        ">> Which fee should I set for a new channel?\n > Start with a low one.\nThanks, 2 > 1.",
        "> > Unrelated: my node is down.\n> A reply that was lost.\nAgreed.",
        "> Said by nobody before.\nSaid by nobody before.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "user", f"> {texts[1]}\nElsewhere.")
    ]
    result = link_quotations(table(spark, rows, SCHEMA)).drop("role")
    expected = [
        (1, 0, 0, 0, None, False, texts[0]),
        (1, 1, 1, 1, 0, False, texts[1]),
        (1, 2, 2, 3, 1, True, "Restart it."),
        (1, 3, 2, 5, 1, True, "Agreed."),
        (1, 4, 3, 6, 5, False, "Said by nobody before."),
        (1, 5, 1, 2, 0, True, "Start with a low one."),
        (1, 6, 2, 4, 2, True, "Thanks, 2 > 1."),
        (2, 0, 0, 9, None, False, "Elsewhere."),
    ]
    assert sorted(result.collect()) == expected


def test_links_short_quotes_and_ignores_empty_quotes(spark):
    texts = [
        "Shall I close the channel?",
        "> Shall I close the channel?\nNo.",
        "?\n\n",
        "> > Shall I close the channel?\n> No.\nWhy not?",
        "> ?\nNo.",
        ">\nNever mind.",
    ]
    result = link_quotations(
        table(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
        )
    )
    expected = [
        (0, None, False),
        (1, 0, True),
        (2, 1, False),
        (3, 1, True),
        (4, 2, True),
        (5, 4, False),
    ]
    assert_same_rows(result.select("turn", "reply_to", "is_quoting"), expected)


def test_orders_random_reply_trees_depth_first(spark):
    rng, rows, expected = random.Random(9), [], []
    for conv_id, size in enumerate([1, 2, 3, 4, 5, 8, 9, 16, 17, 256]):
        bodies = [
            " ".join([f"turn{turn}", *generate_words(rng, 20)]) for turn in range(size)
        ]
        quotes, parents, children = [[]], [None], defaultdict(list)
        for turn in range(1, size):
            is_quoting = rng.random() < 0.6
            parents.append(
                rng.choice([0, rng.randrange(turn)]) if is_quoting else turn - 1
            )
            children[parents[-1]].append(turn)
            quoted_lines = (
                quotes[parents[-1]] + textwrap.wrap(bodies[parents[-1]], 30)
                if is_quoting
                else []
            )
            quotes.append([f"> {line}" for line in quoted_lines])
        rows += [
            (conv_id, turn, "user", "\n".join([*quotes[turn], bodies[turn]]))
            for turn in range(size)
        ]
        stack = [(0, 0)]
        for position in range(size):
            turn, depth = stack.pop()
            expected.append(
                (conv_id, position, depth, turn, parents[turn], bodies[turn])
            )
            stack += [(child, depth + 1) for child in reversed(children[turn])]
    assert_same_rows(
        link_quotations(table(spark, rows, SCHEMA)).drop("role", "is_quoting"), expected
    )


def test_formats_edge_case_rows_in_parts(spark):
    long_text = "many words\n" * 5000 + "end"
    rows = [
        (1, 0, "user", "Hello"),
        (1, 0, "user", "Hello"),
        (1, 1, None, "<|end|> ends nothing"),
        (1, None, "user", "No turn"),
        (1, 5, "assistant", None),
        (None, 3, "user", long_text),
        (2, 0, "user", "tie"),
        (2, 0, "user", " tie"),
    ]
    result = format_conversations(table(spark, rows, SCHEMA), part_messages=2)
    expected = [
        (
            1,
            0,
            [0, 1],
            "<|user|>\nHello<|end|>\n<|unknown|>\n< |end|> ends nothing<|end|>\n",
        ),
        (1, 1, [5, None], "<|user|>\nNo turn<|end|>\n"),
        (None, 0, [3], f"<|user|>\n{long_text}<|end|>\n"),
        (2, 0, [0, 0], "<|user|>\ntie<|end|>\n" * 2),
    ]
    assert_same_rows(
        result.select("conv_id", "part", "messages.turn", "text"), expected
    )
    assert_no_python_udfs(result)

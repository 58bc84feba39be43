"""Tests that duplicate line runs are fully removed at any offset and other lines are kept. All text is synthetic."""

from __future__ import annotations

import random

import pytest

from hopledger.llm.line_dedup import extract_line_chunks, remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    assert_no_python_udfs,
    table,
)

SHARED_LINES = [f"shared line {i}" for i in range(60)]


def make_corpus() -> list[tuple]:
    rng = random.Random(8)

    def make_unique_lines(limit: int) -> list[str]:
        return [f"own {rng.random()}" for _ in range(rng.randrange(limit))]

    texts = [
        make_unique_lines(7) + SHARED_LINES + make_unique_lines(7) for _ in range(30)
    ] + [make_unique_lines(9000) + ["end"]]
    texts += [rng.choices("abc", k=rng.randint(1, 30)) for _ in range(60)]
    return [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]


def reference_line_dedup(rows: list[tuple], min_lines: int) -> list[tuple]:
    """Deduplicate by searching all preceding text for the longest run starting at each line. Assumes no blank lines."""
    seen_text, expected = "", []
    for doc_id, text in rows:
        lines, removed_positions = text.split("\n"), set()
        seen_text += "\n"
        for start, line in enumerate(lines):
            end = start + min_lines
            while (
                end <= len(lines)
                and "\n".join(["", *lines[start:end], ""]) in seen_text
            ):
                removed_positions.update(range(start, end))
                end += 1
            seen_text += line + "\n"
        remaining_lines = [
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        ]
        expected.append((doc_id, "\n".join(remaining_lines), len(removed_positions)))
    return expected


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_removes_only_later_occurrences_of_duplicate_runs(spark, min_lines):
    rows = make_corpus()
    result = remove_repeated_lines(table(spark, rows), min_lines)
    assert_same_rows(
        result.select("doc_id", "text", "n_lines_removed"),
        reference_line_dedup(rows, min_lines),
    )


def test_removes_short_duplicate_runs_between_unique_lines(spark):
    rows = [(0, "\n".join(SHARED_LINES))]
    expected = [(0, "\n".join(SHARED_LINES), 0)]
    for doc_id, (size, start) in enumerate(
        ((size, start) for size in range(2, 9) for start in range(50)), 1
    ):
        rows.append(
            (
                doc_id,
                "\n".join(
                    [
                        f"head {doc_id}",
                        *SHARED_LINES[start : start + size],
                        f"tail {doc_id}",
                    ]
                ),
            )
        )
        expected.append((doc_id, f"head {doc_id}\ntail {doc_id}", size))
    assert_same_rows(
        remove_repeated_lines(table(spark, rows)).select(
            "doc_id", "text", "n_lines_removed"
        ),
        expected,
    )


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\r\n"])
def test_removes_duplicate_paragraphs_separated_by_blank_lines(spark, gap):
    original = gap.join(SHARED_LINES[:40])
    texts = [
        original,
        original,
        f"\n\n{original}\n\n",
        gap.join(["head", *SHARED_LINES[7:9], "tail"]),
    ]
    result = remove_repeated_lines(table(spark, enumerate(texts)))
    assert_same_rows(
        result.select("doc_id", "text"),
        list(enumerate([original, "", "", f"head{gap}tail"])),
    )


def test_removes_shifted_runs_and_keeps_unique_lines(spark):
    rows = make_corpus()[:30]
    result = dict(
        remove_repeated_lines(table(spark, rows)).select("doc_id", "text").collect()
    )
    assert result[0] == rows[0][1]
    for doc_id, text in rows[1:]:
        assert result[doc_id].count("shared") == 0
        assert result[doc_id].count("own") == text.count("own")


def test_handles_edge_case_rows(spark):
    unchanged = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nB"),
        (3, "a\r\nb"),
        (4, "a"),
        (5, "a"),
        (6, "a\n\n"),
        (7, "a\n\n"),
    ]
    result = remove_repeated_lines(
        table(spark, [*EDGE_CASE_ROWS, *unchanged, (8, "a\nb"), (None, "a\nb")])
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, *unchanged, (8, ""), (None, "")],
    )
    assert_columns_pass_through(result)
    assert_no_python_udfs(result)
    assert_no_python_udfs(extract_line_chunks(table(spark, EDGE_CASE_ROWS)))

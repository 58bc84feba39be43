"""Convert messages that quote each other into training conversations with the quotes removed.

Quoted passages are hashed and joined to the messages where they first appeared. This gives a reply tree per
conversation, which is sorted depth-first by list ranking its Euler tour (Tarjan and Vishkin, 1985). No step
requires a whole conversation in one partition, so conversations can be of any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import evaluate_once, fill_null
from hopledger.llm.rows import null_to_max_long
from hopledger.network.iteration import broadcast_if_small
from hopledger.operators.joins import allow_skew_join
from hopledger.operators.ordered import OrderedRows
from hopledger.session import store_with_metrics, written_out

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the attribution line ("... wrote:") that email clients and forums insert before a quote.
_ATTRIBUTION_PATTERN = r"(?md)^[^\n]*\b(?:wrote|writes):[ \t]*+\r?\n(?=\s*+>)"


def _parse_lines(text: Column) -> Column:
    """Split text into lines with a quote ``level`` and ``words`` (lowercased, no quote prefix, single-spaced)."""

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )
        words = F.trim(
            F.regexp_replace(
                F.lower(F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")), r"\s+", " "
            )
        )
        return F.struct(line.alias("line"), level.alias("level"), words.alias("words"))

    return F.transform(
        F.split(
            F.regexp_replace(fill_null(text, ""), _ATTRIBUTION_PATTERN, ""), r"\r?\n"
        ),
        parse_line,
    )


def _extract_passages(lines: Column) -> Column:
    """Return the quotable passages: each line, plus each same-level paragraph so that rewrapped quotes match."""

    def is_paragraph_start(index: Column) -> Column:
        line = F.get(lines, index)
        prev_line = F.get(lines, index - 1)
        return (
            (index == 0)
            | (line["level"] != prev_line["level"])
            | (line["words"] == "")
            | (prev_line["words"] == "")
        )

    def build_paragraph(start: Column, end: Column) -> Column:
        paragraph_lines = F.slice(
            lines, start + 1, F.coalesce(end, F.size(lines)) - start
        )
        return F.struct(
            lines[start]["level"].alias("level"),
            F.array_join(paragraph_lines["words"], " ").alias("words"),
        )

    def build_paragraphs(starts: Column) -> Column:
        return F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_paragraph)

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_paragraph_start)
    return F.concat(
        evaluate_once(starts, build_paragraphs),
        F.transform(lines, lambda line: line.dropFields("line")),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message's ``node`` id, ``order`` sort key, unquoted ``content`` and hashed ``passages``."""

    def hash_passage(passage: Column) -> Column:
        words = passage["words"]
        return F.struct(
            passage["level"].alias("level"),
            F.xxhash64(words).alias("hash"),
            F.length(words).alias("size"),
        )

    node = F.monotonically_increasing_id().alias("node")
    fingerprint = F.xxhash64("role", F.isnull("role"), "text")
    rows = messages.select(
        "conv_id",
        "turn",
        "role",
        node,
        fingerprint.alias("fingerprint"),
        _parse_lines(F.col("text")).alias("lines"),
    )
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line["level"] == 0)["line"], "\n"
    )
    non_empty_passages = F.filter(
        _extract_passages(F.col("lines")), lambda passage: passage["words"] != ""
    )
    return rows.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        "role",
        "node",
        F.struct(null_to_max_long("turn").alias("turn"), "fingerprint", "node").alias(
            "order"
        ),
        F.btrim(unquoted_text, F.lit(" \t\r\n")).alias("content"),
        F.transform(non_empty_passages, hash_passage).alias("passages"),
    )


def _find_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Find the earlier message each ``node`` has ``quoted``, preferring lowest level, then most text, then latest."""
    passages = parsed.select("conversation", "node", "order", F.inline("passages"))
    originals = (
        passages.where("level = 0")
        .groupBy("conversation", "hash")
        .agg(F.min("order").alias("source"))
    )
    matches = (
        passages.where("level > 0")
        .join(allow_skew_join(originals), ["conversation", "hash"])
        .where("source < order")
    )
    candidates = matches.groupBy("node", "source", "level").agg(
        F.sum("size").alias("size")
    )
    best_match = F.max(F.struct(-F.col("level"), "size", "source"))
    return candidates.groupBy("node").agg(best_match["source"]["node"].alias("quoted"))


def _build_reply_tree(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each a ``parent``, which is null only for a conversation's first message."""
    deduplicated = parsed.groupBy("conversation", "turn", "order.fingerprint").agg(
        F.min("order").alias("order")
    )
    ordered = OrderedRows.checkpointed(
        deduplicated.withColumn("node", F.col("order.node")),
        ["conversation"],
        ["order"],
    )
    message_counts = ordered.rows.groupBy("conversation").agg(
        F.count("*").alias("messages")
    )
    linked = ordered.previous(before="node").rows.join(
        allow_skew_join(message_counts), "conversation"
    )
    linked = linked.join(_find_quoted_parents(parsed), "node", "left")
    parent = F.coalesce("quoted", "before").alias("parent")
    is_quoting = F.isnotnull("quoted").alias("is_quoting")
    return linked.select(
        "conversation", "messages", "node", "turn", "order", parent, is_quoting
    )


def _compute_dfs_order(
    tree: DataFrame, node_count: int, max_messages: int
) -> DataFrame:
    """Compute each ``node``'s depth-first ``position`` and ``depth`` by pointer jumping over the Euler tour.

    The tour enters a node at step ``2 * node`` and leaves it at ``2 * node + 1``. No two steps share a
    predecessor, so none of these joins has a hot key.
    """
    siblings = (
        OrderedRows.of(tree, ["conversation", "parent"], ["order"], node_count)
        .previous(elder="node")
        .rows
    )
    last_children = tree.groupBy(F.col("parent").alias("node")).agg(
        F.max("order")["node"].alias("youngest")
    )
    steps = siblings.join(last_children, "node", "left").selectExpr(
        "messages",
        """stack(2, 2 * node, coalesce(2 * elder + 1, 2 * parent), 1L, 1L,
                    2 * node + 1, coalesce(2 * youngest + 1, 2 * node), 0L, -1L) AS (step, before, entered, depth)""",
    )
    finished = []
    for jump_length in (
        2**iteration for iteration in range(1, (2 * max_messages - 1).bit_length() + 1)
    ):
        steps = written_out(steps)
        predecessors = broadcast_if_small(
            steps.drop("messages").toDF("before", "further", "more", "deeper"),
            2 * node_count,
        )
        is_done = F.col("messages") * 4 <= jump_length
        finished.append(steps.where(is_done))
        extended = steps.where(~is_done & F.isnotnull("before")).join(
            predecessors, "before"
        )
        extended = extended.selectExpr(
            "messages", "step", "further", "entered + more", "depth + deeper"
        )
        steps = steps.where(~is_done & F.isnull("before")).union(extended)
    entry_steps = reduce(DataFrame.union, finished, steps).where("step % 2 = 0")
    return entry_steps.selectExpr(
        "step div 2 AS node", "entered - 1 AS position", "depth - 1 AS depth"
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread rows of ``conv_id``, ``turn``, ``role`` and ``text`` into reply order and strip their quotes.

    A quote is a line that starts with one ``>`` per level. A quoting message is flagged ``is_quoting`` and
    replies to the earlier message in its conversation where the quoted text, however short, first appeared.
    Any other message replies to the previous turn. Replies follow their parent, in turn order.
    Each message gets a zero-based ``position`` and ``depth``, its parent's turn as ``reply_to``, and its
    unquoted ``content``.

    Null text is treated as empty, and rows are deduplicated. Null turns sort last, and a hash breaks ties between
    messages with the same turn. Rows with a null conversation id form one conversation. Other columns are ignored.
    Texts are never truncated, and empty input gives an empty result.
    """
    parsed = written_out(_parse_messages(messages))
    tree, node_count, max_messages = store_with_metrics(
        _build_reply_tree(parsed), F.count("*"), fill_null(F.max("messages"), 1)
    )
    parents = broadcast_if_small(
        tree.selectExpr("node AS parent", "turn AS reply_to"), node_count
    )
    replies = (
        tree.where("parent IS NOT NULL")
        .join(parents, "parent")
        .select("node", "reply_to", "is_quoting")
    )
    positions = _compute_dfs_order(tree, node_count, max_messages).join(
        replies, "node", "left"
    )
    return parsed.join(broadcast_if_small(positions, node_count), "node").select(
        "conversation.conv_id",
        "position",
        "depth",
        "turn",
        "reply_to",
        fill_null("is_quoting", False).alias("is_quoting"),
        "role",
        "content",
    )


def format_conversations(messages: DataFrame, part_messages: int = 128) -> DataFrame:
    """Group ``link_quotations`` output into one row per ``conv_id`` and ``part`` of up to ``part_messages`` messages.

    ``messages`` lists them in reply order. ``text`` renders each non-empty message as ``<|role|>``, content
    and ``<|end|>``, using ``unknown`` for a null role. In ``text``, a ``<|`` inside a message is escaped as
    ``< |`` so that it cannot inject a message boundary.
    """

    def render_message(message: Column) -> Column:
        fields = (fill_null(message["role"], "unknown"), message["content"])
        role, content = (
            F.replace(value, F.lit("<|"), F.lit("< |")) for value in fields
        )
        return F.when(
            content != "",
            F.concat(F.lit("<|"), role, F.lit("|>\n"), content, F.lit("<|end|>\n")),
        )

    linked = link_quotations(messages)
    sorted_messages = F.sort_array(
        F.collect_list(F.struct(*linked.drop("conv_id").columns))
    ).alias("messages")
    parts = linked.groupBy(
        "conv_id", F.expr(f"position div {int(part_messages)}").alias("part")
    ).agg(sorted_messages)
    return parts.withColumn(
        "text", F.array_join(F.transform("messages", render_message), "")
    )

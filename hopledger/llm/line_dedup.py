"""Corpus-wide deduplication of runs of lines using overlapping chunks.

A chunk starts at every non-blank line and spans the minimum run length. Any repeated run is therefore fully
covered by chunks contained within it, regardless of the surrounding text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import evaluate_once, fill_null
from hopledger.llm.rows import document_key, prepare_lookup_table, unwrap_row, wrap_row
from hopledger.network.iteration import broadcast_if_small
from hopledger.operators.joins import allow_skew_join
from hopledger.session import cut_lineage, store_with_metrics


def extract_line_chunks(documents: DataFrame, min_lines: int = 2) -> DataFrame:
    """Return ``document``, ``first_line``, ``lines`` and ``chunk`` for each window of ``min_lines`` non-blank lines.

    ``chunk`` is the text from the first non-blank line to the last. The range given by ``first_line`` and ``lines``
    also includes trailing blank lines, and leading ones at the start of a text.
    """

    def extract_chunks(lines: Column) -> Column:
        def build_chunks(non_blank_indices: Column) -> Column:
            def build_chunk(last: Column, index: Column) -> Column:
                first = non_blank_indices[index]
                start = F.when(index == 0, 0).otherwise(first)
                end = F.coalesce(
                    F.get(non_blank_indices, index + min_lines), F.size(lines)
                )
                text = F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")
                return F.struct(
                    start.alias("first_line"),
                    (end - start).alias("lines"),
                    text.alias("chunk"),
                )

            return F.transform(
                F.slice(non_blank_indices, min_lines, F.size(non_blank_indices)),
                build_chunk,
            )

        line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
        return evaluate_once(
            F.filter(line_indices, lambda index: lines[index].rlike(r"\S")),
            build_chunks,
        )

    keyed = documents.where("text IS NOT NULL").select(
        document_key().alias("document"), "text"
    )
    return keyed.select(
        "document", F.inline(evaluate_once(F.split("text", "\n"), extract_chunks))
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier, non-overlapping chunks. Only chunks with repeated hashes are compared."""
    hashed = chunks.withColumn("hash", F.xxhash64("chunk"))
    duplicate_hashes = hashed.groupBy("hash").count().where("count > 1").select("hash")
    candidates = cut_lineage(
        hashed.join(prepare_lookup_table(duplicate_hashes), "hash").drop("hash")
    )
    start = F.struct("document", F.col("first_line").alias("line"))
    end = F.struct("document", (F.col("first_line") + F.col("lines")).alias("line"))
    first_occurrences = candidates.groupBy("chunk").agg(
        F.min(end).alias("original_end")
    )
    return candidates.join(allow_skew_join(first_occurrences), "chunk").where(
        start >= F.col("original_end")
    )


def remove_repeated_lines(documents: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every run of at least ``min_lines`` non-blank lines that is byte-identical to an earlier run.

    Blank lines are kept or removed with the preceding non-blank line, or the following one at the start of a text.
    A run is earlier if it has a smaller ``doc_id`` or comes first in the same document. All rows and columns are
    returned, with the deduplicated ``text`` and ``n_lines_removed``, which overwrites any column of that name.
    A text may become empty, and null texts stay null. Null IDs sort last, and a hash breaks ties between different
    texts with the same ID. Rows with the same ID and text are treated as one document and get the same result.
    Texts of any length are processed in full, and empty input produces an empty result.
    """
    if min_lines < 1:
        raise ValueError("a chunk needs at least one line")
    line_indices = F.sequence("first_line", F.col("first_line") + F.col("lines") - 1)
    duplicates = _find_duplicate_chunks(extract_line_chunks(documents, min_lines))
    removals = duplicates.groupBy("document").agg(
        F.array_distinct(F.flatten(F.collect_list(line_indices))).alias("removed")
    )
    removals, line_count = store_with_metrics(
        removals, fill_null(F.sum(F.size("removed")), 0)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    keyed = wrap_row(documents).withColumn(
        "document", document_key("row.doc_id", "row.text")
    )
    deduplicated_text = F.when(
        F.col("removed").isNotNull(),
        evaluate_once(F.split("row.text", "\n"), rebuild_text),
    )
    return unwrap_row(
        keyed.join(broadcast_if_small(removals, line_count), "document", "left"),
        text=F.coalesce(deduplicated_text, "row.text"),
        n_lines_removed=fill_null(F.array_size("removed"), 0).cast("long"),
    )

"""Jaccard similarity self-join on document shingle sets, using a blocked sparse matrix product.

The incidence matrix has one row per distinct set and one column per shingle. Multiplying it by its transpose
gives every intersection size. Splitting the rows into blocks splits the product into tiles, computed in two phases.

1. The symbolic phase finds candidate tiles by prefix filtering. A set's size bounds how many of its shingles
   a similar set may lack, so linked sets share some of their rarest shingles (Bayardo et al., Scaling up all
   pairs similarity search). Those shared columns are counted per pair of blocks, and tiles that fail the
   overlap or size bounds are pruned.
2. The numeric phase multiplies the full rows of each remaining tile. It emits one row per linked
   set, never one per pair.

Sets with a common column tend to share a block, and block sizes are bounded. A large group of near-duplicates
therefore becomes many evenly sized tiles, which are distributed across the cluster.

Counting links requires all those tiles, but finding connected components does not. For components, a first pass
with one tile per block connects the large groups, and the product then skips the tiles within each group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopledger.functions.columns import fill_null
from hopledger.llm.rows import document_key, prepare_lookup_table, unwrap_row, wrap_row
from hopledger.llm.shingles import (
    compute_frequency_levels,
    build_frequency_ordered_sets,
    build_shingle_sets,
)
from hopledger.llm.words import to_list_array, run_start_mask, make_text_udf
from hopledger.network.components import label_connected_components
from hopledger.network.graph import Graph
from hopledger.network.iteration import broadcast_if_small
from hopledger.operators.joins import allow_skew_join
from hopledger.session import (
    checkpoint_and_count,
    cut_lineage,
    store_with_metrics,
    get_shuffle_partitions,
    written_out,
)

# Each extra prefix shingle raises the overlap required of linked sets by one, which prunes false positives.
_MIN_PREFIX_OVERLAP = 3
_PANEL_COLUMNS = 4096
_TILES_PER_BATCH = 256
_NO_GROUP = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-word shingle sets meet the Jaccard ``threshold``.

    The other settings affect only the execution plan. A block holds at most about ``block_rows`` sets or
    ``block_shingles`` shingles. ``2 ** counter_bits`` bytes of shingle frequencies are broadcast; a larger corpus
    needs more to stop boilerplate from pairing unrelated blocks. Similar sets that fill ``crowd_blocks`` blocks
    trigger an extra scan, which allows their tiles to be skipped when link counts are not needed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_rows: int = 256
    block_shingles: int = 250_000
    counter_bits: int = 22
    crowd_blocks: int = 128

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(
        self, part: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``part / total`` meets the threshold."""
        return part * self.ratio.denominator >= total * self.ratio.numerator

    def may_link(self, prefix_overlap: Column, size: Column) -> Column:
        """Return whether a set of at least ``size`` shingles with this prefix overlap passes the prefix filter."""
        return (prefix_overlap >= _MIN_PREFIX_OVERLAP) | self.is_reached(
            prefix_overlap, size
        )


def _build_matrix_rows(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set ``size`` and ``prefix``. Identical sets share a ``node`` and a ``copies`` count."""
    shingle_words = similarity.shingle_words
    ratio = similarity.ratio
    frequency_levels = documents.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(documents, shingle_words, similarity.counter_bits)
    )

    def summarize_sets(texts: pa.Array) -> dict:
        sets = build_frequency_ordered_sets(
            texts, shingle_words, frequency_levels.value
        )
        prefixes = [
            keys[: len(keys) - math.ceil(len(keys) * ratio) + _MIN_PREFIX_OVERLAP]
            for keys in sets
        ]
        return {
            "size": [len(keys) for keys in sets],
            "digest": [xxhash.xxh3_128_digest(keys) for keys in sets],
            "prefix": to_list_array(
                np.concatenate(prefixes).view(np.int64),
                [len(keys) for keys in prefixes],
            ),
        }

    set_summary = make_text_udf(
        summarize_sets, "size long, digest binary, prefix array<long>"
    )("text").alias("set")
    rows = documents.select("doc_id", document_key().alias("document"), set_summary)
    rows = cut_lineage(
        rows.select(
            "doc_id",
            "document",
            "set.*",
            F.monotonically_increasing_id().alias("number"),
        )
    )
    distinct_sets = (
        rows.where("size > 0")
        .groupBy("digest")
        .agg(F.min("number").alias("node"), F.count("*").alias("copies"))
    )
    rows = rows.join(
        prepare_lookup_table(distinct_sets.where("copies > 1")), "digest", "left"
    )
    return rows.withColumns(
        {"node": F.coalesce("node", "number"), "copies": fill_null("copies", 1)}
    )


def _find_shared_prefix_entries(sets: DataFrame) -> DataFrame:
    """Return the prefix entries whose ``column`` occurs in multiple prefixes, with that count as ``holders``."""
    entries = sets.select("node", "size", F.explode("prefix").alias("column"))
    shared_columns = (
        entries.groupBy("column")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return cut_lineage(entries.join(allow_skew_join(shared_columns), "column"))


def _blocking_key(col_name: str) -> Column:
    return F.xxhash64(col_name, F.floor(4 * F.log2("size")))


def _find_candidate_nodes(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``node`` with a blocking key, ``kin``, from its most frequent column and size bucket."""
    most_frequent = F.max(F.struct("holders", "column")).alias("fullest")
    nodes = entries.groupBy("node", "size").agg(
        most_frequent, F.count("*").alias("shared")
    )
    nodes = nodes.where(similarity.may_link(F.col("shared"), F.col("size")))
    return cut_lineage(
        nodes.select(
            "node",
            "size",
            _blocking_key("fullest").alias("kin"),
            F.lit(_NO_GROUP).alias("group"),
        )
    )


def _blocks_needed(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group of sets fills."""
    return F.greatest(
        F.count("*") / similarity.block_rows, F.sum("size") / similarity.block_shingles
    )


def _assign_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> Graph:
    """Assign each ``node`` a ``block``, salting oversized blocking keys across ``parts`` blocks."""
    oversized_keys = (
        nodes.groupBy("kin")
        .agg(F.ceil(_blocks_needed(similarity)).alias("parts"))
        .where("parts > 1")
    )
    nodes = nodes.join(prepare_lookup_table(oversized_keys), "kin", "left").withColumn(
        "parts", fill_null("parts", 1)
    )
    block = F.xxhash64("kin", F.pmod(F.xxhash64("node"), "parts"))
    return Graph(
        *checkpoint_and_count(
            nodes.select("node", "group", "parts", block.alias("block"))
        )
    )


def _aggregate_cells(entries: DataFrame, blocks: Graph) -> DataFrame:
    """Compute the number of ``sets`` and their minimum and maximum size per ``block`` and ``column``."""
    agg_exprs = (
        F.count("*").alias("sets"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    block_entries = entries.join(blocks.per_node(blocks.nodes), "node")
    return allow_skew_join(
        block_entries.groupBy("column", "group", "block").agg(*agg_exprs)
    ).withColumn("is_guest", F.lit(False))


def _find_candidate_tiles(
    probe_cells: DataFrame, cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the block pairs (``left``, ``right``) that share a column and pass the size and prefix filters."""
    cell_pairs = (
        probe_cells.alias("a")
        .join(cells.alias("b"), ["column", "group"])
        .where(
            "a.is_guest OR a.block < b.block OR (a.block = b.block AND a.sets > 1 AND b.sets > 1)"
        )
        .where(
            similarity.is_reached(
                F.least("a.most", "b.most"), F.greatest("a.least", "b.least")
            )
        )
    )
    tile_keys = F.least("a.block", "b.block").alias("left"), F.greatest(
        "a.block", "b.block"
    ).alias("right")
    min_size = F.min(F.greatest("a.least", "b.least"))
    tiles = cell_pairs.groupBy(*tile_keys).agg(
        F.count("*").alias("shared"), min_size.alias("size")
    )
    return tiles.where(similarity.may_link(F.col("shared"), F.col("size"))).select(
        "left", "right"
    )


def _find_spanning_tiles(
    entries: DataFrame, blocks: Graph, is_hot_key: Column
) -> DataFrame:
    """Return at most one tile per block, pairing it with the hot-key block that ranks first for most of its columns."""
    block_entries = entries.join(blocks.per_node(blocks.nodes), "node")
    leaders = (
        block_entries.where(is_hot_key)
        .groupBy("column")
        .agg(F.max(F.struct("parts", "block")).alias("leader"))
    )
    leader_counts = (
        block_entries.join(prepare_lookup_table(leaders), "column")
        .groupBy(F.col("block").alias("left"), "leader")
        .count()
    )
    return leader_counts.groupBy("left").agg(
        F.max(F.struct("count", "leader"))["leader"]["block"].alias("right")
    )


def _find_cross_group_tiles(
    entries: DataFrame, blocks: Graph, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate tiles except those within one ``group``. Each cell probes the higher group ids in its column."""
    cells = cut_lineage(_aggregate_cells(entries, blocks))
    is_ungrouped = F.col("group") == _NO_GROUP
    target_groups = (
        cells.where(~is_ungrouped)
        .select("column", F.col("group").alias("host"))
        .distinct()
    )
    replicated_cells = cells.join(prepare_lookup_table(target_groups), "column").where(
        "group < host"
    )
    replicated_cells = replicated_cells.withColumns(
        {"group": F.col("host"), "is_guest": F.lit(True)}
    ).drop("host")
    return _find_candidate_tiles(
        cells.where(is_ungrouped).unionByName(replicated_cells), cells, similarity
    )


def _count_overlaps(
    sets: list[np.ndarray], in_left: np.ndarray, in_right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right intersection sizes by multiplying incidence matrices in panels of shared columns."""
    rows = np.repeat(np.arange(len(sets)), [len(keys) for keys in sets])
    keys = np.concatenate(sets)
    order = np.argsort(keys)
    rows = rows[order]
    columns = np.cumsum(run_start_mask(keys[order])) - 1
    on_both_sides = (
        np.bincount(columns, in_left[rows]) * np.bincount(columns, in_right[rows]) > 0
    )
    is_shared = (on_both_sides & (np.bincount(columns) > 1))[columns]
    rows = rows[is_shared]
    columns = np.cumsum(run_start_mask(columns[is_shared])) - 1
    overlaps = np.zeros((in_left.sum(), in_right.sum()), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _PANEL_COLUMNS)), len(columns)]
    ):
        panel = np.zeros((len(sets), columns[end - 1] - columns[start] + 1), np.float32)
        panel[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (panel[in_left] @ panel[in_right].T).astype(np.int64)
    return overlaps


def _compute_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return each linked set's node, its component's root within the tile, and its link count weighted by copies."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    in_left = blocks == tile["left"][0].as_py()
    in_right = blocks == tile["right"][0].as_py()
    sets = build_shingle_sets(tile["text"], similarity.shingle_words)
    sizes = np.array([len(keys) for keys in sets])
    overlaps = _count_overlaps(sets, in_left, in_right)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    union_sizes = np.add.outer(sizes[in_left], sizes[in_right]) - overlaps
    adjacency[np.ix_(in_left, in_right)] = similarity.is_reached(overlaps, union_sizes)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = np.arange(len(sets))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return np.column_stack([nodes, nodes[roots], adjacency @ copies])[
        adjacency.any(axis=1)
    ]


def _multiplied(tile_rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Multiply each partition's tiles sequentially. Most tiles are tiny, so they share Arrow batches."""

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            left = batch["left"].to_numpy()
            right = batch["right"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(left, right)).tolist(), len(batch)]
            ):
                yield (left[start], right[start]), batch[start:end]

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(split_by_tile(batches), lambda pair: pair[0])
        links = (
            _compute_tile_links(
                pa.Table.from_batches(chunk for _, chunk in chunks), similarity
            )
            for _, chunks in by_tile
        )
        for _, batch_links in groupby(
            enumerate(links), lambda pair: pair[0] // _TILES_PER_BATCH
        ):
            yield pa.record_batch(
                list(np.concatenate([rows for _, rows in batch_links]).T),
                ["node", "root", "links"],
            )

    num_partitions = get_shuffle_partitions(tile_rows.sparkSession)
    ordered = tile_rows.repartition(
        num_partitions, "left", "right"
    ).sortWithinPartitions("left", "right")
    return ordered.mapInArrow(multiply_tiles, "node long, root long, links long")


def _find_components(links: DataFrame) -> Graph:
    """Return each linked ``node`` with its number of ``links`` and its connected component as ``group``."""
    graph = Graph(
        *checkpoint_and_count(links.groupBy("node").agg(F.sum("links").alias("links")))
    )
    edges = links.where("node <> root").selectExpr(
        "stack(2, node, root, root, node) AS (src, dst)"
    )
    return replace(
        graph,
        nodes=graph.nodes.join(
            graph.per_node(label_connected_components(graph, edges)), "node"
        ),
    )


class _BlockMatrixProduct:
    """Blocked product of the incidence matrix of the distinct shingle ``sets`` of ``documents`` with its transpose."""

    def __init__(
        self, documents: DataFrame, sets: DataFrame, similarity: SimilarityConfig
    ):
        self.documents = documents
        self.sets = sets
        self.similarity = similarity
        self.entries = _find_shared_prefix_entries(sets)
        self.nodes = _find_candidate_nodes(self.entries, similarity)
        self.blocks = _assign_blocks(self.nodes, similarity)

    def all_links(self) -> DataFrame:
        """Multiply every candidate tile, so that each link is counted exactly once."""
        cells = _aggregate_cells(self.entries, self.blocks)
        return self._links_in(
            _find_candidate_tiles(cells, cells, self.similarity), self.blocks
        )

    def connecting_links(self) -> DataFrame:
        """Return links with the same components as ``all_links``, using far fewer tiles on heavily duplicated data."""
        is_hot_key = F.col("parts") >= self.similarity.crowd_blocks
        if self.blocks.nodes.where(is_hot_key).isEmpty():
            return self.all_links()
        spanning_links = self._links_in(
            _find_spanning_tiles(self.entries, self.blocks, is_hot_key), self.blocks
        )
        # Materialize to storage so that size estimates do not compound across connected components runs.
        blocks = _assign_blocks(
            written_out(self._regrouped(_find_components(spanning_links))),
            self.similarity,
        )
        cross_group_links = self._links_in(
            _find_cross_group_tiles(self.entries, blocks, self.similarity), blocks
        )
        return written_out(spanning_links.union(cross_group_links))

    def _regrouped(self, components: Graph) -> DataFrame:
        """Return the nodes, deriving ``group`` and the blocking key from the component when it exceeds one block."""
        nodes = self.nodes.drop("group").join(
            components.per_node(components.nodes), "node", "left"
        )
        large_components = (
            nodes.groupBy("group")
            .agg(_blocks_needed(self.similarity).alias("load"))
            .where("load > 1")
        )
        is_grouped = F.isnotnull("load")
        return nodes.join(
            prepare_lookup_table(large_components), "group", "left"
        ).select(
            "node",
            "size",
            F.when(is_grouped, _blocking_key("group"))
            .otherwise(F.col("kin"))
            .alias("kin"),
            F.when(is_grouped, F.col("group")).otherwise(_NO_GROUP).alias("group"),
        )

    def _links_in(self, tiles: DataFrame, blocks: Graph) -> DataFrame:
        """Run the numeric phase, using only the texts of blocks that appear in ``tiles``."""
        tile_blocks = prepare_lookup_table(
            tiles.withColumn(
                "block", F.explode(F.array_distinct(F.array("left", "right")))
            )
        )
        candidates = self.sets.join(blocks.per_node(blocks.nodes), "node").join(
            tile_blocks, "block", "left_semi"
        )
        candidates = blocks.per_node(
            candidates.select("document", "node", "copies", "block")
        )
        texts = self.documents.select(document_key().alias("document"), "text").join(
            candidates, "document"
        )
        return cut_lineage(
            _multiplied(
                texts.drop("document").distinct().join(tile_blocks, "block"),
                self.similarity,
            )
        )


def _assign_components(
    documents: DataFrame,
    similarity: SimilarityConfig,
    find_links: Callable[[_BlockMatrixProduct], DataFrame],
) -> DataFrame:
    """Return one row per input row, with the key and id of its component's first document as ``first``."""
    rows = _build_matrix_rows(documents, similarity)
    components = _find_components(
        find_links(
            _BlockMatrixProduct(
                documents, rows.where("node = number AND size > 0"), similarity
            )
        )
    )
    rows = rows.drop("prefix").join(
        components.per_node(components.nodes), "node", "left"
    )
    n_links = fill_null("links", 0) + F.col("copies") - 1
    rows = rows.withColumns({"group": F.coalesce("group", "node"), "n_links": n_links})
    doc_ref = F.struct("document", "doc_id")
    representatives = (
        rows.where("n_links > 0").groupBy("group").agg(F.min(doc_ref).alias("first"))
    )
    return rows.join(prepare_lookup_table(representatives), "group", "left").withColumn(
        "first", F.coalesce("first", doc_ref)
    )


def link_similar_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row, with no false negatives.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. Shingles are compared by 64-bit hashes.
    A text with fewer words than a shingle forms a single shingle, and null or blank text has no links.
    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the other rows it
    links to directly. Null ids sort last, duplicate rows link to each other, and other columns are ignored.
    Texts are never truncated, and empty input gives an empty result.
    """
    return _assign_components(
        documents, similarity, _BlockMatrixProduct.all_links
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``link_similar_documents`` component, preserving all columns."""
    linked = _assign_components(
        documents, similarity, _BlockMatrixProduct.connecting_links
    ).where("n_links > 0")
    document_counts = linked.groupBy(
        "document", (F.col("document") == F.col("first.document")).alias("is_first")
    ).count()
    duplicates, duplicate_count, has_duplicate_representatives = store_with_metrics(
        document_counts.where("NOT is_first OR count > 1").drop("count"),
        F.count("*"),
        F.bool_or("is_first"),
    )
    keyed = wrap_row(documents).withColumn(
        "document", document_key("row.doc_id", "row.text")
    )
    flagged = keyed.join(
        broadcast_if_small(duplicates, duplicate_count), "document", "left"
    )
    deduplicated = flagged.where("is_first IS NULL")
    if has_duplicate_representatives:
        deduplicated = deduplicated.union(
            flagged.where("is_first").dropDuplicates(["document"])
        )
    return unwrap_row(deduplicated)

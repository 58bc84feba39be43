"""Test data and assertion helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "key",
    "shard",
    "id",
    "node",
    "size",
    "count",
    "found",
    "content",
    "start",
    "odd.name",
)

# Null, empty and blank texts, a null id, an id with two texts, a duplicate row, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (None, "a text without any id at all"),
    (9004, "one id with a first text"),
    (9004, "the same id and quite another text"),
    (9005, "this whole row comes twice"),
    (9005, "this whole row comes twice"),
    (-7, "Ünïcode NBSP \x00 nul 🙂 İstanbul " + "x" * 200),
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS`` to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(arrow_table, schema)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Sample words from a Zipf-like distribution, skewed towards the start of the vocabulary."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, substitutions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def split(text: str | None) -> list[bytes]:
    """Split ``text`` into UTF-8 encoded words on ASCII whitespace."""
    return (text or "").encode().split()


def assert_columns_pass_through(df: DataFrame) -> None:
    """Assert that the extra columns added by ``table`` are unchanged."""
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [CONFLICTING_COLUMNS]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))

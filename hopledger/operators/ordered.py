"""Skew-resistant window functions.

A standard window sends all rows of a key to one task. ``OrderedRows`` first range-partitions each hot key
into slices of consecutive rows. Windows then run per slice, and a one-row aggregate of each slice carries
state across slice boundaries. The result matches a standard window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hopledger.functions.columns import ColumnOrName, as_json, fill_null
from hopledger.session import checkpoint_and_count, cut_lineage, get_shuffle_partitions

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 20

Aggregate = Callable[[ColumnOrName], Column]


def _sample_range_bounds(positions: DataFrame, row_count: int) -> list[Row]:
    """Return range bounds that split the hot keys evenly, at most about two per shuffle partition.

    The bounds come from a sample whose size depends on the partition count, not the data volume.
    """
    num_partitions = get_shuffle_partitions(positions.sparkSession)
    if row_count < _SAMPLES_PER_SLICE:
        return []
    sample = positions.sample(
        min(1.0, num_partitions * _SLICES_PER_TASK * _SAMPLES_PER_SLICE / row_count),
        seed=0,
    )
    row_number = F.row_number().over(
        Window.partitionBy("position.key").orderBy("position")
    )
    bounds = sample.withColumn("place", row_number).where(
        F.col("place") % _SAMPLES_PER_SLICE == 0
    )
    return bounds.select("position.key", as_json("position").alias("text")).collect()


def find_slice_index(position: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the entries of the sorted array ``bounds`` at or before ``position``, using binary search."""
    strides = F.lit([2**power for power in reversed(range(num_bounds.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, index + stride) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each key, with chainable methods that add window columns.

    ``order`` should be unique within a key, because tied rows cannot be split across slices.
    With no keys, the whole table is one sequence. The input is scanned several times, so use
    ``checkpointed`` instead of ``of`` if it is expensive to compute.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedRows:
        """Detect hot keys and assign their slice indexes. Other keys are not split and get a null index."""
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        position = F.struct(key_hash.alias("key"), *order)
        positions = df.select(position.alias("position"))
        bounds = _sample_range_bounds(
            positions, df.count() if row_count is None else row_count
        )
        index = F.lit(None).cast("int")
        if bounds:
            bounds_json = F.lit(f"[{','.join(b.text for b in bounds)}]")
            bounds_col = F.sort_array(
                F.from_json(
                    bounds_json, ArrayType(positions.schema["position"].dataType)
                )
            )
            index = F.when(
                key_hash.isin({b.key for b in bounds}),
                find_slice_index(position, bounds_col, len(bounds)),
            )
        return cls(df.withColumn(SLICE_COLUMN, index), keys, order, bool(bounds))

    @classmethod
    def checkpointed(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Like ``of``, but checkpoint ``df`` first so it is computed only once."""
        checkpointed_df, row_count = checkpoint_and_count(df)
        return cls.of(checkpointed_df, keys, order, row_count)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def within_slice(self) -> WindowSpec:
        """The window over the rows of one slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def so_far_in_slice(self) -> WindowSpec:
        """The window from the start of a slice through the current row."""
        return self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def earlier_slices(self) -> WindowSpec:
        """The window over a key's preceding slices, for a DataFrame with one row per slice."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def previous(self, **values: ColumnOrName) -> OrderedRows:
        """Add each value from the previous row (``lag``); null for a key's first row."""

        def lag_expr(value: ColumnOrName, carry: Column) -> Column:
            has_previous = F.lag(F.lit(True)).over(self.within_slice)
            return F.when(has_previous, F.lag(value).over(self.within_slice)).otherwise(
                carry
            )

        return self._add(
            values,
            lag_expr,
            lambda value: F.max_by(value, F.struct(*self.order)),
            F.last,
        )

    def following(self, **values: ColumnOrName) -> OrderedRows:
        """Add each value from the next row (``lead``); null for a key's last row."""

        def lead_expr(value: ColumnOrName, carry: Column) -> Column:
            has_next = F.lead(F.lit(True)).over(self.within_slice)
            return F.when(has_next, F.lead(value).over(self.within_slice)).otherwise(
                carry
            )

        def first_in_slice(value: ColumnOrName) -> Column:
            return F.min_by(value, F.struct(*self.order))

        return self._add(values, lead_expr, first_in_slice, F.last, backwards=True)

    def running_sum(self, **values: ColumnOrName) -> OrderedRows:
        """Add the cumulative sum of each value, including the current row; nulls count as 0."""

        def sum_expr(value: ColumnOrName, carry: Column) -> Column:
            return fill_null(F.sum(value).over(self.so_far_in_slice), 0) + fill_null(
                carry, 0
            )

        return self._add(values, sum_expr, F.sum, F.sum)

    def greatest_before(self, **values: ColumnOrName) -> OrderedRows:
        """Add the maximum of each value over all preceding rows; null for a key's first row."""
        preceding_window = self.within_slice.rowsBetween(Window.unboundedPreceding, -1)

        def max_expr(value: ColumnOrName, carry: Column) -> Column:
            return F.greatest(F.max(value).over(preceding_window), carry)

        return self._add(values, max_expr, F.max, F.max)

    def last_known(self, **values: ColumnOrName) -> OrderedRows:
        """Add a forward-filled copy of each value: its last non-null occurrence at or before the current row."""

        def last_non_null(value: ColumnOrName) -> Column:
            return F.last(value, ignorenulls=True)

        def forward_fill_expr(value: ColumnOrName, carry: Column) -> Column:
            return F.coalesce(last_non_null(value).over(self.so_far_in_slice), carry)

        def last_in_slice(value: ColumnOrName) -> Column:
            return F.max_by(value, F.when(F.isnotnull(value), F.struct(*self.order)))

        return self._add(values, forward_fill_expr, last_in_slice, last_non_null)

    def _add(
        self,
        values: Mapping[str, ColumnOrName],
        row_fn: Callable[[ColumnOrName, Column], Column],
        slice_agg: Aggregate,
        merge_agg: Aggregate,
        backwards: bool = False,
    ) -> OrderedRows:
        """Add ``row_fn(value, carry)``, where ``carry`` aggregates earlier slices (later ones if ``backwards``)."""
        if not self.has_cuts:
            new_cols = {
                name: row_fn(value, F.lit(None)) for name, value in values.items()
            }
            return replace(self, sliced=self.sliced.withColumns(new_cols))

        slice_id = F.struct(*self.keys, SLICE_COLUMN)
        carry_window = (
            self.earlier_slices.orderBy(F.desc(SLICE_COLUMN))
            if backwards
            else self.earlier_slices
        )
        carry = F.struct(
            *(merge_agg(name).over(carry_window).alias(name) for name in values)
        )
        carry_by_slice = cut_lineage(
            self.sliced.where(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(slice_agg(value).alias(name) for name, value in values.items()))
            .select(slice_id.alias("_into"), carry.alias("_carried"))
        )
        # Safe to broadcast: there are at most two slices per range bound, regardless of table size.
        joined = self.sliced.join(
            F.broadcast(carry_by_slice), slice_id == F.col("_into"), "left"
        )
        new_cols = {
            name: row_fn(value, F.col(f"_carried.{name}"))
            for name, value in values.items()
        }
        return replace(
            self, sliced=joined.withColumns(new_cols).drop("_into", "_carried")
        )

"""General column helpers: defaults, conditions, JSON and array difference."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

ColumnOrName = Column | str

# By default, Spark serializes timestamps to JSON with only millisecond precision.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: bool | int | float | str) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested value from a single JSON literal. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` without re-evaluating ``value`` for each array element that ``func`` iterates over."""
    return F.transform(F.array(value), func)[0]


def _coalesce_default(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _coalesce_default(element, data_type.elementType)
        )
        return F.coalesce(elements, F.array())
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _coalesce_default(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    if isinstance(data_type, StringType):
        return fill_null(value, "")
    return F.coalesce(value, F.lit(0).cast(data_type))


def with_defaults(df: DataFrame, *column_names: str) -> DataFrame:
    """Recursively replace nulls in the given columns with 0, '', false or an empty array.

    The node omits default values from its messages, so a null is equivalent to the default.
    """
    return df.withColumns(
        {
            name: _coalesce_default(F.col(name), df.schema[name].dataType)
            for name in column_names
        }
    )


def as_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON so that every non-null field round-trips exactly."""
    return F.to_json(value, _JSON_TIMESTAMP_OPTIONS)


def array_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distinct elements of ``left`` that are not in ``right``, sorted ascending with nulls first.

    Null elements compare equal. The result is null if either array is null.
    """
    return F.sort_array(F.array_except(left, right))

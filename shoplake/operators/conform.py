"""Conforming monthly tables to the standard event types and merging them."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Monthly tables are recognised by this literal name prefix.
MONTHLY_PREFIX = "data_20"


def _conform_column(column: str, source: T.DataType, target: T.DataType):
    col = F.col(column)
    if source == target:
        return col
    if isinstance(target, T.TimestampType) and isinstance(source, T.TimestampNTZType):
        # A wall-clock time is read as UTC; the session zone is pinned to UTC.
        return col.cast(T.TimestampType())
    if isinstance(target, T.DecimalType) and isinstance(source, (T.DoubleType, T.FloatType)):
        # Spark converts a double through its shortest decimal text and rounds
        # half-up; a value that does not fit becomes NULL instead of failing.
        return col.try_cast(target)
    return col.try_cast(target)


def conform_schema(df: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Cast ``df`` column by column to ``schema``, keeping every row.

    Columns are matched by name; a value that cannot be represented in the
    target type becomes NULL.  Columns of ``schema`` that ``df`` lacks are added
    as typed NULLs.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name in present:
            expr = _conform_column(field.name, present[field.name], field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        columns.append(expr.alias(field.name))
    return df.select(*columns)


def conform_loose_month(loose: DataFrame) -> DataFrame:
    """The hand-loaded month in the standard event types, row for row."""
    return conform_schema(loose, EVENT_SCHEMA)


def monthly_tables(tagged_events: DataFrame, prefix: str = MONTHLY_PREFIX) -> DataFrame:
    """Rows of the monthly tables, selected by a literal ``source_table`` prefix."""
    return tagged_events.where(F.col("source_table").startswith(prefix))


def union_months(frames: Iterable[DataFrame]) -> DataFrame:
    """N-way UNION ALL of monthly event tables; every repeat stays.

    Each input is conformed to the standard types first, so a loosely typed
    month cannot widen the merged price column to a float.
    """
    frames = [conform_schema(f, EVENT_SCHEMA) for f in frames]
    if not frames:
        raise ValueError("no monthly table to merge")
    return reduce(DataFrame.unionByName, frames)


def merge_months(tagged_events: DataFrame, loose: DataFrame) -> DataFrame:
    """The merged event table M: all monthly tables plus the conformed loose month."""
    months = monthly_tables(tagged_events).select(*EVENT_COLUMNS)
    return union_months([months, conform_loose_month(loose)])

"""Reading an event relation from a SQL database in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import EVENT_SCHEMA
from shoplake.operators.conform import conform_schema


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` ranges of ``column``.

    Each range becomes one task with its own query, so the relation is read in
    parallel instead of through one connection.  The bounds only decide the
    split; rows outside them are still read by the first and last ranges.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_events_from_database(
    spark: SparkSession, url: str, table: str, column: str, lower_bound: int, upper_bound: int,
    num_partitions: int, properties: dict[str, str] | None = None,
) -> DataFrame:
    """An event relation from a database, conformed to the standard event types."""
    raw = read_database(spark, url, table, column, lower_bound, upper_bound, num_partitions, properties)
    return conform_schema(raw, EVENT_SCHEMA)

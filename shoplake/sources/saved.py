"""Tables that jobs write, kept in Spark's catalog.

``replace`` writes a table whole under a new name and then points the view of
the table's own name at it.  Readers see the old rows until the new ones are
complete, also when a write fails.  Earlier versions stay in the database, as
``<table>_<hexadecimal digits>``, until their owner drops them.

``overwrite_partitions`` replaces only those partitions that its rows fall in,
such as the months or files that a load brings.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import materialize, shared_folder

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def database(spark: SparkSession, folder: str) -> str:
    """The database of the tables made from one data folder, created when first needed.

    With a metastore its tables lie in the warehouse.  Without one they last as long as
    the session, and lie in the session's shared folder.
    """
    name = f"shoplake_{hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]}"
    if not spark.catalog.databaseExists(name):
        lasting = spark.conf.get("spark.sql.catalogImplementation") == "hive"
        place = "" if lasting else f" LOCATION '{shared_folder(spark)}/{name}'"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{place}")
    return name


def location(spark: SparkSession, name: str) -> str:
    """The folder of a database."""
    return spark.catalog.getDatabase(name).locationUri.rstrip("/")


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new table whose name starts with ``table``; return the name."""
    name = f"{table}_{uuid.uuid4().hex}"
    df.write.saveAsTable(name)
    return name


def replace(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the contents of ``table`` once it is written; return the rows written."""
    name = write_version(df, table)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {name}")
    return df.sparkSession.table(name)


def read(spark: SparkSession, table: str) -> DataFrame:
    """A table with what other sessions, such as those of streams, have added to it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append(df: DataFrame, table: str) -> None:
    """Add ``df`` to ``table``, which is created when it doesn't exist."""
    df.write.mode("append").saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str, column: str) -> None:
    """Replace those partitions of ``table``, by ``column``, that ``df`` has rows of.

    Spark moves the new files in only after all of them are written, so a rerun after a
    stop gives the same table.  An empty text as partition is stored as NULL.
    """
    spark = df.sparkSession
    rows = df.select(*[c for c in df.columns if c != column], column)
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], rows.schema).write.partitionBy(column).saveAsTable(table)
    before = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)


def _name(column: str) -> Column:
    """A partition as text; Spark stores an empty text as NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def of_partitions(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` of the partitions that ``wanted`` lists, one row for each.

    The list is sent to the rows, since moving them by partition would gather each one in a task.
    """
    listed = F.broadcast(wanted.select(_name(column).alias("_wanted")))
    return rows.join(listed, _name(column) == F.col("_wanted"), "left_semi")


def _contents(df: DataFrame, column: str) -> DataFrame:
    """``column``, and a count and hash sum of its rows that don't depend on their order."""
    values = [c for c in sorted(df.columns) if c != column]
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    return df.groupBy(_name(column).alias(column)).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(row.cast("decimal(38,0)")).alias("_hashes")
    )


def sync_partitions(df: DataFrame, table: str, column: str) -> DataFrame:
    """Bring ``table`` up to ``df``, writing only new and changed partitions; return the rows.

    Partitions that are equal already are read once and never written again.  Those that
    ``df`` no longer has stay stored but aren't returned.
    """
    spark = df.sparkSession
    wanted = materialize(_contents(df, column))
    changed = wanted
    if spark.catalog.tableExists(table):
        changed = materialize(wanted.subtract(_contents(spark.table(table), column).select(*wanted.columns)))
    if not changed.isEmpty() or not spark.catalog.tableExists(table):
        overwrite_partitions(of_partitions(df, changed, column), table, column)
    return of_partitions(spark.table(table), wanted, column).select(*df.columns)

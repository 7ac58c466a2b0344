"""Readers of the shop's stored tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import prepare

SHOP_EVENTS = "shop_events"
LOOSE_MONTH = "loose_month"
EVENT_FILES = "event_files"
CATALOG_ROWS = "catalog_rows"
CSV_FILES = "csv_files"

# The hand-loaded February month carries no source_table; this is its table name.
LOOSE_MONTH_TABLE = "data_2023_feb"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly event tables already loaded, unioned, tagged by ``source_table``."""
    return read_table(spark, folder, SHOP_EVENTS)


def loose_month(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-loaded month with loose types (wall-clock time, float price, int user)."""
    return read_table(spark, folder, LOOSE_MONTH)


def event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landing files, one row per text line: ``file_name, line_no, line``."""
    return read_table(spark, folder, EVENT_FILES)


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalogue records as delivered, tagged by ``source_file``."""
    return read_table(spark, folder, CATALOG_ROWS)


def csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV files, one row per delivery: ``delivery_no, path, content``."""
    return read_table(spark, folder, CSV_FILES)

"""The product catalogue: record checks, per-file verdicts and consolidation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import (
    BRAND_MAX_LENGTH,
    CATEGORY_CODE_MAX_LENGTH,
    ITEM_COLUMNS,
    PRODUCT_ID_MAX,
    PRODUCT_ID_MIN,
)

LOADED = "loaded"
REJECTED = "rejected"


def breaks_limits() -> Column:
    """True for a record outside the catalogue's limits.

    The product id must lie in its range (NULL is allowed); brand and code may
    not exceed their lengths, counted in characters with blanks included.
    """
    pid = F.col("product_id")
    bad_id = pid.isNotNull() & ((pid < PRODUCT_ID_MIN) | (pid > PRODUCT_ID_MAX))
    long_brand = F.coalesce(F.char_length("brand") > BRAND_MAX_LENGTH, F.lit(False))
    long_code = F.coalesce(F.char_length("category_code") > CATEGORY_CODE_MAX_LENGTH, F.lit(False))
    return bad_id | long_brand | long_code


def catalog_verdicts(records: DataFrame, file_column: str = "source_file") -> DataFrame:
    """One verdict per catalogue file: a file with any bad record loads nothing.

    Columns: ``source_file, rows_loaded, rows_invalid, status``.
    """
    bad = breaks_limits()
    per_file = records.groupBy(F.col(file_column).alias("source_file")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(bad).alias("rows_invalid"),
    )
    ok = F.col("rows_invalid") == 0
    return per_file.select(
        "source_file",
        F.when(ok, F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("rows_invalid").cast("bigint").alias("rows_invalid"),
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
    )


def loaded_records(records: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Records of the files that load whole: every record of a rejected file is left out.

    The set of rejected files is one row per file, small next to the records,
    so Spark can broadcast it; the records themselves are not shuffled.
    """
    rejected = (
        records.where(breaks_limits()).select(F.col(file_column).alias("_file")).distinct()
    )
    return records.join(
        rejected, records[file_column].eqNullSafe(rejected["_file"]), "left_anti"
    )


def consolidate_items(records: DataFrame) -> DataFrame:
    """One row per product, taking the largest non-NULL value of each attribute.

    Each attribute is chosen on its own, so a row may combine values that never
    stood in one record.  Numbers compare numerically, text by code point.
    Records without a product id form one row of their own.  Aggregation is
    partial on each task before the shuffle, so repeated records cost little.
    """
    return records.groupBy("product_id").agg(
        F.max("category_id").alias("category_id"),
        F.max("category_code").alias("category_code"),
        F.max("brand").alias("brand"),
    ).select(*ITEM_COLUMNS)


def catalogue_conflicts(records: DataFrame) -> DataFrame:
    """Products whose records disagree on category number, code or brand."""
    per_product = (
        records.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("category_id").alias("category_ids"),
            F.count_distinct("category_code").alias("category_codes"),
            F.count_distinct("brand").alias("brands"),
        )
    )
    return per_product.where(
        (F.col("category_ids") > 1) | (F.col("category_codes") > 1) | (F.col("brands") > 1)
    )

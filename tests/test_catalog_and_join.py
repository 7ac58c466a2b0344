"""Catalogue consolidation, file verdicts and the enriching join."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from shoplake.operators import catalog as cat

RECORD = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category_id", T.DecimalType(20, 0)),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def _records(spark, rows):
    return spark.createDataFrame(
        [(p, None if c is None else Decimal(c), code, b, f) for p, c, code, b, f in rows], RECORD
    )


def test_consolidation_takes_each_maximum_separately(spark):
    items = _records(
        spark,
        [
            (1, "10", None, "Zeta", "a.csv"),
            (1, None, "a.b", "alpha", "a.csv"),
            (2, "99999999999999999999", None, None, "a.csv"),
            (None, "5", "x", "y", "a.csv"),
        ],
    )
    rows = {r["product_id"]: r for r in cat.consolidate_items(items).collect()}
    assert len(rows) == 3
    assert rows[1]["category_id"] == Decimal(10)
    assert rows[1]["category_code"] == "a.b"
    # Code-point order: lower case sorts after upper case.
    assert rows[1]["brand"] == "alpha"
    assert rows[2]["category_id"] == Decimal("99999999999999999999")


def test_a_file_with_one_bad_record_loads_nothing(spark):
    items = _records(
        spark,
        [
            (0, None, None, None, "good.csv"),
            (9999999, None, None, None, "good.csv"),
            (None, None, None, None, "good.csv"),
            (5, None, None, "b" * 21, "long_brand.csv"),
            (6, None, None, None, "long_brand.csv"),
            (10000000, None, None, None, "big_id.csv"),
            (-1, None, None, None, "neg_id.csv"),
            (7, None, "c" * 101, None, "long_code.csv"),
        ],
    )
    verdicts = {r["source_file"]: r for r in cat.catalog_verdicts(items).collect()}
    assert verdicts["good.csv"]["status"] == "loaded" and verdicts["good.csv"]["rows_loaded"] == 3
    for bad in ("long_brand.csv", "big_id.csv", "neg_id.csv", "long_code.csv"):
        assert verdicts[bad]["status"] == "rejected" and verdicts[bad]["rows_loaded"] == 0
    assert verdicts["long_brand.csv"]["rows_invalid"] == 1
    loaded = cat.loaded_records(items)
    assert sorted(r["source_file"] for r in loaded.select("source_file").distinct().collect()) == ["good.csv"]


def test_conflicts_count_distinct_values_exactly(spark):
    items = _records(
        spark,
        [(1, "1", "a", "Brand", "f"), (1, "1", "a", "brand", "f"), (2, "3", "b", "x", "f"), (2, "3", "b", "x", "f")],
    )
    rows = cat.catalogue_conflicts(items).collect()
    assert [(r["product_id"], r["records"], r["brands"]) for r in rows] == [(1, 2, 2)]

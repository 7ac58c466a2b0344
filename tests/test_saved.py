"""Writing, replacing and bringing up to date the tables that jobs keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.sources import saved


@pytest.fixture()
def table(spark, tmp_path):
    return f"{saved.database(spark, str(tmp_path))}.t"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_failed_write_keeps_the_old_table(spark, table):
    saved.replace(spark.createDataFrame([(1,)], "x int"), table)
    # Division by zero fails the write under ANSI mode.
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        saved.replace(spark.createDataFrame([(0,)], "x int").selectExpr("CAST(1 / x AS INT) AS x"), table)
    assert rows(spark.table(table)) == [(1,)]
    saved.replace(spark.table(table).selectExpr("x + 1 AS x"), table)
    assert rows(spark.table(table)) == [(2,)]


def test_only_given_partitions_are_replaced(spark, table):
    schema = "name string, x int"
    saved.overwrite_partitions(spark.createDataFrame([("a", 1), ("a", 2), ("b/#%=é", 3), ("", 4)], schema), table, "name")
    saved.overwrite_partitions(spark.createDataFrame([("a", 5)], schema), table, "name")
    assert rows(spark.table(table)) == [(3, "b/#%=é"), (4, None), (5, "a")]
    wanted = spark.createDataFrame([("",), ("a",)], "name string")
    assert rows(saved.of_partitions(spark.table(table), wanted, "name")) == [(4, None), (5, "a")]


def test_syncing_writes_changed_partitions_only(spark, table):
    schema = "name string, x int, y int"
    files = lambda: {r["name"]: r["f"] for r in spark.table(table).select("name", "_metadata.file_path").groupBy("name").agg(F.min("file_path").alias("f")).collect()}
    first = [("a", 1, None), ("a", 1, None), ("b", 2, 2), ("c", 3, 3)]
    assert rows(saved.sync_partitions(spark.createDataFrame(first, schema), table, "name")) == first
    before = files()
    second = [("a", None, 1), ("a", 1, None), ("b", 2, 2), ("d", 4, 4)]
    assert rows(saved.sync_partitions(spark.createDataFrame(second, schema), table, "name")) == sorted(second, key=str)
    after = files()
    assert before["b"] == after["b"] and before["a"] != after["a"]
    saved.sync_partitions(spark.createDataFrame(second, schema), table, "name")
    assert files() == after


def test_choosing_partitions_moves_no_rows(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the size of the list were unknown.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = saved.of_partitions(spark.range(9).selectExpr("id", "'a' AS name"), spark.sql("SELECT 'a' AS name"), "name")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan

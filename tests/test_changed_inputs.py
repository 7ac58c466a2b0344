"""Jobs follow their input tables when these change, or lie in several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.plans import analytics, ingest
from shoplake.sources import saved
from shoplake.streaming import jobs as streams

TABLES = ("shop_events", "loose_month", "event_files", "catalog_rows")


def _copy(spark, source, folder, change=None, files=3):
    """The tables of ``source`` as folders of several files, one of them changed."""
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if change and name in change:
            table = change[name](table)
        table.repartition(files).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def folder(spark, data_root, tmp_path):
    _copy(spark, f"{data_root}/sf0.001", tmp_path)
    return str(tmp_path)


def test_streams_read_folders_of_files(spark, folder):
    cleaned = ingest.clean_events(spark, folder)
    assert streams.stream_clean_events(spark, folder).count() == cleaned.count() > 0
    batch = {tuple(r) for r in ingest.ingest_event_files(spark, folder).collect()}
    assert {tuple(r) for r in streams.stream_ingest_landing(spark, folder).collect()} == batch != set()


def test_streams_start_anew_with_changed_tables(spark, data_root, folder):
    assert streams.stream_session_upsert(spark, folder).count() == analytics.session_summary(spark, folder).count()
    _copy(spark, f"{data_root}/sf0.001", folder, {"shop_events": lambda t: t.where("user_id % 2 = 0")})
    for _ in range(2):  # the second run resumes
        want = sorted(map(str, analytics.session_summary(spark, folder).collect()))
        assert sorted(map(str, streams.stream_session_upsert(spark, folder).collect())) == want


def test_warehouse_takes_the_new_catalogue(spark, data_root, folder):
    first = ingest.build_warehouse(spark, folder)
    assert first.where("brand = 'anew'").count() == 0
    branded = first.where("brand IS NOT NULL").count()
    _copy(spark, f"{data_root}/sf0.001", folder, {"catalog_rows": lambda t: t.withColumn("brand", F.lit("anew"))})
    assert ingest.build_warehouse(spark, folder).where("brand = 'anew'").count() >= branded > 0


def test_append_takes_new_monthly_tables(spark, data_root, folder):
    first = ingest.append_new_month(spark, folder).count()
    added = lambda t: t.union(t.limit(7).withColumn("source_table", F.lit("data_2023_zzz")))
    _copy(spark, f"{data_root}/sf0.001", folder, {"shop_events": added})
    assert ingest.append_new_month(spark, folder).count() == first + 7


def test_corrected_and_oddly_named_files_load(spark, tmp_path):
    # Made-up landing lines.
    line = "2023-03-01 00:00:0{} UTC,view,1,1.0,1,{}"
    months = f"{saved.database(spark, str(tmp_path))}.months"

    def load(names, rows):
        lines = [(n, 1, "header") for n in names] + [(n, k + 2, line.format(k, "0" * 32)) for n in names for k in range(rows)]
        frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
        return {r["source_table"]: r["rows_loaded"] for r in ingest.load_lines(frame, months).collect()}

    names = ["data#3.csv", "data[3].csv", "data 3%.csv", ".csv"]
    for rows in (1, 3):
        assert load(names, rows) == {n.removesuffix(".csv"): rows for n in names}
        stored = spark.table(months).groupBy("source_table").count().collect()
        assert {r["source_table"] or "": r["count"] for r in stored} == {n.removesuffix(".csv"): rows for n in names}

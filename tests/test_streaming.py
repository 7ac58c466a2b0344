"""Streaming jobs end equal to the batch rules, across restarts and late rows."""

from __future__ import annotations

import tempfile

from shoplake.operators import dedup
from shoplake.plans import analytics, reports
from shoplake.plans import warehouse as wh
from shoplake.schemas import EVENT_SCHEMA
from shoplake.sources import saved
from shoplake.streaming import jobs
from tests.events import events


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


# Made-up bursts; later files hold rows that are older than earlier ones.
ARRIVALS = [
    [(10, "view", 1, 2.0, 1, "A"), (10, "view", 1, 2.0, 1, "A"), (40, "purchase", 2, 5.0, 1, "A")],
    [(11, "view", 1, 2.0, 1, "A"), (12.5, "view", 1, 2.0, 1, "A"), (40, "purchase", 3, 5.0, 1, "A")],
    [(9.5, "view", 1, 2.0, 1, "A"), (None, "view", 1, 2.0, 1, "A"), (70, "purchase", 2, 0.0, 2, "B")],
    [(12, "view", 1, 2.0, 1, "A"), (100, "cart", 4, 1.0, None, "C"), (100, "purchase", 4, 1.0, None, "C")],
]


def _arrive(spark, folder, batch, i):
    events(spark, batch).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _run_in_two_sittings(spark, run):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, checkpoint = f"{saved.database(spark, source)}.t", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, batch in enumerate(ARRIVALS[:2]):
        _arrive(spark, source, batch, i)
    run(jobs.folder_stream(spark, f"{source}/*", EVENT_SCHEMA), table, checkpoint)
    # A restart with the same checkpoint only processes what arrived since.
    for i, batch in enumerate(ARRIVALS[2:], start=2):
        _arrive(spark, source, batch, i)
    out = run(jobs.folder_stream(spark, f"{source}/*", EVENT_SCHEMA), table, checkpoint)
    return out, events(spark, [row for batch in ARRIVALS for row in batch])


def test_clean_stream_equals_batch_cleaning(spark):
    out, everything = _run_in_two_sittings(spark, jobs.clean_stream)
    assert _sorted(out) == _sorted(dedup.clean_events(everything))


def test_event_mix_stream_counts_exactly_once(spark):
    out, everything = _run_in_two_sittings(spark, jobs.event_mix_stream)
    want = everything.groupBy("event_type").count().withColumnRenamed("count", "total")
    assert _sorted(out) == _sorted(want)


def test_revenue_stream_ignores_late_copies(spark):
    out, everything = _run_in_two_sittings(spark, jobs.daily_revenue_stream)
    rows = reports.revenue_rows_of(everything)
    assert _sorted(out.select("date", "revenue")) == _sorted(
        rows.groupBy(reports.day_start().alias("date")).agg(reports.exact_sum().alias("revenue"))
    )


def test_session_stream_upserts(spark):
    out, everything = _run_in_two_sittings(spark, jobs.session_upsert_stream)
    assert _sorted(out) == _sorted(analytics.session_summary_of(everything))


def test_landing_stream_loads_each_file_once(spark):
    header = "event_time,event_type,product_id,price,user_id,user_session"
    uuid = "0a9b42d5-ab37-4a96-8f16-7c6453983e57"
    files = {
        "a.csv": [header, f"2023-03-01 00:00:00 UTC,view,1,1.00,5,{uuid}"],
        "b.csv": [header, f"2023-03-01 00:00:00 UTC,view,1,1,5,{uuid}", "broken"],
        "c.csv": [header],
        "d.csv.bak": [header, "x"],
    }
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, checkpoint = f"{saved.database(spark, source)}.t", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "file_name string, line_no bigint, line string"
    for i, (name, lines) in enumerate(files.items()):
        rows = [(name, n + 1, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/file-{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        out = jobs.ingest_landing_stream(stream, table, checkpoint)
    got = {r["source_table"]: (r["rows_loaded"], r["rows_invalid"], r["status"]) for r in out.collect()}
    assert got == {"a": (1, 0, "loaded"), "b": (0, 1, "rejected"), "c": (0, 0, "loaded")}
    assert [r["source_table"] for r in jobs.landed_rows(spark, table).collect()] == ["a"]


def test_files_that_are_there_are_cleaned_in_one_batch(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in jobs.EVENT_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    sizes = []
    jobs.run_available(jobs.merged_stream(spark, folder), f"{folder}/checkpoint", lambda df, _: sizes.append(df.count()))
    assert sizes == [wh.merged(spark, folder).count()]
    assert _sorted(jobs.stream_clean_events(spark, folder)) == _sorted(wh.cleaned(spark, folder))


def test_sessions_are_written_once_however_many_files_there_are(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in jobs.EVENT_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cleaned = wh.cleaned(spark, folder)
    monkeypatch.setattr(wh, "cleaned", lambda *_: cleaned.repartition(80))
    out = jobs.stream_session_upsert(spark, folder)
    written = spark.table(jobs._place(spark, folder, "sessions", jobs.EVENT_TABLES)[0])
    assert written.count() == out.count()
    assert _sorted(out) == _sorted(analytics.session_summary_of(cleaned))

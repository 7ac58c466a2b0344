"""Writing jobs are safe to rerun and clean from the raw history."""

from __future__ import annotations

import os

from shoplake.plans import ingest, warehouse


def _count(df):
    return df.count()


def test_reruns_append_nothing_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ingest.merge_months(spark, folder)
    first = _count(ingest.append_new_month(spark, folder))
    second = _count(ingest.append_new_month(spark, folder))
    loaded = sum(r["rows_loaded"] for r in ingest.ingest_event_files(spark, folder).collect())
    assert first == second == warehouse.merged(spark, folder).count() + loaded


def test_refresh_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = sorted(map(tuple, ingest.monthly_refresh(spark, folder).collect()), key=str)
    b = sorted(map(tuple, ingest.monthly_refresh(spark, folder).collect()), key=str)
    assert a == b


def test_bad_file_fails_strict_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    verdicts = ingest.ingest_event_files(spark, folder).collect()
    rejected = [r["source_table"] for r in verdicts if r["status"] == "rejected"]
    if rejected:
        try:
            ingest.load_event_file(spark, folder, rejected[0] + ".csv")
        except ingest.RejectedFile:
            pass
        else:
            raise AssertionError("a rejected file loaded")

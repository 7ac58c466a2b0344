"""The demand forecast on weeks it has not seen."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.plans import models, warehouse


@pytest.mark.parametrize("weeks_ago", [0, 4])
def test_beats_the_same_weekday_of_the_last_week(spark, data_root, weeks_ago):
    sales = models.daily_units(warehouse.enriched(spark, os.path.join(data_root, "sf0.1")))
    sold = defaultdict(int, {(r["category"], r["date"]): r["units"] for r in sales.collect()})
    end = max(d for _, d in sold) - dt.timedelta(days=28 + 7 * weeks_ago)
    found = models.forecast_units(sales.where(F.col("date") <= F.lit(end))).collect()
    assert {r["date"] for r in found} == {end + dt.timedelta(days=k) for k in range(1, 29)}
    error = simple = 0
    for r in found:
        true = sold[r["category"], r["date"]]
        week_before = end - dt.timedelta(days=6 - (r["date"] - end - dt.timedelta(days=1)).days % 7)
        error += abs(r["units"] - true)
        simple += abs(sold[r["category"], week_before] - true)
    assert error < 0.9 * simple


def test_steady_and_new_categories(spark):
    day = lambda k: dt.date(2023, 1, 2) + dt.timedelta(days=k)
    # Made-up sales: 10 a day but 24 on Sundays; a category that began yesterday.
    rows = [("a", day(k), 24 if k % 7 == 6 else 10) for k in range(84)] + [("new", day(83), 0)]
    found = {(r["category"], r["date"]): r["units"] for r in models.forecast_units(spark.createDataFrame(rows, "category string, date date, units long"), 7).collect()}
    assert len(found) == 14 and all(found["new", day(84 + k)] == 0 for k in range(7))
    assert [round(found["a", day(84 + k)]) for k in range(7)] == pytest.approx([10] * 6 + [24], abs=2)


def test_no_sales(spark):
    assert models.forecast_units(spark.createDataFrame([], "category string, date date, units long")).count() == 0

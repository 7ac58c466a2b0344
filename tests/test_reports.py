"""Purchase reports on a hand-worked set of purchases."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans import distributions as dist
from shoplake.plans import reports
from tests.events import events

# All rows are purchases; times are given as seconds after 2022-10-01 00:00 UTC.
H = 3600
G3 = [
    (10 * H, "purchase", 1, 1.00, 1, "A"),
    (10 * H, "purchase", 2, 1.00, 1, "A"),
    (11 * H, "purchase", 1, 4.00, 1, "B"),
    (12 * H, "purchase", 1, -2.00, 2, "C"),
    (30 * 24 * H + 23 * H + 3599, "purchase", 3, 3.00, 3, None),
    (31 * 24 * H, "purchase", 9, 50.00, 1, None),
    (31 * 24 * H + H, "purchase", 1, None, 2, "C"),
]


@pytest.fixture(scope="module")
def g3(spark):
    return events(spark, G3)


def test_daily_buyers(g3):
    got = [(r["date"].date(), r["customers"]) for r in reports.daily_buyers_of(g3).collect()]
    assert got == [(dt.date(2022, 10, 1), 2), (dt.date(2022, 10, 31), 1), (dt.date(2022, 11, 1), 2)]


def test_monthly_sales_in_units(g3):
    got = [(r["date"].month, r["total_sales"]) for r in reports.monthly_sales_of(g3, unit=1).collect()]
    assert got == [(10, 8.0), (11, 50.0)]


def test_month_labels(g3):
    got = [r["month"] for r in reports.monthly_sales_of(g3, unit=1, label=True).collect()]
    assert got == ["Oct", "Nov"]


def test_daily_spend(g3):
    got = [r["avg_spend"] for r in reports.daily_spend_per_buyer_of(g3).collect()]
    assert got == [5.0, 3.0, 50.0]


def test_average_basket(g3):
    rows = {r["user_id"]: r for r in reports.average_basket_of(g3).collect()}
    assert rows[1]["basket_avg"] == 28.0
    assert rows[2]["basket_avg"] == -2.0
    assert rows[3]["basket_avg"] is None and rows[3]["total_transactions"] == 0


def test_price_summary(g3):
    r = dist.price_summary_of(g3).first()
    assert r["count"] == 6
    assert r["mean"] == pytest.approx(9.5)
    assert r["std"] == pytest.approx(19.947431, rel=1e-6)
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"]) == (-2.0, 1.0, 2.0, 3.75, 50.0)


def test_price_box_and_outliers(g3):
    r = dist.price_box_of(g3).first()
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (-2.0, 4.0, 1)
    outliers = [(float(o["price"]), o["occurrences"]) for o in dist.price_outliers_of(g3).collect()]
    assert outliers == [(50.0, 1)]


def test_event_mix_percent_rounds_half_up(spark):
    rows = [(i, "view", 1, 1.0, 1, "A") for i in range(7)] + [(100 + i, "cart", 1, 1.0, 1, "A") for i in range(1)]
    got = [(r["event_type"], r["total"], r["percent"]) for r in reports.event_mix(events(spark, rows)).collect()]
    assert got == [("view", 7, 87.5), ("cart", 1, 12.5)]

"""Estimates stay inside their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import approx, reports
from shoplake.plans.warehouse import cleaned


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return cleaned(spark, os.path.join(data_root, "sf0.01")).cache()


def test_daily_buyers_within_five_percent(clean):
    exact = {r["date"]: r["customers"] for r in reports.daily_buyers_of(clean).collect() if r["date"]}
    est = {r["date"]: r["customers_est"] for r in approx.approx_daily_buyers_of(clean).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_monthly_sessions_within_three_percent(clean):
    timed = clean.where(F.col("event_time").isNotNull())
    month = F.date_trunc("month", "event_time")
    exact = {
        r["m"]: r
        for r in timed.groupBy(month.alias("m"))
        .agg(
            F.count_distinct(F.when(F.col("user_session").isNotNull(), F.struct("user_id", "user_session"))).alias("s"),
            F.count_distinct("user_id").alias("u"),
        )
        .collect()
    }
    for r in approx.approx_monthly_sessions_of(clean).collect():
        e = exact[r["month"]]
        assert abs(r["sessions_est"] - e["s"]) <= 0.03 * e["s"]
        assert abs(r["users_est"] - e["u"]) <= 0.03 * e["u"]


def test_price_quartiles_rank_error(clean):
    prices = sorted(
        float(r["price"]) for r in reports.purchases_of(clean).where(F.col("price").isNotNull()).collect()
    )
    n = len(prices)
    r = approx.approx_price_quartiles_of(clean).first()
    for p, q in zip((0.25, 0.5, 0.75), (r["q1"], r["median"], r["q3"])):
        assert q in prices
        assert sum(v <= q for v in prices) >= (p - 0.01) * n
        assert sum(v < q for v in prices) <= (p + 0.01) * n

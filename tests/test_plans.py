"""Physical plans: no Python in the row path, no pair-everything joins, pruned scans."""

from __future__ import annotations

import importlib
import os

import pytest

LAZY_JOBS = [
    ("warehouse", "clean_events"),
    ("warehouse", "near_duplicate_pairs"),
    ("warehouse", "event_gaps"),
    ("warehouse", "enrich_events"),
    ("warehouse", "build_warehouse"),
    ("reports", "event_mix_report"),
    ("reports", "purchase_trends"),
    ("reports", "average_basket"),
    ("analytics", "brand_revenue_top"),
    ("analytics", "top_products_per_month"),
    ("analytics", "product_price_changes"),
    ("analytics", "session_summary"),
    ("analytics", "catalogue_coverage_by_month"),
    ("quality", "dedup_impact_by_month"),
    ("quality", "data_quality_profile"),
    ("approx", "approx_daily_buyers"),
    ("ingest", "landing_lines"),
    ("ingest", "event_line_violations"),
]


def _plan(spark, data_root, module, name):
    mod = importlib.import_module(f"shoplake.plans.{module}")
    df = getattr(mod, name)(spark, os.path.join(data_root, "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", LAZY_JOBS)
def test_no_python_and_no_pairing_joins(spark, data_root, module, name):
    plan = _plan(spark, data_root, module, name)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(spark, data_root, "reports", "monthly_sales")
    assert "StringStartsWith(source_table,data_20)" in plan
    # The event type is part of the cleaning key, so the purchase filter is
    # pushed through the cleaning into the scans: other types never affect
    # which purchases survive.
    assert "EqualTo(event_type,purchase)" in plan
    # The price filter is not a key and must stay above the cleaning.
    assert "GreaterThan(price" not in plan


def test_cleaning_combines_copies_before_shuffling(spark, data_root):
    plan = _plan(spark, data_root, "warehouse", "clean_events")
    lines = plan.splitlines()
    # Events move by group and time bucket; directly below that exchange copies
    # are already combined on each task.
    at = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "_bucket" in line)
    assert "HashAggregate" in lines[at + 1] and "_marker" in lines[at + 1]


@pytest.mark.parametrize("name", ["clean_events", "dedup_by_price", "dedup_across_sessions"])
def test_cleaning_shuffles_the_events_once(spark, data_root, name):
    lines = _plan(spark, data_root, "warehouse", name).splitlines()
    assert sum("Exchange hashpartitioning(" in line and "_bucket" in line for line in lines) == 1


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(spark, data_root, "analytics", "top_products_per_month")
    assert "WindowGroupLimit" in plan and "Partial" in plan

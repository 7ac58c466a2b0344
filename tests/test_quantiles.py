"""Exact quantiles and box-plot numbers."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.functions.quantiles import box_stats, exact_quantiles


def _frame(spark, values, groups=None):
    if groups is None:
        return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    return spark.createDataFrame(
        [(g, float(v) if v is not None else None) for g, v in zip(groups, values)], "g string, x double"
    )


@pytest.mark.parametrize(
    "values, quartiles, whiskers, n_out",
    [
        ([1, 2, 3, 4, 7], (2, 3, 4), (1, 7), 0),
        ([0, 0, 0, 100], (0, 0, 25), (0, 25), 1),
        ([5], (5, 5, 5), (5, 5), 0),
    ],
)
def test_box_edges(spark, values, quartiles, whiskers, n_out):
    r = box_stats(_frame(spark, values), "x").first()
    assert (r["q1"], r["median"], r["q3"]) == quartiles
    assert (r["whisker_low"], r["whisker_high"]) == whiskers
    assert r["n_outliers"] == n_out


def test_box_of_nothing(spark):
    r = box_stats(_frame(spark, [None]), "x").first()
    assert r["n"] == 0 and r["q1"] is None and r["whisker_low"] is None and r["n_outliers"] == 0


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.integers(-50, 50), min_size=1, max_size=200),
    st.sampled_from([2, 3, 8, 256]),
)
def test_quantiles_match_numpy(spark, values, splits):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    r = exact_quantiles(_frame(spark, values), "x", probs, splits=splits).first()
    want = np.quantile(np.array(values, dtype=float), probs)
    assert r["n"] == len(values)
    assert [r[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want))


def test_grouped_quantiles(spark):
    rng = np.random.default_rng(7)
    groups = [str(g) for g in rng.integers(0, 5, 500)]
    values = list(rng.normal(size=500).round(3))
    frame = _frame(spark, values, groups)
    for splits in (4, 256):
        out = {
            r["g"]: r
            for r in exact_quantiles(frame, "x", [0.25, 0.5], by=["g"], splits=splits).collect()
        }
        for g in set(groups):
            mine = np.array([v for gg, v in zip(groups, values) if gg == g])
            assert out[g]["n"] == len(mine)
            assert [out[g]["q0"], out[g]["q1"]] == pytest.approx(list(np.quantile(mine, [0.25, 0.5])))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=100))
def test_small_value_sets_with_default_splits(spark, values):
    probs = [0.25, 0.5, 0.75]
    r = exact_quantiles(_frame(spark, values), "x", probs).first()
    assert [r["q0"], r["q1"], r["q2"]] == pytest.approx(list(np.quantile(np.array(values, dtype=float), probs)))

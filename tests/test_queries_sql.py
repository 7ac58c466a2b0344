"""Every job of (spark, folder) against the same result stated in SQL, run on DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.sql_compare import compare

MODULES = [
    "shoplake.plans.warehouse",
    "shoplake.plans.reports",
    "shoplake.plans.distributions",
    "shoplake.plans.analytics",
    "shoplake.plans.merchandising",
    "shoplake.plans.quality",
    "shoplake.plans.approx",
    "shoplake.plans.ingest",
    "shoplake.streaming.jobs",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            fn = attr[:-4].lower()
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out.append(pytest.param(name, fn, id=f"{name.rsplit('.', 1)[1]}.{fn}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, query", _pairs())
def test_query_matches_sql(spark, data_root, scale, module, query):
    folder = os.path.join(data_root, scale)
    mod = importlib.import_module(module)
    assert callable(getattr(mod, query, None)), f"no job for {query.upper()}_SQL"
    result = getattr(mod, query)(spark, folder)
    problem = compare(result, getattr(mod, f"{query.upper()}_SQL"), folder, rel=1e-9)
    assert problem is None, problem

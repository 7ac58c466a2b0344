"""Building small event frames for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplake.schemas import EVENT_SCHEMA

BASE = dt.datetime(2022, 10, 1, 0, 0, 0)


def at(seconds):
    """A time ``seconds`` after 2022-10-01 00:00:00 UTC, or None."""
    if seconds is None:
        return None
    return BASE + dt.timedelta(seconds=seconds)


def events(spark, rows):
    """Rows of (seconds, type, product, price, user, session) as an event frame."""
    data = [
        (at(t), ty, p, None if pr is None else Decimal(str(pr)).quantize(Decimal("0.01")), u, s)
        for t, ty, p, pr, u, s in rows
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)

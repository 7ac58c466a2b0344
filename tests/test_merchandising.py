"""Open carts, the completed catalogue and reconciled exports on small rows with known answers."""

from __future__ import annotations

import random
from decimal import Decimal

from shoplake.plans import merchandising
from tests.events import at, events


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_open_carts(spark):
    rows = [
        (0, "cart", 1, 5, 7, "A"),
        (10, "remove_from_cart", 1, 5, 7, "B"),
        (10, "cart", 1, 9, 7, "A"),  # at the time of the removal: not open
        (20, "cart", 1, 4, 7, "A"),
        (30, "cart", 1, 0, 7, None),  # without a price
        (40, "view", 1, 3, None, "C"),
        (40, "view", 1, 6, 8, "C"),
        (50, "Purchase", 1, -1, 7, "A"),  # another type
        (5, "cart", 2, None, 7, "A"),
        (None, "purchase", 2, 5, 7, "A"),
        (5, "cart", 3, 5, 7, "A"),
        (6, "purchase", 3, 5, 7, "A"),
    ]
    found = result(merchandising.open_carts_of(events(spark, rows)))
    assert found == [(7, 1, at(20), at(30), 2, Decimal("4.00"), Decimal("6.00")), (7, 2, at(5), at(5), 1, None, None)]


def test_completed_catalogue_is_stable(spark):
    rng = random.Random(5)
    codes, brands = ["a.b", "a.c", "é", None], [" Runail", "runail", "RUNAIL ", "Été", "été", " ", "", None]
    rows = [(k, rng.choice([Decimal(1), Decimal(2), Decimal(3), None]), rng.choice(codes), rng.choice(brands)) for k in range(200)]
    rows.append((None, None, "unknown", None))
    items = spark.createDataFrame(rows, "product_id int, category_id decimal(20,0), category_code string, brand string")
    once = merchandising.completed(items)
    assert result(merchandising.completed(once)) == result(once)
    before, after = {r[0]: r for r in rows}, {r[0]: r for r in map(tuple, once.collect())}
    assert before.keys() == after.keys()
    assert all(b is None or b == a for k in before for b, a in zip(before[k][:3], after[k][:3]))
    assert len({r[3] for r in after.values()} - {None}) == 2
    assert after[None] == (None, None, "unknown", None)

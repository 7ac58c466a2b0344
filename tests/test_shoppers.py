"""Visits, people, purchase journeys and recommendations against plain loops."""

from __future__ import annotations

import random

import pytest

from shoplake.functions.components import connected_components
from tests.events import at, events

TYPES = ["view", "view", "cart", "remove_from_cart", "purchase", "Purchase", None]


def made_up(seed, n=600):
    """Random events of a few shoppers, one of them very busy, many at equal times or exactly 30 minutes apart."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        user = rng.choice([1, 1, 1, 2, 3, 4, None])
        time = rng.choice([None, 1800 * rng.randrange(60), 1800 * rng.randrange(60) + rng.choice([0.5, 1, 900])])
        rows.append((time, rng.choice(TYPES), rng.choice([1, 2, 3, None]), 1.0, user, rng.choice(["A", "B", "C", None])))
    return rows


def result(df):
    return sorted(map(tuple, df.collect()))


def union_find(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return sorted((x, find(x)) for x in root)


def test_components_of_random_links_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    links = [(a, b) for a, b in links if a != b]
    chain = rng.sample(range(1_000, 1_200), 200)
    links += list(zip(chain, chain[1:])) + [(2_500, k) for k in range(2_000, 3_000) if k != 2_500] + [(5, 5), (5, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert result(found) == union_find([p for p in links if None not in p and p != (5, 5)])

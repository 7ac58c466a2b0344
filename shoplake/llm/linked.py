"""Connected groups of a link table, and pairs between groups, by joins and groupings."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.staging import staged


def connected_groups(links: DataFrame) -> DataFrame:
    """Give every linked item the smallest item that it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; either order,
    repeats and self-links are allowed, rows with a null are ignored.  Returns
    ``item, group`` with one row for each item that a link between two different
    items names, so an empty table gives an empty one.

    Every item hands its smallest neighbour on to its other neighbours, first to
    the larger ones and then to all that are no larger than itself.  Chains halve
    and each group ends as a star around its smallest item, in a number of steps
    that grows with the logarithm of the group's size.  Minima are combined before
    they are shuffled, and no group's items meet in one task.
    """
    stars = staged(_tidy(links), "links")
    while True:
        larger = _handed_on(_both_ways(stars), only_larger=True)
        smaller = _handed_on(larger, only_larger=False)
        after = staged(smaller, "links")
        if _print(after) == _print(stars):
            break
        stars = after
    centres = stars.select(F.col("b").alias("item"), F.col("b").alias("group")).distinct()
    return stars.select(F.col("a").alias("item"), F.col("b").alias("group")).unionByName(centres)


#: Items that share a key and meet in one task, on average.
PIECE = 1_000

#: A round that finds fewer links than one in so many comparisons is the last.
RARE = 100


def _largest(members: DataFrame, key: str) -> DataFrame:
    """``key, main, size`` of the keys with several groups: the largest group, and how many items there are."""
    sizes = members.groupBy(key, "group").agg(F.count("*").alias("size"))
    main = F.max_by("group", F.struct("size", "group")).alias("main")
    return sizes.groupBy(key).agg(main, F.sum("size").alias("size"), F.count("*").alias("groups")).where("groups > 1").drop("groups")


def _both_sides(pairs: DataFrame, details: DataFrame, alike: Column) -> DataFrame:
    """Those of ``id_a, id_b`` that are ``alike`` by their details, as ``a, b``."""
    for side in "ab":
        pairs = pairs.join(details.select(*(F.col(c).alias(f"{c}_{side}") for c in details.columns)), f"id_{side}")
    return pairs.where(alike).select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


def linked_in_rounds(
    links: DataFrame, members: DataFrame, key: str, details: DataFrame, alike: Column, confirmed: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Extend ``links`` by comparing every item with a few of its key's largest group.

    ``members`` has ``key, id``, and ``details`` is compared by ``alike`` as in ``pairs_across``.  In each
    round an item outside the largest group of a key meets one member of it, another one each
    time.  ``confirmed`` returns the true links among pairs ``a, b``.  Rounds end when fewer than one
    comparison in RARE gives a link.  Their work grows with the number of members, and they join nearly all of a
    large group, whose remaining pairs then need no comparison.

    Returns all links, and ``key, id, group`` of the members.
    """
    for turn in count():
        groups = connected_groups(links)
        placed = staged(members.join(groups, members["id"] == groups["item"], "left").select(key, "id", F.coalesce("group", "id").alias("group")), "placed")
        place = F.xxhash64("id", F.lit(turn))
        piece = F.pmod(F.xxhash64(place, F.lit(1)), F.ceil(F.col("size") / PIECE))
        dealt = placed.join(_largest(placed, key), key).withColumns({"_place": place, "_piece": piece})
        before = Window.partitionBy(key, "_piece").orderBy("_place", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        partner = F.last(F.when(F.col("group") == F.col("main"), F.col("id")), ignorenulls=True).over(before)
        met = dealt.withColumn("id_b", partner).where("group <> main AND id_b IS NOT NULL").select(F.col("id").alias("id_a"), "id_b").distinct()
        met = staged(met, "met")
        found = staged(confirmed(staged(_both_sides(met, details, alike), "likely")), "found")
        links = links.unionByName(found)
        if found.count() * RARE <= met.count():
            return links, placed


def pairs_across(members: DataFrame, key: str, details: DataFrame, alike: Column) -> DataFrame:
    """Pairs ``a, b`` of items that share a ``key``, lie in different groups and are ``alike``.

    ``members`` has ``key, id, group`` and ``details`` has one row for each ``id`` with what
    ``alike`` compares.  ``alike`` finds every column, ``key`` included, under the names
    ``<column>_a`` and ``<column>_b``.  Each pair is returned once, larger id first.

    The largest group of a key is never compared with itself: the work is the number of
    items outside it times all, so a key whose items are nearly all connected costs little.
    """
    mixed = staged(members.join(_largest(members, key).drop("size"), key).join(details, "id"), "mixed")
    outside, every = (mixed.select(*(F.col(c).alias(f"{c}_{side}") for c in mixed.columns)) for side in "ab")
    outside = outside.where("group_a <> main_a")
    shared = F.col(f"{key}_a") == F.col(f"{key}_b")
    once = (F.col("group_b") == F.col("main_b")) | (F.col("group_a") < F.col("group_b"))
    met = outside.join(every, shared & (F.col("group_a") != F.col("group_b")) & once & alike)
    return met.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, larger item first."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))


def _handed_on(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every item to the smallest of them (or to the item itself)."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = links.join(least, "a")
    if only_larger:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select("a", F.col("m").alias("b"))
        out = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
    return out.where("a <> b").distinct()


def _print(links: DataFrame) -> tuple:
    """A fingerprint of a set of links."""
    mark = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.bit_xor(F.xxhash64(mark, "b"))).first())

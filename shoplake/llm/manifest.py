"""A Merkle tree over a dataset, with a proof for each row, by joins on leaf intervals.

Every row is a leaf.  The leaves of a source, in the order of their ids, make a tree; the
sources' roots, in the order of the sources, make another one above them.  So a row can be
checked against the dataset's root with the digests on its path alone.

Each node is labelled with the interval of leaf ranks that it covers.  Levels are built upwards
by grouping intervals, a third of the rows each time.  Then paths are handed down: a node is
joined to the one that contains its interval, by the interval's place on that level, and
the parts of the parent outside it are its siblings.  No source's rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.staging import lookup, read_corpus, staged

#: Children of a node.
FANOUT = 3

#: The columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values that cannot be mistaken for each other: ``-`` for null, else ``<bytes>:<value>``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number for each ``source``), ``size`` and the rank ``lo`` within it.

    Rows are dealt by ranges of source and order, so a large source is spread over tasks; only
    the number of its rows in each part is added up.
    """
    dealt = rows.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
    placed = staged(dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "placed")
    parts = placed.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    source = Window.partitionBy("source")
    before = F.sum("rows").over(source.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    parts = staged(
        parts.select(
            F.col("source").alias("part_source"), F.col("part").alias("part_no"), "first", before.alias("before"),
            F.min("first").over(source).alias("tree"), F.sum("rows").over(source).alias("size"),
        ),
        "parts",
    )
    known = placed.join(lookup(parts), F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
    lo = F.col("before") + F.col("place") - F.col("first")
    return known.withColumn("lo", lo).drop("part_source", "part_no", "part", "place", "first", "before")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level from the leaves up: ``tree, size, lo, hi, digest, children``."""
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        several = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        grouped = several.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("at")).agg(children.alias("children"))
        parents = grouped.select(
            "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
        )
        levels.append(staged(parents, "level"))
    return levels


def _covers_all() -> Column:
    return (F.col("lo") == 0) & (F.col("hi") == F.col("size"))


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the ``path`` from each to the root, and what ``tops`` says of its tree.

    ``tops`` has ``tree, path`` and more for each tree.  A path lists, level by level,
    the siblings ``before`` and ``after`` a node.
    """
    passed = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes = levels[level]
        placed = nodes.where(_covers_all()).join(lookup(tops), "tree")
        if above is not None:
            at = lambda lo: F.floor(F.col(lo) / FANOUT ** (level + 1))
            parents = above.select("tree", at("lo").alias("at"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("family"), "path", *passed)
            inside = nodes.where(~_covers_all()).withColumn("at", at("lo")).join(parents, ["tree", "at"])
            inside = inside.where("from <= lo AND hi <= to")
            siblings = F.expr(
                "struct(array_join(transform(filter(family, s -> s.hi <= lo), s -> s.digest), '') AS before,"
                " array_join(transform(filter(family, s -> s.lo >= hi), s -> s.digest), '') AS after)"
            )
            inside = inside.withColumn("path", F.concat(F.array(siblings), "path"))
            placed = placed.unionByName(inside.select(*placed.columns))
        above = placed
    return above


def merkle_paths(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``path, subroot, root``: the proof of each leaf and the digests it leads to.

    ``leaves`` has ``source, digest``, the columns of ``order`` and any others but those that are
    added here (``tree, size, lo, hi`` too).  Leaves are ordered within their source by ``order``, then by
    digest; nulls come first, in sources too.  A lone leaf is its source's root, and a lone
    source's root is the dataset's.  No leaves give no rows.
    """
    ranked = _ranked(leaves, [*order, "digest"]).withColumn("hi", F.col("lo") + 1)
    levels = _levels(staged(ranked, "leaves"))
    roots = [nodes.where(_covers_all()).select("tree", "digest") for nodes in levels]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.unionByName(more)
    # A tree's number rises with its source.
    subroots = subroots.select(F.lit(0).alias("source"), "digest", F.col("tree").alias("of"))
    upper = _levels(staged(_ranked(subroots, ["of"]).withColumn("hi", F.col("lo") + 1), "subroots"))
    root = upper[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("digest").alias("root"))
    tops = _handed_down(upper, staged(root, "root")).select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _handed_down(levels, staged(tops, "tops")).drop("tree", "size", "lo", "hi")


def folded(path: str, leaf: str) -> Column:
    """The root that a leaf's digest leads to along a path."""
    step = lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256)
    return F.aggregate(path, F.col(leaf), step)


def proof_digest(path: str) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verified_rows(original: DataFrame, received: Column, id_col: str = "doc_id", source_col: str = "source", columns: Sequence[str] = LEAF_COLUMNS, text_col: str = "text") -> DataFrame:
    """Check every row's text as ``received`` against the manifest of the ``original`` rows.

    Returns ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified``.  ``received`` is an
    expression over the columns of ``original``.  Leaves cover ``columns``, whatever their types.
    Rows that share an id each have their own leaf and proof; rows without an id come first.
    """
    leaf = leaf_digest(*map(F.col, columns))
    again = leaf_digest(*[received if c == text_col else F.col(c) for c in columns])
    leaves = staged(original.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), leaf.alias("digest"), again.alias("again")), "digests")
    paths = merkle_paths(leaves, ["id"])
    return paths.withColumn("folded_root", folded("path", "again")).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", proof_digest("path").alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all ``documents``, checked against copies of which about half lost their line feeds."""
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2)) == 0
    received = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return verified_rows(read_corpus(spark, folder, "documents"), received)

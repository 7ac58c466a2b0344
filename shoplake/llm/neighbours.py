"""Nearest vectors by learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours.  It is cut into parts
of equal size with few edges between them, and a small classifier learns to tell a vector's
part.  Every vector is filed under its most probable part; a query looks into its several
most probable ones, where all vectors are compared exactly.

Large parts are searched in blocks, so neither a part nor a crowd of equal vectors meets
in one task, and no candidate is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.staging import read_corpus, staged

#: Most vectors that the parts are learned from, and how many of these a part has at least.
SAMPLE = 4000
LEAST = 32

#: Most parts, and the share of them that a query looks into, besides one more.
PARTS = 32
SEARCHED = 0.7

#: Most vectors, and most queries, on average in one block.
BLOCK = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_parts(units: np.ndarray, parts: int, neighbours: int = 10) -> np.ndarray:
    """Cut the graph of nearest neighbours into ``parts`` of nearly equal size.

    Starts from halves along the widest direction, again and again, and then moves points to
    the part where most of their neighbours are, as long as that part has room.
    """
    part = np.zeros(len(units), np.int64)
    for _ in range(int(np.log2(parts))):
        split = np.zeros(len(units), np.int64)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = units[own] - units[own].mean(0)
            direction = np.linalg.svd(centred, full_matrices=False)[2][0]
            split[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2 :]]] = 1
        part = 2 * part + split
    likeness = units @ units.T
    np.fill_diagonal(likeness, -2)
    count = min(neighbours, len(units) - 1)
    near = np.argpartition(-likeness, count - 1, axis=1)[:, :count] if count > 0 else np.zeros((len(units), 0), np.int64)
    room = int(np.ceil(1.1 * len(units) / parts))
    sizes = np.bincount(part, minlength=parts)
    for _ in range(10):
        moved = 0
        for i in range(len(units)):
            votes = np.bincount(part[near[i]], minlength=parts)
            best = int(votes.argmax())
            if votes[best] > votes[part[i]] and sizes[best] < room:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i] = best
                moved += 1
        if not moved:
            break
    return part


def classifier(units: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Weights, with a last row of constants, of a softmax regression from vectors to parts."""
    inputs = np.hstack([units, np.ones((len(units), 1))])
    wanted = np.eye(parts)[part]
    weights = np.zeros((inputs.shape[1], parts))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        slope = inputs.T @ (chance - wanted) / len(inputs) + 1e-5 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _routed(vectors: DataFrame, weights: np.ndarray, probes: int) -> DataFrame:
    """Add ``parts``, the most probable parts of every vector, most probable first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _unit(np.stack(batch["vector"]).astype(float))
                order = np.argsort(-(units @ weights[:-1] + weights[-1]), axis=1, kind="stable")
                yield batch.assign(parts=list(order[:, :probes].astype(np.int32)))

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(run, f"id {kind}, vector array<double>, query boolean, parts array<int>")


def _compared(k: int):
    """Each query's ``k`` nearest vectors in one block."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
            norms = np.sqrt((vectors * vectors).sum(1))
            units = vectors / norms[:, None]
            for query, vector in zip(queries["query_id"], queries["query_vector"]):
                norm = np.sqrt((vector * vector).sum())
                rough = units @ (vector / norm)
                rough[ids == query] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
                # Equal vectors must get equal scores: the few that matter are scored row by row.
                near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
                score = (vectors[near] * vector).sum(1) / (norms[near] * norm)
                best = np.argsort(-score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    return run


def nearest_vectors(
    vectors: DataFrame,
    query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    sample: int = SAMPLE,
    parts: int = PARTS,
    searched: float = SEARCHED,
) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each row where ``query`` holds.

    Returns ``query_id, rank, <id_col>, score``, ties going to the smaller id.  A row is no
    neighbour of its own id.  Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do rows without an id.  All others must have one length.
    Rows that share an id are separate candidates for others, and queries of their own.

    The parts are learned from ``sample`` vectors.  There are ``parts`` of them, a power of two,
    halved until each has LEAST of these vectors.  With one part the search is exact.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(query, F.lit(False)).alias("query")
    )
    rows = staged(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))), "vectors")
    known = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()["vector"]
    while parts > 1 and len(known) < parts * LEAST:
        parts //= 2
    units = _unit(np.stack(known)) if len(known) else np.zeros((0, 1))
    weights = classifier(units, balanced_parts(units, parts), parts) if parts > 1 else np.zeros((units.shape[1] + 1, 1))
    probes = min(parts, math.ceil(searched * parts) + 1)
    routed = staged(_routed(rows, weights, probes), "routed")

    home = F.get("parts", F.lit(0))
    asked = routed.where("query").select("id", "vector", F.explode("parts").alias("part"))
    sizes = routed.groupBy(home.alias("part")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    crowds = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("crowds"))
    grid = F.broadcast(sizes.join(crowds, "part"))  # at most one row for each part
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    filed = routed.select("id", "vector", home.alias("part")).join(grid, "part")
    filed = filed.select("id", "vector", "part", spread("blocks", 1).alias("block"), every("crowds").alias("crowd"))
    asked = asked.join(grid, "part").select(
        F.col("id").alias("query_id"),
        F.col("vector").alias("query_vector"),
        F.col("part").alias("query_part"),
        every("blocks").alias("query_block"),
        spread("crowds", 2).alias("query_crowd"),
    )
    asked_cells, cells = asked.groupBy("query_part", "query_block", "query_crowd"), filed.groupBy("part", "block", "crowd")
    kind = rows.schema["id"].dataType.simpleString()
    found = asked_cells.cogroup(cells).applyInPandas(_compared(k), f"query_id {kind}, id {kind}, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of each one whose id is divisible by 50."""
    return nearest_vectors(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

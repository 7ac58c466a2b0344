"""Groups of near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of word shingles overlap by at least a given
share of their union; groups are what links connect.  Equal sets are brought
together by a fingerprint first, so copies cost nothing further.  Each different set
gets MinHash minima.  The first ones, taken four at a time, are the bands that propose
candidates; of every minimum only the low bits stay, packed into a few integers,
and the number of equal packed values, corrected for chance, estimates a candidate's
similarity.  What passes is confirmed on the full sets.

A band shared by many documents does not give all their pairs.  First every
document is compared with one of its bands' most connected documents, the one it shares most
bands with, and then, in rounds, with changing members of its bands' largest groups.  This joins nearly
all of a large group.  After that only documents that share a band and are still in different groups
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.linked import connected_groups, linked_in_rounds, pairs_across
from shoplake.llm.staging import read_corpus, staged
from shoplake.llm.wordhash import SPACES, Texts, chunks, mixed

BANDS, ROWS = 24, 4

#: Many minima of few bits tell pairs just below the wanted similarity from those above it.
MINIMA = 512
LOW_BITS = 2
PACKED = MINIMA * LOW_BITS // 64

#: Standard errors by which an estimate may fall short before a candidate is dropped.  A
#: pair of 80 percent is lost so about as rarely as by sharing no band: 3 times in a million.
SLACK = 4.5

_rng = np.random.default_rng(23)
_FACTORS = _rng.integers(0, 2**32, (2, MINIMA), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_PLACES = _rng.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles, hashed to 64 bits and sorted.

    A text with fewer words than a shingle has one: the whole sequence.
    """
    starts, ends, first = texts.spans(SPACES[texts.data])
    hashes = texts.hashes(starts, ends, fold_case=True)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        total += padded[k : k + len(hashes)] * _PLACES[k]
    total = mixed(total)
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= words:
            out.append(np.unique(total[begin : end - words + 1]))
        elif end > begin:
            whole = (hashes[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64)
            out.append(mixed(np.array([whole + np.uint64(end - begin)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """MINIMA rows of each non-empty set's minimum under one hash function a row."""
    joined = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    low, high = joined.astype(np.uint32), (joined >> np.uint64(32)).astype(np.uint32)
    out = np.empty((MINIMA, len(sets)), np.uint32)
    for k in range(MINIMA):
        out[k] = np.minimum.reduceat(low * _FACTORS[0, k] + high * _FACTORS[1, k], at)
    return out


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits, a row for each non-empty set."""
    minima = _minima(sets).astype(np.uint64)
    keys = np.zeros((BANDS, len(sets)), np.uint64)
    for row in range(ROWS):
        keys += minima[row : BANDS * ROWS : ROWS] * _PLACES[row]
    keys = mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * _PLACES[ROWS])
    each = 64 // LOW_BITS
    packed = np.zeros((PACKED, len(sets)), np.uint64)
    for k in range(MINIMA):
        packed[k // each] |= (mixed(minima[k]) & np.uint64(2**LOW_BITS - 1)) << np.uint64(k % each * LOW_BITS)
    return keys.T.astype(np.int64), packed.T.astype(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    places = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(places), pa.array(values.astype(np.int64)))


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``id, n, print_a, print_b, bands, packed`` of every row of ``id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                sets = shingle_sets(texts, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                prints = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                none = np.zeros(0, np.int64)
                bands, packed = [none] * len(sets), [none] * len(sets)
                full = np.flatnonzero(sizes).tolist()
                if full:
                    for i, keys, bits in zip(full, *_signatures([sets[i] for i in full])):
                        bands[i], packed[i] = keys, bits
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(sizes),
                        pa.array(prints[:, 0].astype(np.int64)),
                        pa.array(prints[:, 1].astype(np.int64)),
                        _lists(bands),
                        _lists(packed),
                    ],
                    names=["id", "n", "print_a", "print_b", "bands", "packed"],
                )

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType)])
    for name in ("n", "print_a", "print_b"):
        schema.add(name, T.LongType())
    return docs.mapInArrow(run, schema.add("bands", longs).add("packed", longs))


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of every row of ``id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), _lists(shingle_sets(texts, words))],
                    names=["id", "shingles"],
                )

    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType)])
    return docs.mapInArrow(run, schema.add("shingles", T.ArrayType(T.LongType())))


def estimated_similarity(a: str, b: str) -> F.Column:
    """Similarity of two packed signatures: the share of equal low bits, less what chance gives."""
    ones = sum(1 << (LOW_BITS * k) for k in range(64 // LOW_BITS))
    lowest = ones - (1 << 64) if ones >= 1 << 63 else ones
    differing = F.lit(0)
    for k in range(PACKED):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        for shift in range(1, LOW_BITS):
            x = x.bitwiseOR(F.shiftrightunsigned(F.col(a)[k].bitwiseXOR(F.col(b)[k]), shift))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(lowest)))
    chance = 2.0**-LOW_BITS
    return ((1 - differing / F.lit(float(MINIMA))) - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose full sets overlap enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles agree by at least ``percent`` of their union.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (distinct shingles of
    ``words`` words, A-Z read as a-z), ``component_id`` (the smallest id that links reach)
    and ``kept`` (whether that is the row's own id).

    A text shorter than a shingle is one shingle.  Null, empty and blank texts have none,
    are linked with nothing and are kept.  Rows that share an id are one document with
    several texts and share its group.  A row without an id is never linked; it is kept,
    with a null component.  Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = staged(_signed(docs, words), "signatures")
    usable = signed.where("n > 0 AND id IS NOT NULL")
    equal = ["n", "print_a", "print_b"]
    first = usable.groupBy(*equal).agg(F.min("id").alias("first"))
    same = staged(usable.select("id", *equal).join(first, equal).select("id", "first").distinct(), "equal")
    nodes = usable.join(same.where("id = first").select("id"), "id", "leftsemi").select("id", "n", "packed", "bands")

    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count_distinct("id").alias("size")).where("size > 1")
    banded = staged(banded.join(shared, "band").distinct(), "bands")
    # Only documents that share a band go further.
    nodes = staged(nodes.join(banded.select("id").distinct(), "id", "leftsemi"), "candidates")

    likely = percent / 100
    equal_bits = likely + (1 - likely) * 2.0**-LOW_BITS
    error = (equal_bits * (1 - equal_bits) / MINIMA) ** 0.5 / (1 - 2.0**-LOW_BITS)
    alike = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (
        estimated_similarity("packed_a", "packed_b") >= likely - SLACK * error
    )
    # A text that others were made from shares more bands, and with more documents, than they do.
    central = banded.groupBy("id").agg(F.sum("size").alias("met"))
    rank = F.struct("met", "id")
    centres = banded.join(central, "id").groupBy("band").agg(F.max(rank)["id"].alias("centre"))
    stars = banded.join(centres, "band").where("id <> centre").groupBy("id", "centre").agg(F.count("*").alias("bands"))
    nearest = stars.groupBy(F.col("id").alias("a")).agg(F.max_by("centre", F.struct("bands", "centre")).alias("b"))
    tried = staged(nearest, "tried")
    sets = staged(_full_sets(docs.join(nodes.select("id"), "id", "leftsemi"), words), "shingles")
    confirmed = lambda pairs: _confirmed(pairs, sets, percent)
    links, placed = linked_in_rounds(staged(confirmed(tried), "confirmed"), banded, "band", nodes, alike, confirmed)

    # What shares a band across two groups: a band within one group needs no more work.
    # A pair that shares several bands is met in each, and taken in the first.
    once = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band_a")
    across = pairs_across(placed, "band", nodes, alike & once)
    known = tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    more = confirmed(staged(across.join(known, ["a", "b"], "leftanti"), "across"))

    copies = same.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(links.unionByName(more).unionByName(copies))
    component = F.coalesce("group", "id")
    return signed.join(groups, signed["id"] == groups["item"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Every column stays as it is.  Of several rows that share a kept id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, percent)
    dropped = groups.where(~F.col("kept")).select(F.col(id_col)).distinct()
    return docs.join(staged(dropped, "dropped"), id_col, "leftanti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, by shingles of four words and 80 percent."""
    return near_duplicate_groups(read_corpus(spark, folder, "documents"), words=4, percent=80)

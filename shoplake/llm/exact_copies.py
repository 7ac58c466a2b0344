"""Exact copies of texts, found by a Bloom filter of repeated digests, with SQL functions only.

The first pass over the texts' digests sets a bit of the filter only where more than one
row falls on it.  The second pass looks every row up: a text that occurs once mostly misses
a bit and passes straight through.  Only what is left is grouped by its digest and joined.

The filter's bits are dealt into blocks of 4 KB, and all bits of a digest lie in one block.
There are at most MAX_BLOCKS, so the filter can be sent to every executor whatever the size of the
corpus.  Past that size it lets more rows through to the exact grouping, and the result stays the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.staging import read_corpus, staged

#: Bits in one of Spark's bitmaps, blocks in the largest filter (32 MB), bits for each row
#: below that size, and bits that a row sets.
BLOCK_BITS = 1 << 15
MAX_BLOCKS = 1 << 13
BITS_PER_ROW = 16
HASHES = 2

#: A group with more than this share of all rows is joined by broadcast: there are fewer than 1,000.
LARGE_SHARE = 0.001


def text_digest(text: str) -> Column:
    """The SHA-256 of a text in UTF-8, as bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int")


def _bit(k: int) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(BLOCK_BITS))


def repeated_bits(digests: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The filter as ``block, bits``, and its number of blocks, for ``rows`` rows of ``digest``.

    Rows on the same bit are counted before they are shuffled.
    """
    blocks = min(MAX_BLOCKS, max(1, math.ceil(rows * BITS_PER_ROW / BLOCK_BITS)))
    bits = F.explode(F.array_distinct(F.array(*map(_bit, range(HASHES)))))
    shared = digests.select(_block(blocks).alias("block"), bits.alias("bit")).groupBy("block", "bit").count().where("count > 1")
    return staged(shared.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), "repeated-bits"), blocks


def _looked_up(rows: DataFrame, repeated: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``possible``: whether another row may have the same ``digest``."""

    def is_set(k: int) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (_bit(k) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.call_function("getbit", byte, (_bit(k) % 8).cast("int")) == 1

    found = rows.withColumn("block", _block(blocks)).join(F.broadcast(repeated), "block", "left")
    possible = F.col("bits").isNotNull()
    for k in range(HASHES):
        possible = possible & is_set(k)
    return found.withColumn("possible", possible).drop("block", "bits")


def _grouped(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows`` of ``id, digest`` and any others, with ``keep_id`` and ``group_size``.

    ``digests`` is the staged table of the same rows' ``id, digest``.
    """
    total = digests.count()
    repeated, blocks = repeated_bits(digests, total)
    copies = _looked_up(digests, repeated, blocks).where("possible").groupBy("digest")
    groups = staged(copies.agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    large = F.broadcast(groups.where(F.col("group_size") > total * LARGE_SHARE))
    small = groups.where(F.col("group_size") <= total * LARGE_SHARE)

    looked_up = _looked_up(rows, repeated, blocks)
    alone = looked_up.where("NOT possible").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    shared = looked_up.where("possible")
    rest = shared.join(large, "digest", "leftanti").join(small, "digest", "left")
    rest = rest.withColumns(
        {
            "keep_id": F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
        }
    )
    return alone.unionByName(shared.join(large, "digest")).unionByName(rest).drop("possible")


def _is_kept() -> Column:
    return F.col("keep_id").isNull() | F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts: ``id_col, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts the row with the largest id stays.  Null texts count as empty ones.  Rows
    that share that id and the text all stay, a row without an id goes if its text has a
    row with one, and texts without any id all stay, with a null ``keep_id``.  Other columns are not read.
    """
    digests = staged(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "digests")
    return _grouped(digests, digests).select(
        F.col("id").alias(id_col), "keep_id", "group_size", _is_kept().alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, by the rules of ``exact_copies``.

    All columns stay as they are.  Rows whose text the filter has not seen twice are not shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    return _grouped(rows, staged(rows.select("id", "digest"), "digests")).where(_is_kept()).select("row.*")


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return exact_copies(read_corpus(spark, folder, "documents"))

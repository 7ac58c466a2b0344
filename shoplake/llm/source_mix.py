"""Mixing sources to target weights, with DataFrame functions only.

A source's share of the mix is set by weight.  Its repetition rate is its target
divided by its size; every document comes floor(rate) times, and once more with the
rate's fraction as probability.  The draw is a hash of the document and a seed, so a
rerun, or a task that runs again, makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.staging import read_corpus, staged

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight`` to a table of sources: ``weights`` repeating, in code point order, null last.

    ``sizes`` has one row a source; only these are numbered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def source_targets(sizes: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Share the total size out by weight: ``source, source_size, target, rate``.

    ``sizes`` has one row a source: ``source, source_size, weight``.  No target exceeds
    ``most_repeats`` times its source's size; what a source can't take goes to the others by
    weight, until none is above.  A source without words has target and rate 0.
    """
    limit = F.col("source_size") * F.lit(most_repeats)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # Sources at or below the level reached so far are full and stay so.
        full = limit <= F.col("weight") * F.lit(level)
        taken, open_weight = sizes.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        after = (total - taken) / open_weight if open_weight else level
        if after <= level:
            break
        level = after
    target = F.least(limit, F.col("weight") * F.lit(level))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return sizes.select("source", "source_size", target.alias("target"), F.least(rate, F.lit(most_repeats)).alias("rate"))


def repeats(rate: Column, seed: int, *key: Column) -> Column:
    """How often a document comes: floor(rate), plus one if its draw is below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def planned_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most_repeats: float = 3.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__copies``, a row for each row.

    A null source is a source of its own.  Null and empty texts have size 0.  Rows with the
    same id and text get the same draw.
    """
    sized = docs.withColumn("__size", word_count(F.col(text_col)))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("__size").alias("source_size"))
    weighted = staged(with_cycled_weights(sizes, weights), "weights")
    targets = staged(source_targets(weighted, most_repeats), "targets").select(
        F.col("source").alias("__source"),
        F.col("source_size").alias("__source_size"),
        F.col("target").alias("__target"),
        F.col("rate").alias("__rate"),
    )
    copies = repeats(F.col("__rate"), seed, F.col(id_col), F.col(text_col))
    return (
        sized.join(targets, sized[source_col].eqNullSafe(targets["__source"]))
        .withColumn("__copies", copies)
        .drop("__source", "__rate")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as ``planned_mix`` says, same columns."""
    planned = planned_mix(docs, **options)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int")))
    return planned.withColumn("__copy", copies).select(*docs.columns)


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all ``documents`` takes."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    return planned_mix(docs).select(
        "doc_id",
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__size") * F.col("__copies")).alias("taken"),
    )

"""Corpus preparation from stored documents to token ids, stage by stage.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` (doc_id, text, lang, source,
n_chars) and returns the encoded training mix.  Each stage is a function of
``(spark, docs, folder)``; what it returns is written to the shared checkpoint folder and
read again by the next one, so a failed job can be taken up at the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import with_token_ids
from shoplake.llm.line_dedup import drop_repeated_lines
from shoplake.llm.near_duplicates import drop_near_duplicates
from shoplake.llm.quality_rules import keep_good_documents
from shoplake.llm.source_mix import mix_sources
from shoplake.llm.staging import read_corpus, staged


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or probably junk."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal or nearly equal lines; every document stays."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return with_token_ids(docs).drop("text")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over all ``documents`` of a folder."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""How many tokens a corpus has under every context limit, from one exact histogram.

Documents are counted by encoded length.  Running sums over that histogram then answer
for any limit how many documents fit, how many tokens are left if longer ones are cut off,
and which length a given share of documents stays within.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.bpe import with_token_ids
from shoplake.llm.staging import read_corpus, staged

#: Lengths whose sums are run up in one task.
SPAN = 4096


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens, documents`` of a table with ``n_tokens``; a null length is 0."""
    return lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count("*").alias("documents")
    )


def length_report(histogram: DataFrame) -> DataFrame:
    """Totals for every length that occurs, taken as a context limit.

    ``fitting`` and ``longer`` documents, ``tokens`` of the documents that fit,
    ``truncated_tokens`` (all tokens if longer documents are cut at the limit) and
    ``share_fitting``, the quantile that the length is.  An empty table gives an empty one.

    Lengths are summed up in spans, and the spans' sums in turn, so no task gets them all.
    """
    spans = staged(histogram, "histogram").withColumn("span", F.expr(f"n_tokens DIV {SPAN}"))
    tokens = F.col("n_tokens") * F.col("documents")
    whole = spans.groupBy("span").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    sums = whole.select(
        "span",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("d_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
    )
    up = Window.partitionBy("span").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("span").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    run = spans.join(sums, "span").select(
        "n_tokens",
        "documents",
        (F.col("d_before") + F.sum("documents").over(up)).alias("fitting"),
        (F.col("d_after") + F.coalesce(F.sum("documents").over(down), F.lit(0))).alias("longer"),
        (F.col("t_before") + F.sum(tokens).over(up)).alias("tokens"),
    )
    return run.select(
        "*",
        (F.col("tokens") + F.col("n_tokens") * F.col("longer")).alias("truncated_tokens"),
        (F.col("fitting") / (F.col("fitting") + F.col("longer"))).alias("share_fitting"),
    )


def truncated_total(report: DataFrame, limit: int) -> int:
    """All tokens of the corpus if every document is cut at ``limit``, which needn't be a length that occurs."""
    last = report.where(F.col("n_tokens") <= limit).orderBy(F.desc("n_tokens")).first()
    if last is None:
        return limit * (report.agg(F.max(F.col("fitting") + F.col("longer"))).first()[0] or 0)
    return last["truncated_tokens"] + (limit - last["n_tokens"]) * last["longer"]


def length_quantile(report: DataFrame, share: float) -> int | None:
    """The smallest length within which at least ``share`` of the documents stay."""
    return report.where(F.col("share_fitting") >= share).agg(F.min("n_tokens")).first()[0]


def token_count(ids: Column) -> Column:
    return F.size(ids).cast("long")


def document_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length report of all ``documents``, each encoded whole."""
    docs = with_token_ids(read_corpus(spark, folder, "documents").select("text"))
    return length_report(length_histogram(docs.select(token_count(F.col("token_ids")).alias("n_tokens"))))

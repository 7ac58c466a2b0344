"""Cheap estimates for very large volumes: distinct counts, quartiles, top products.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark) and quartiles a quantile sketch.  Both are merged map-side, so each
task sends one small sketch per group instead of its rows, and the error
bounds do not depend on the data volume.  The HLL sketch keeps exact lists of
hashed values while a group is small, so small days are counted exactly, and
sketches of different days or months can be stored and merged later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.reports import day_start, month_start, purchases_of
from shoplake.plans.warehouse import cleaned, with_base
from shoplake.schemas import VIEW

# Size of the distinct-count sketches, 2^14 buckets: a relative standard
# error of about 0.8%, so a 3% bound holds at more than three standard errors.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: a rank error of at most n / 10 000.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column) -> Column:
    """Estimated number of distinct non-NULL values, as a double (0 when none)."""
    sketch = F.hll_sketch_agg(column, HLL_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_daily_buyers_of(events: DataFrame) -> DataFrame:
    return (
        purchases_of(events)
        .where(F.col("event_time").isNotNull())
        .groupBy(day_start().alias("date"))
        .agg(distinct_estimate(F.col("user_id")).alias("customers_est"))
    )


def approx_monthly_sessions_of(events: DataFrame) -> DataFrame:
    # A session id is a canonical UUID, so "user|session" names a pair uniquely.
    session = F.when(
        F.col("user_id").isNotNull() & F.col("user_session").isNotNull(),
        F.concat_ws("|", F.col("user_id").cast("string"), F.col("user_session")),
    )
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(month_start().alias("month"))
        .agg(
            distinct_estimate(session).alias("sessions_est"),
            distinct_estimate(F.col("user_id")).alias("users_est"),
        )
    )


def approx_price_quartiles_of(events: DataFrame) -> DataFrame:
    """Quartiles of purchase prices from a quantile sketch; each is an observed price."""
    prices = purchases_of(events).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return prices.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_top_viewed_products_of(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products with their view counts.

    Counting views per product is already cheap at any volume: counts are
    combined on each task before the shuffle, which then carries one row per
    product and task, and the ordered limit keeps only each task's top ``k``.
    The counts are therefore exact, which satisfies any error bound.
    """
    views = (
        events.where((F.col("event_type") == F.lit(VIEW)) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("views_est"))
    )
    order = [F.desc("views_est"), F.asc("product_id")]
    top = views.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "views_est"
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, folder).


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return approx_daily_buyers_of(cleaned(spark, folder))


def approx_monthly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions and shoppers per month."""
    return approx_monthly_sessions_of(cleaned(spark, folder))


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated purchase price quartiles."""
    return approx_price_quartiles_of(cleaned(spark, folder))


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most viewed products."""
    return approx_top_viewed_products_of(cleaned(spark, folder))


# Only the top-products report has a fixed result; the others are estimates
# and are tested against their error bounds instead.
APPROX_TOP_VIEWED_PRODUCTS_SQL = with_base(
    """
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id,
       CAST(views AS DOUBLE) AS views_est
FROM (SELECT product_id, count(*) AS views FROM c
      WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY product_id)
ORDER BY views DESC, product_id LIMIT 20
"""
)

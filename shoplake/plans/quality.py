"""Data-quality audits of the monthly tables and of the cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators import conform, dedup
from shoplake.plans.reports import month_start
from shoplake.plans.warehouse import cleaned, merged, with_base
from shoplake.schemas import EVENT_COLUMNS
from shoplake.sources import tables

# English three-letter month names, in calendar order, as used in table names.
MONTH_NAMES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def tagged_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly row in standard types with the table it was filed under."""
    loose = conform.conform_loose_month(tables.loose_month(spark, folder)).withColumn(
        "source_table", F.lit(tables.LOOSE_MONTH_TABLE)
    )
    return tables.shop_events(spark, folder).select(*EVENT_COLUMNS, "source_table").unionByName(loose)


def table_month(name: str = "source_table") -> Column:
    """First instant of the month a table named data_YYYY_mon holds."""
    parts = F.split(F.col(name), "_")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(parts.getItem(2)))
    year = parts.getItem(1).try_cast("int")
    start = F.make_date(year, F.when(month > 0, month).cast("int"), F.lit(1))
    return F.to_timestamp(start)


def catalogue_products(records: DataFrame) -> DataFrame:
    """Distinct product ids carried by any catalogue record, valid or not."""
    return records.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def late_arrivals_of(rows: DataFrame) -> DataFrame:
    expected = table_month()
    actual = month_start()
    return (
        rows.where(F.col("event_time").isNotNull() & (actual != expected))
        .groupBy("source_table", actual.alias("event_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def data_quality_profile_of(rows: DataFrame, records: DataFrame) -> DataFrame:
    known = catalogue_products(records).withColumn("_known", F.lit(True))
    joined = rows.join(known, "product_id", "left")

    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")

    return joined.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("rows"),
        *[nulls(c) for c in EVENT_COLUMNS],
        F.count_if(F.col("price") <= 0).cast("bigint").alias("nonpositive_price"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull())
        .cast("bigint")
        .alias("unmatched_product"),
    )


def unmatched_products_of(events: DataFrame, records: DataFrame) -> DataFrame:
    unknown = events.where(F.col("product_id").isNotNull()).join(
        catalogue_products(records), "product_id", "left_anti"
    )
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def dedup_impact_by_month_of(m: DataFrame) -> DataFrame:
    """Survivors of each cleaning variant, counted by the month of their own time."""
    variants = [
        ("raw_rows", m),
        ("distinct_rows", dedup.drop_exact_duplicates(m)),
        ("cleaned_rows", dedup.clean_events(m)),
        ("by_price_rows", dedup.deduplicate_by_price(m)),
        ("across_sessions_rows", dedup.deduplicate_across_sessions(m)),
    ]
    per_month = None
    for name, frame in variants:
        counts = frame.groupBy(month_start().alias("month")).agg(
            F.count(F.lit(1)).alias("_n")
        ).withColumn("_variant", F.lit(name))
        per_month = counts if per_month is None else per_month.unionByName(counts)
    return per_month.groupBy("month").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_variant") == name, F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for name, _ in variants
        ]
    )


def bot_activity_users_of(m: DataFrame, c: DataFrame, k: int = 20) -> DataFrame:
    raw = m.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    kept = c.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cleaned_rows")
    )
    per_user = raw.join(kept, "user_id", "left").select(
        "user_id",
        "raw_rows",
        F.coalesce(F.col("cleaned_rows"), F.lit(0)).cast("bigint").alias("cleaned_rows"),
    ).withColumn("dropped", F.col("raw_rows") - F.col("cleaned_rows"))
    order = [F.desc("dropped"), F.asc("user_id")]
    # Ordering then limiting keeps only each task's top rows before the merge.
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "raw_rows",
        "cleaned_rows",
        "dropped",
        (F.col("dropped") / F.col("raw_rows")).alias("drop_share"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, folder).


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows filed under a monthly table whose time falls in another month."""
    return late_arrivals_of(tagged_months(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULLs per column, non-positive prices and unknown products per table."""
    return data_quality_profile_of(tagged_months(spark, folder), tables.catalog_rows(spark, folder))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of cleaned events without any catalogue record."""
    return unmatched_products_of(cleaned(spark, folder), tables.catalog_rows(spark, folder))


def dedup_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left by each cleaning variant, per month."""
    return dedup_impact_by_month_of(merged(spark, folder))


def bot_activity_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 shoppers who lose the most events to cleaning."""
    m = merged(spark, folder)
    return bot_activity_users_of(m, dedup.clean_events(m))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_TAGGED = """(
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, price, user_id, user_session,
       source_table FROM shop_events
UNION ALL
SELECT event_time, event_type, product_id,
       TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)), CAST(user_id AS BIGINT), user_session,
       'data_2023_feb' FROM loose_month)"""

LATE_ARRIVALS_SQL = f"""
SELECT source_table, date_trunc('month', event_time) AS event_month, count(*) AS rows
FROM {_TAGGED} t
WHERE event_time IS NOT NULL
  AND date_trunc('month', event_time) <> make_timestamp(
        CAST(split_part(source_table, '_', 2) AS BIGINT),
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                      split_part(source_table, '_', 3)), 1, 0, 0, 0)
GROUP BY 1, 2
"""
DATA_QUALITY_PROFILE_SQL = f"""
WITH k AS (SELECT DISTINCT product_id FROM catalog_rows WHERE product_id IS NOT NULL)
SELECT source_table, count(*) AS rows,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
       count(*) FILTER (WHERE t.product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE user_session IS NULL) AS null_user_session,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE t.product_id IS NOT NULL AND k.product_id IS NULL) AS unmatched_product
FROM {_TAGGED} t LEFT JOIN k ON t.product_id = k.product_id
GROUP BY source_table
"""
UNMATCHED_PRODUCTS_SQL = with_base(
    """
SELECT product_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM c WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM catalog_rows WHERE product_id IS NOT NULL)
GROUP BY product_id
"""
)


def _variant_sql(keys: str, order: str) -> str:
    return f"""(SELECT * FROM (SELECT *, LAG(event_time) OVER (PARTITION BY {keys} ORDER BY {order}) AS prev
  FROM (SELECT DISTINCT * FROM m)) WHERE prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1000000)"""


DEDUP_IMPACT_BY_MONTH_SQL = with_base(
    f"""
, v AS (
  SELECT 'raw' AS k, event_time FROM m
  UNION ALL SELECT 'distinct', event_time FROM (SELECT DISTINCT * FROM m)
  UNION ALL SELECT 'cleaned', event_time FROM c
  UNION ALL SELECT 'by_price', event_time FROM {_variant_sql(
        "user_id, user_session, event_type, product_id, price", "event_time ASC NULLS LAST")}
  UNION ALL SELECT 'across', event_time FROM {_variant_sql(
        "user_id, event_type, product_id",
        "event_time ASC NULLS LAST, price ASC NULLS LAST, user_session ASC NULLS LAST")})
SELECT date_trunc('month', event_time) AS month,
       count(*) FILTER (WHERE k = 'raw') AS raw_rows,
       count(*) FILTER (WHERE k = 'distinct') AS distinct_rows,
       count(*) FILTER (WHERE k = 'cleaned') AS cleaned_rows,
       count(*) FILTER (WHERE k = 'by_price') AS by_price_rows,
       count(*) FILTER (WHERE k = 'across') AS across_sessions_rows
FROM v GROUP BY 1
"""
)
BOT_ACTIVITY_USERS_SQL = with_base(
    """
, r AS (SELECT user_id, count(*) AS raw_rows FROM m WHERE user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT user_id, count(*) AS cleaned_rows FROM c WHERE user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT r.user_id, r.raw_rows, coalesce(k.cleaned_rows, 0) AS cleaned_rows,
             r.raw_rows - coalesce(k.cleaned_rows, 0) AS dropped
      FROM r LEFT JOIN k USING (user_id))
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, user_id) AS INTEGER) AS rank,
       user_id, raw_rows, cleaned_rows, dropped, CAST(dropped AS DOUBLE) / raw_rows AS drop_share
FROM u ORDER BY dropped DESC, user_id LIMIT 20
"""
)

"""Jobs for buyers' retention, open carts, discounts and a complete catalogue.

Events are added up by the keys of each job before anything else happens to them, so
popular products and busy shoppers reach the later steps as a few rows each.  The SQL
constants state the same results in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.catalog import consolidate_items
from shoplake.plans.analytics import top_category, top_per_group
from shoplake.plans.warehouse import cleaned, with_base
from shoplake.schemas import CART, ITEM_COLUMNS, PURCHASE, REMOVE_FROM_CART, VIEW
from shoplake.session import materialize
from shoplake.sources import saved, tables

#: More cents than any price has.
_CENTS = 10**10


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


# ---------------------------------------------------------------------------
# Retention.


def weekly_retention_of(events: DataFrame) -> DataFrame:
    """How many of each week's new buyers buy again in each later week; weeks begin on Monday."""
    bought = events.where(_is(PURCHASE) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    weeks = bought.select("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    cells = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    # Everybody buys in the first week, so its buyers are the cohort.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_week", "week_offset", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention")
    )


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new buyers who buy again, week by week."""
    return weekly_retention_of(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# Carts.


def _latest_price() -> Column:
    """The positive price at the greatest time, at equal times the greatest price.

    Time and price form one number, whose maximum Spark finds without sorting the rows.
    """
    both = F.unix_micros("event_time").cast("decimal(20,0)") * F.lit(_CENTS) + (F.col("price") * 100).cast("decimal(12,0)")
    latest = F.max(F.when(F.col("price") > 0, both.cast("decimal(38,0)")))
    return (F.pmod(latest, F.lit(_CENTS)) / 100).cast("decimal(10,2)")


def open_carts_of(events: DataFrame) -> DataFrame:
    """Products added to a cart after the shopper last bought or removed them, with the price then and now."""
    key = ["user_id", "product_id"]
    timed = events.where("product_id IS NOT NULL AND event_time IS NOT NULL").select(*key, "event_time", "event_type", "price")
    timed = materialize(timed)
    known = timed.where("user_id IS NOT NULL")
    taken = known.where(_is(PURCHASE) | _is(REMOVE_FROM_CART)).groupBy(*key).agg(F.max("event_time").alias("_taken"))
    added = known.where(_is(CART)).join(taken, key, "left").where("_taken IS NULL OR event_time > _taken")
    carts = added.groupBy(*key).agg(
        F.min("event_time").alias("first_added"),
        F.max("event_time").alias("last_added"),
        F.count(F.lit(1)).alias("additions"),
        _latest_price().alias("cart_price"),
    )
    prices = timed.groupBy("product_id").agg(_latest_price().alias("current_price"))
    return carts.join(prices, "product_id").select(*key, "first_added", "last_added", "additions", "cart_price", "current_price")


def open_carts(spark: SparkSession, folder: str) -> DataFrame:
    """What shoppers still have in their carts, for reminders and price-drop messages."""
    return open_carts_of(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# Discounts.


def discount_effect_of(events: DataFrame, records: DataFrame) -> DataFrame:
    """Purchases per view of each top category, at products' regular prices and below them.

    A product's regular price is the one most of its events carry in a month, ties going to the greatest.
    """
    month = F.trunc("event_time", "month").alias("_month")
    at_price = (
        events.where("product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0")
        .groupBy("product_id", month, "price")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is(VIEW)).alias("views"), F.count_if(_is(PURCHASE)).alias("purchases"))
    )
    usual = F.max(F.struct("_n", "price")).over(Window.partitionBy("product_id", "_month"))["price"]
    kinds = ("regular", "discounted")
    of_kind = {"regular": ~F.col("_low"), "discounted": F.col("_low")}
    counts = [(kind, what) for kind in kinds for what in ("views", "purchases")]
    sums = lambda value: [F.coalesce(F.sum(value(k, w)), F.lit(0)).cast("bigint").alias(f"{k}_{w}") for k, w in counts]
    products = at_price.withColumn("_low", F.col("price") < usual).groupBy("product_id").agg(*sums(lambda k, w: F.when(of_kind[k], F.col(w))))
    codes = consolidate_items(records.where("product_id IS NOT NULL")).select("product_id", top_category().alias("top_category"))
    total = products.join(codes, "product_id", "left").groupBy("top_category").agg(*sums(lambda k, w: F.col(f"{k}_{w}")))
    for kind in kinds:
        total = total.withColumn(f"{kind}_conversion", F.try_divide(F.col(f"{kind}_purchases").cast("double"), F.col(f"{kind}_views").cast("double")))
    return total.withColumn("uplift", F.try_divide("discounted_conversion", "regular_conversion"))


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether lower prices lead from views to purchases more often."""
    return discount_effect_of(cleaned(spark, folder), tables.catalog_rows(spark, folder))


# ---------------------------------------------------------------------------
# Catalogue.


def _chosen(rows: DataFrame, of: str, value: str) -> DataFrame:
    """The commonest ``value`` for each ``of``, ties going to the smallest; both may not be NULL."""
    votes = rows.where(F.col(of).isNotNull() & F.col(value).isNotNull()).groupBy(of, value).agg(F.count(F.lit(1)).alias("_votes"))
    return top_per_group(votes, [of], [F.desc("_votes"), F.asc(value)], 1).select(of, F.col(value).alias(f"_{value}"))


def completed(items: DataFrame) -> DataFrame:
    """``items`` with missing category codes and numbers filled from other products, and one spelling per brand.

    Brands are one if they are equal without blanks around them and in lower case.
    """
    spelled = F.trim("brand")
    items = items.withColumn("brand", F.when(spelled != "", spelled)).withColumn("_lower", F.lower("brand"))
    return (
        items.join(_chosen(items, "category_id", "category_code"), "category_id", "left")
        .join(_chosen(items, "category_code", "category_id"), "category_code", "left")
        .join(_chosen(items, "_lower", "brand"), "_lower", "left")
        .withColumns({
            "category_id": F.coalesce("category_id", "_category_id"),
            "category_code": F.coalesce("category_code", "_category_code"),
            "brand": F.col("_brand"),
        })
        .select(*ITEM_COLUMNS)
    )


def complete_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The completed catalogue, written as ``complete_catalog`` beside ``consolidated_catalog``."""
    database = saved.database(spark, folder)
    items = saved.replace(consolidate_items(tables.catalog_rows(spark, folder)), f"{database}.consolidated_catalog")
    return saved.replace(completed(items), f"{database}.complete_catalog")


# ---------------------------------------------------------------------------
# The same results in SQL.

WEEKLY_RETENTION_SQL = with_base(
    """
, w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM c
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_offset, any_value(cohort_size) AS cohort_size,
       count(*) AS buyers, count(*) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM w JOIN f USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""
)
OPEN_CARTS_SQL = with_base(
    """
, g AS (SELECT * FROM c WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
o AS (SELECT * FROM g WHERE event_type = 'cart' AND NOT EXISTS (
        SELECT 1 FROM g x WHERE x.user_id = g.user_id AND x.product_id = g.product_id
          AND x.event_type IN ('remove_from_cart', 'purchase') AND x.event_time >= g.event_time)),
p AS (SELECT product_id, first(price ORDER BY event_time DESC, price DESC) AS current_price
      FROM c WHERE price > 0 AND event_time IS NOT NULL GROUP BY product_id)
SELECT user_id, product_id, min(event_time) AS first_added, max(event_time) AS last_added, count(*) AS additions,
       first(price ORDER BY event_time DESC, price DESC) FILTER (WHERE price > 0) AS cart_price, any_value(current_price) AS current_price
FROM o LEFT JOIN p USING (product_id) GROUP BY user_id, product_id
"""
)
DISCOUNT_EFFECT_SQL = with_base(
    """
, i AS (SELECT *, date_trunc('month', event_time) AS month FROM e
        WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0),
n AS (SELECT product_id, month, price, count(*) AS n FROM i GROUP BY ALL),
r AS (SELECT product_id, month, first(price ORDER BY n DESC, price DESC) AS usual FROM n GROUP BY ALL),
t AS (SELECT split_part(category_code, '.', 1) AS top_category,
             count(*) FILTER (WHERE price >= usual AND event_type = 'view') AS regular_views,
             count(*) FILTER (WHERE price >= usual AND event_type = 'purchase') AS regular_purchases,
             count(*) FILTER (WHERE price < usual AND event_type = 'view') AS discounted_views,
             count(*) FILTER (WHERE price < usual AND event_type = 'purchase') AS discounted_purchases
      FROM i JOIN r USING (product_id, month) GROUP BY 1),
v AS (SELECT *, CAST(regular_purchases AS DOUBLE) / nullif(regular_views, 0) AS regular_conversion,
             CAST(discounted_purchases AS DOUBLE) / nullif(discounted_views, 0) AS discounted_conversion FROM t)
SELECT *, discounted_conversion / nullif(regular_conversion, 0) AS uplift FROM v
"""
)
COMPLETE_CATALOG_SQL = """
WITH k AS (SELECT product_id, max(category_id) AS category_id, max(category_code) AS category_code,
                  nullif(trim(max(brand), ' '), '') AS brand FROM catalog_rows GROUP BY product_id),
v AS (SELECT category_id, category_code, count(*) AS n FROM k
      WHERE category_id IS NOT NULL AND category_code IS NOT NULL GROUP BY ALL),
a AS (SELECT category_id, first(category_code ORDER BY n DESC, category_code) AS code FROM v GROUP BY ALL),
b AS (SELECT category_code, first(category_id ORDER BY n DESC, category_id) AS id FROM v GROUP BY ALL),
s AS (SELECT lower(brand) AS low, brand, count(*) AS n FROM k WHERE brand IS NOT NULL GROUP BY ALL),
w AS (SELECT low, first(brand ORDER BY n DESC, brand) AS spelling FROM s GROUP BY low)
SELECT product_id, coalesce(k.category_id, id) AS category_id, coalesce(k.category_code, code) AS category_code, spelling AS brand
FROM k LEFT JOIN a ON a.category_id = k.category_id LEFT JOIN b ON b.category_code = k.category_code
       LEFT JOIN w ON low = lower(brand)
"""

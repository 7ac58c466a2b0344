"""Shop analytics over the cleaned and enriched events.

Funnels, sessions, cohorts, rankings and category reports.  Each job is a
handful of grouped aggregations; where a ranking is needed the window is
filtered to the top rows, which lets Spark keep only each task's top rows
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.catalog import consolidate_items
from shoplake.plans.reports import exact_sum, month_start, paid_purchases_of, purchases_of
from shoplake.plans.warehouse import cleaned, enriched, merged, with_base
from shoplake.schemas import CART, PURCHASE, REMOVE_FROM_CART, SUM_TYPE, VIEW
from shoplake.session import materialize
from shoplake.sources import tables

_MICROS = 1_000_000


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def top_category(code: str = "category_code") -> Column:
    """Text of the category code before its first '.', the whole code if none."""
    return F.substring_index(F.col(code), ".", 1)


def _has_session(user: str = "user_id", session: str = "user_session") -> Column:
    return F.col(user).isNotNull() & F.col(session).isNotNull()


def top_per_group(
    rows: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


# ---------------------------------------------------------------------------
# Operators.


def _paid_enriched(events: DataFrame) -> DataFrame:
    return events.where(_is(PURCHASE) & (F.col("price") > 0) & F.col("event_time").isNotNull())


def monthly_sales_by_category_of(enriched_events: DataFrame) -> DataFrame:
    return (
        _paid_enriched(enriched_events)
        .groupBy(month_start().alias("month"), top_category().alias("top_category"))
        .agg(F.count(F.lit(1)).alias("purchases"), exact_sum().alias("revenue"))
    )


def brand_revenue_top_of(enriched_events: DataFrame, k: int = 10) -> DataFrame:
    per_brand = (
        _paid_enriched(enriched_events)
        .where(F.col("brand").isNotNull())
        .groupBy(month_start().alias("month"), "brand")
        .agg(exact_sum().alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )
    ranked = top_per_group(per_brand, ["month"], [F.desc("revenue"), F.asc("brand")], k)
    return ranked.select("month", F.col("rank").cast("int"), "brand", "revenue", "purchases")


def product_funnel_of(events: DataFrame) -> DataFrame:
    counts = (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(_is(VIEW)).alias("views"),
            F.count_if(_is(CART)).alias("carts"),
            F.count_if(_is(REMOVE_FROM_CART)).alias("removals"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
        )
    )
    return counts.select(
        "product_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("views", "carts", "removals", "purchases")],
        F.try_divide(
            F.col("purchases").cast("double"), F.when(F.col("views") > 0, F.col("views")).cast("double")
        ).alias("view_to_purchase"),
    )


def _sessions(events: DataFrame) -> DataFrame:
    """One row per (user_id, user_session), both non-NULL, with its first time
    and whether it has a cart and a purchase."""
    return (
        events.where(_has_session())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(_is(CART)).alias("has_cart"),
            F.max(_is(PURCHASE)).alias("has_purchase"),
        )
        .where(F.col("first_time").isNotNull())
    )


def cart_abandonment_by_month_of(events: DataFrame) -> DataFrame:
    per_month = (
        _sessions(events)
        .where(F.col("has_cart"))
        .groupBy(month_start("first_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("carted_sessions"),
            F.count_if(F.col("has_purchase")).alias("purchased_sessions"),
        )
    )
    return per_month.select(
        "month",
        "carted_sessions",
        F.col("purchased_sessions").cast("bigint"),
        (F.lit(1.0) - F.col("purchased_sessions") / F.col("carted_sessions")).alias("abandonment_rate"),
    )


def session_summary_of(events: DataFrame) -> DataFrame:
    paid = _is(PURCHASE) & (F.col("price") > 0)
    per_session = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is(VIEW)).alias("views"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
            F.coalesce(F.sum(F.when(paid, F.col("price"))), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        )
    )
    duration = (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(float(_MICROS))
    return per_session.select(
        "user_id",
        "user_session",
        "first_time",
        "last_time",
        duration.cast("double").alias("duration_seconds"),
        "events",
        F.col("views").cast("bigint"),
        F.col("purchases").cast("bigint"),
        "revenue",
    )


def hourly_activity_profile_of(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.hour("event_time").cast("int").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def repeat_buyer_cohorts_of(events: DataFrame) -> DataFrame:
    """Buyers by month of first purchase, and how many buy again each later month.

    Purchases are reduced to one row per (user, month) first; the cohort is the
    smallest month of each user, found with a window over a user's months.
    """
    user_months = (
        purchases_of(events)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", month_start().alias("month"))
        .distinct()
    )
    with_cohort = user_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    ).withColumn("month_offset", (_month_index(F.col("month")) - _month_index(F.col("cohort"))).cast("int"))
    per_offset = with_cohort.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = per_offset.where(F.col("month_offset") == 0).select("cohort", F.col("buyers").alias("cohort_size"))
    return per_offset.join(sizes, "cohort").select("cohort", "month_offset", "buyers", "cohort_size")


def product_price_changes_of(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per product: rows, distinct prices, price changes in time order, price range.

    A popular product can hold a large share of all events, so the running
    comparison is done per (product, hour): within an hour a ``lag`` counts
    changes, and between hours the first price of an hour is compared with the
    last price of the product's previous non-empty hour.
    """
    # Both the ordered comparison and the distinct prices read this copy.
    rows = materialize(
        events.where(
            F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & F.col("price").isNotNull()
        ).select(
            "product_id",
            "event_time",
            "price",
            F.floor(F.unix_micros("event_time") / F.lit(bucket_seconds * _MICROS)).alias("_b"),
        )
    )
    in_bucket = Window.partitionBy("product_id", "_b").orderBy("event_time", "price")
    changed = F.coalesce((F.col("price") != F.lag("price").over(in_bucket)).cast("int"), F.lit(0))
    # The first and last rows of each hour, flagged in the same window pass.
    is_first = F.lag(F.lit(1)).over(in_bucket).isNull()
    is_last = F.lead(F.lit(1)).over(in_bucket).isNull()
    per_bucket = (
        rows.select("*", changed.alias("_chg"), is_first.alias("_is_first"), is_last.alias("_is_last"))
        .groupBy("product_id", "_b")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_chg").alias("_inner"),
            F.max(F.when(F.col("_is_first"), F.col("price"))).alias("_first"),
            F.max(F.when(F.col("_is_last"), F.col("price"))).alias("_last"),
            F.min("price").alias("_min"),
            F.max("price").alias("_max"),
        )
    )
    across = Window.partitionBy("product_id").orderBy("_b")
    boundary = F.coalesce((F.col("_first") != F.lag("_last").over(across)).cast("int"), F.lit(0))
    per_product = (
        per_bucket.withColumn("_edge", boundary)
        .groupBy("product_id")
        .agg(
            F.sum("_n").alias("events"),
            (F.sum("_inner") + F.sum("_edge")).alias("changes"),
            F.min("_min").alias("min_price"),
            F.max("_max").alias("max_price"),
        )
    )
    distinct_prices = (
        rows.groupBy("product_id", "price")
        .agg(F.lit(1).alias("_one"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("distinct_prices"))
    )
    return per_product.join(distinct_prices, "product_id").select(
        "product_id",
        F.col("events").cast("bigint"),
        F.col("distinct_prices").cast("bigint"),
        F.col("changes").cast("bigint"),
        "min_price",
        "max_price",
    )


def top_products_per_month_of(events: DataFrame, k: int = 10) -> DataFrame:
    per_product = (
        purchases_of(events)
        .where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(month_start().alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    ranked = top_per_group(per_product, ["month"], [F.desc("purchases"), F.asc("product_id")], k)
    return ranked.select("month", F.col("rank").cast("int"), "product_id", "purchases")


def user_rfm_of(events: DataFrame, as_of: str = "2023-03-01") -> DataFrame:
    per_user = (
        paid_purchases_of(events)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum().alias("monetary"),
        )
    )
    recency = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_purchase"))
    return per_user.select(
        "user_id", "last_purchase", recency.cast("int").alias("recency_days"), "frequency", "monetary"
    )


def category_conversion_of(enriched_events: DataFrame) -> DataFrame:
    """Sessions that viewed and that bought each top-level category.

    Rows are first reduced to one per (category, session), so each session
    counts once per category however many events it has there.
    """
    rows = enriched_events.where(_is(VIEW) | _is(PURCHASE)).select(
        top_category().alias("top_category"),
        "user_id",
        "session",
        F.col("event_type"),
    )
    per_session = rows.groupBy("top_category", "user_id", "session").agg(
        F.max(_is(VIEW)).alias("_viewed"), F.max(_is(PURCHASE)).alias("_bought")
    )
    real = _has_session("user_id", "session")
    per_category = per_session.groupBy("top_category").agg(
        F.count_if(real & F.col("_viewed")).alias("viewing_sessions"),
        F.count_if(real & F.col("_bought")).alias("buying_sessions"),
    )
    return per_category.select(
        "top_category",
        F.col("viewing_sessions").cast("bigint"),
        F.col("buying_sessions").cast("bigint"),
        F.try_divide(
            F.col("buying_sessions").cast("double"),
            F.when(F.col("viewing_sessions") > 0, F.col("viewing_sessions")).cast("double"),
        ).alias("conversion"),
    )


def basket_composition_of(events: DataFrame) -> DataFrame:
    return (
        purchases_of(events)
        .where(_has_session())
        .groupBy("user_id", "user_session")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.coalesce(exact_sum(), F.lit(0).cast(SUM_TYPE)).alias("basket_value"),
        )
    )


# Price bands, upper bound included: (label, upper bound or None for the last).
PRICE_BANDS = [
    ("<=0", 0),
    ("(0,5]", 5),
    ("(5,10]", 10),
    ("(10,25]", 25),
    ("(25,50]", 50),
    ("(50,100]", 100),
    ("(100,250]", 250),
    (">250", None),
]


def price_band(column: str = "price") -> Column:
    """Label of the price band holding ``column``."""
    expr = None
    for label, upper in PRICE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            cond = F.col(column) <= F.lit(upper)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_band_histogram_of(events: DataFrame) -> DataFrame:
    return (
        purchases_of(events)
        .where(F.col("price").isNotNull())
        .groupBy(price_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("purchases"), exact_sum().alias("revenue"))
    )


def co_purchased_pairs_of(events: DataFrame, top: int = 100, seed_products: int = 64) -> DataFrame:
    """The ``top`` product pairs bought together in the most sessions, exactly.

    A pair can only be bought together as often as its rarer product is
    bought, so pairs are only formed from products bought in at least
    ``bound`` sessions, where ``bound`` is a proven lower limit of the
    ``top``-th pair count, taken from the exact pair counts among the
    ``seed_products`` most bought products.  That keeps hot sessions from
    emitting every pair of their products.

    When fewer than ``top`` pairs occur in two or more sessions, the rest of
    the answer are pairs of a single session, taken in product order.  A
    session's first ``2 * top`` pairs in that order contain every pair it can
    contribute, so each session only offers pairs among its first
    ``2 * top + 1`` products.
    """
    # The baskets feed every step below, so they are computed once.
    baskets = materialize(
        purchases_of(events)
        .where(_has_session() & F.col("product_id").isNotNull())
        .select("user_id", "user_session", "product_id")
        .distinct()
    )
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_s"))

    def pairs_of(rows: DataFrame) -> DataFrame:
        a = rows.select("user_id", "user_session", F.col("product_id").alias("product_a"))
        b = rows.select("user_id", "user_session", F.col("product_id").alias("product_b"))
        return a.join(b, ["user_id", "user_session"]).where(F.col("product_a") < F.col("product_b"))

    def counted(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))

    # Seeds are at most ``seed_products`` rows, so broadcasting them is safe.
    seeds = support.orderBy(F.desc("_s"), "product_id").limit(seed_products).select("product_id")
    seed_counts = counted(pairs_of(baskets.join(F.broadcast(seeds), "product_id")))
    kth = seed_counts.orderBy(F.desc("sessions")).limit(top).agg(
        F.count(F.lit(1)).alias("_k"), F.min("sessions").alias("_min")
    ).first()
    bound = max(2, int(kth["_min"])) if kth["_k"] >= top else 2

    frequent = support.where(F.col("_s") >= bound).select("product_id")
    heavy = counted(pairs_of(baskets.join(frequent, "product_id"))).where(F.col("sessions") >= bound)
    result = heavy
    if heavy.count() < top:
        first = Window.partitionBy("user_id", "user_session").orderBy("product_id")
        leading = baskets.withColumn("_i", F.row_number().over(first)).where(
            F.col("_i") <= 2 * top + 1
        ).drop("_i")
        single = (
            pairs_of(leading)
            .select("product_a", "product_b")
            .distinct()
            .join(heavy, ["product_a", "product_b"], "left_anti")
            .withColumn("sessions", F.lit(1).cast("bigint"))
        )
        result = heavy.unionByName(single)
    ranked = result.orderBy(F.desc("sessions"), "product_a", "product_b").limit(top)
    numbered = ranked.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("sessions"), "product_a", "product_b")).cast("int"),
    )
    return numbered.select("rank", "product_a", "product_b", "sessions")


def user_lifespan_of(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_session").alias("sessions"),
        )
    )


def session_conversion_daily_of(events: DataFrame) -> DataFrame:
    per_day = (
        _sessions(events)
        .groupBy(F.to_date("first_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("has_purchase")).alias("buying_sessions"),
        )
    )
    return per_day.select(
        "date",
        "sessions",
        F.col("buying_sessions").cast("bigint"),
        (F.col("buying_sessions") / F.col("sessions")).alias("conversion"),
    )


def catalogue_coverage_by_month_of(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per month: events, and how many of them find a catalogue row, a code, a brand.

    The consolidated catalogue carries a marker column, so an event whose
    product has a catalogue row with all attributes NULL still counts as
    matched.
    """
    items = consolidate_items(records).withColumn("_matched", F.lit(True))
    rows = events.where(F.col("event_time").isNotNull()).join(items, "product_id", "left")
    per_month = rows.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_matched").isNotNull()).alias("matched"),
        F.count_if(F.col("category_code").isNotNull()).alias("with_code"),
        F.count_if(F.col("brand").isNotNull()).alias("with_brand"),
    )
    return per_month.select(
        "month",
        "events",
        F.col("matched").cast("bigint"),
        F.col("with_code").cast("bigint"),
        F.col("with_brand").cast("bigint"),
        (F.col("matched") / F.col("events")).alias("matched_share"),
    )


def new_vs_returning_buyers_of(events: DataFrame) -> DataFrame:
    user_days = (
        purchases_of(events)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", F.to_date("event_time").alias("date"))
        .distinct()
    )
    first_day = F.min("date").over(Window.partitionBy("user_id"))
    per_day = (
        user_days.withColumn("_first", first_day)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("date") == F.col("_first")).alias("new_buyers"),
        )
    )
    return per_day.select(
        "date",
        "buyers",
        F.col("new_buyers").cast("bigint"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("returning_buyers"),
    )


def cart_removal_ratio_of(events: DataFrame) -> DataFrame:
    per_product = (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(_is(CART)).alias("carts"),
            F.count_if(_is(REMOVE_FROM_CART)).alias("removals"),
            F.count_distinct(F.when(_is(PURCHASE), F.col("user_id"))).alias("buyers"),
        )
        .where(F.col("carts") > 0)
    )
    return per_product.select(
        "product_id",
        F.col("carts").cast("bigint"),
        F.col("removals").cast("bigint"),
        (F.col("removals") / F.col("carts")).alias("removal_ratio"),
        "buyers",
    )


def daily_active_users_of(events: DataFrame) -> DataFrame:
    session = F.when(_has_session(), F.struct("user_id", "user_session"))
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(session).alias("sessions"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def session_funnel_by_month_of(events: DataFrame) -> DataFrame:
    """Per month of session start: sessions that viewed, carted and bought, and the step rates.

    A session is a (user_id, user_session) pair with both known; its month is
    that of its earliest event time.  Each session is reduced to three flags
    first, so the monthly counts move one row per session.
    """
    per_session = (
        events.where(_has_session())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(_is(VIEW)).alias("_viewed"),
            F.max(_is(CART)).alias("_carted"),
            F.max(_is(PURCHASE)).alias("_bought"),
        )
        .where(F.col("first_time").isNotNull())
    )
    per_month = per_session.groupBy(month_start("first_time").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_viewed")).cast("bigint").alias("viewing_sessions"),
        F.count_if(F.col("_carted")).cast("bigint").alias("carting_sessions"),
        F.count_if(F.col("_bought")).cast("bigint").alias("buying_sessions"),
    )

    def rate(num: str, den: str) -> Column:
        return F.try_divide(F.col(num).cast("double"), F.when(F.col(den) > 0, F.col(den)).cast("double"))

    return per_month.select(
        "month",
        "sessions",
        "viewing_sessions",
        "carting_sessions",
        "buying_sessions",
        rate("carting_sessions", "viewing_sessions").alias("view_to_cart"),
        rate("buying_sessions", "carting_sessions").alias("cart_to_purchase"),
    )


def weekday_activity_profile_of(events: DataFrame) -> DataFrame:
    """Events, distinct shoppers and paid revenue by UTC weekday (1 = Monday) and event type."""
    paid = _is(PURCHASE) & (F.col("price") > 0)
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.weekday("event_time").cast("int").alias("_w"), "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(F.sum(F.when(paid, F.col("price"))), F.lit(0)).cast(SUM_TYPE).alias("paid_revenue"),
        )
        .select((F.col("_w") + 1).alias("weekday"), "event_type", "events", "users", "paid_revenue")
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, folder).


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly paid revenue and purchases per top-level category."""
    return monthly_sales_by_category_of(enriched(spark, folder))


def brand_revenue_top(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands with the most revenue in each month."""
    return brand_revenue_top_of(enriched(spark, folder))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Views, carts, removals and purchases per product."""
    return product_funnel_of(cleaned(spark, folder))


def cart_abandonment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Carted sessions, those that bought, and the abandonment rate per month."""
    return cart_abandonment_by_month_of(cleaned(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shopping session."""
    return session_summary_of(cleaned(spark, folder))


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events and shoppers by UTC hour of day and event type."""
    return hourly_activity_profile_of(cleaned(spark, folder))


def repeat_buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer retention by month of first purchase."""
    return repeat_buyer_cohorts_of(cleaned(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product's price changes, and its range."""
    return product_price_changes_of(cleaned(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most purchased products of each month."""
    return top_products_per_month_of(cleaned(spark, folder))


def user_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value of each paying shopper."""
    return user_rfm_of(cleaned(spark, folder))


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Viewing and buying sessions per top-level category."""
    return category_conversion_of(enriched(spark, folder))


def basket_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Items, distinct products and value of each purchase session."""
    return basket_composition_of(cleaned(spark, folder))


def price_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue per price band."""
    return price_band_histogram_of(cleaned(spark, folder))


def co_purchased_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 product pairs most often bought in one session."""
    return co_purchased_pairs_of(cleaned(spark, folder))


def user_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """First and last activity, active days, events and sessions per shopper."""
    return user_lifespan_of(cleaned(spark, folder))


def session_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions started, sessions with a purchase, and the rate, per day."""
    return session_conversion_daily_of(cleaned(spark, folder))


def catalogue_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned events with catalogue attributes, per month."""
    return catalogue_coverage_by_month_of(cleaned(spark, folder), tables.catalog_rows(spark, folder))


def new_vs_returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """First-time and returning buyers per day."""
    return new_vs_returning_buyers_of(cleaned(spark, folder))


def cart_removal_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """How often cart additions are removed again, per product."""
    return cart_removal_ratio_of(cleaned(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active shoppers and sessions per day."""
    return daily_active_users_of(cleaned(spark, folder))


def session_funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly session funnel: viewed, carted, bought, and the step rates."""
    return session_funnel_by_month_of(cleaned(spark, folder))


def weekday_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events, shoppers and paid revenue by weekday and event type."""
    return weekday_activity_profile_of(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_TOP = "CASE WHEN category_code IS NULL THEN NULL ELSE split_part(category_code, '.', 1) END"
_PAID_E = "(SELECT * FROM e WHERE event_type = 'purchase' AND price > 0 AND event_time IS NOT NULL)"
_SESS = """(SELECT user_id, user_session, min(event_time) AS first_time,
        bool_or(event_type = 'cart') AS has_cart, bool_or(event_type = 'purchase') AS has_purchase
   FROM c WHERE user_id IS NOT NULL AND user_session IS NOT NULL
   GROUP BY user_id, user_session HAVING min(event_time) IS NOT NULL)"""

MONTHLY_SALES_BY_CATEGORY_SQL = with_base(
    f"SELECT date_trunc('month', event_time) AS month, {_TOP} AS top_category, count(*) AS purchases,"
    f" CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM {_PAID_E} GROUP BY 1, 2"
)
BRAND_REVENUE_TOP_SQL = with_base(
    f"""
SELECT month, CAST(rank AS INTEGER) AS rank, brand, revenue, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, brand) AS rank FROM (
    SELECT date_trunc('month', event_time) AS month, brand,
           CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS purchases
    FROM {_PAID_E} WHERE brand IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""
)
PRODUCT_FUNNEL_SQL = with_base(
    """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view_to_purchase
FROM c WHERE product_id IS NOT NULL GROUP BY product_id
"""
)
CART_ABANDONMENT_BY_MONTH_SQL = with_base(
    f"""
SELECT date_trunc('month', first_time) AS month, count(*) AS carted_sessions,
       count(*) FILTER (WHERE has_purchase) AS purchased_sessions,
       1 - CAST(count(*) FILTER (WHERE has_purchase) AS DOUBLE) / count(*) AS abandonment_rate
FROM {_SESS} WHERE has_cart GROUP BY 1
"""
)
SESSION_SUMMARY_SQL = with_base(
    """
SELECT user_id, user_session, min(event_time) AS first_time, max(event_time) AS last_time,
       CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 1e6 AS duration_seconds,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND price > 0), 0) AS DECIMAL(20,2)) AS revenue
FROM c WHERE user_session IS NOT NULL GROUP BY user_id, user_session
"""
)
HOURLY_ACTIVITY_PROFILE_SQL = with_base(
    "SELECT CAST(hour(event_time) AS INTEGER) AS hour, event_type, count(*) AS events,"
    " count(DISTINCT user_id) AS users FROM c WHERE event_time IS NOT NULL GROUP BY 1, 2"
)
REPEAT_BUYER_COHORTS_SQL = with_base(
    """
, um AS (SELECT DISTINCT user_id, date_trunc('month', event_time) AS month FROM c
         WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
co AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY user_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort,
       CAST((year(um.month) * 12 + month(um.month)) - (year(co.cohort) * 12 + month(co.cohort)) AS INTEGER) AS month_offset,
       count(*) AS buyers, any_value(sz.cohort_size) AS cohort_size
FROM um JOIN co USING (user_id) JOIN sz ON sz.cohort = co.cohort
GROUP BY 1, 2
"""
)
PRODUCT_PRICE_CHANGES_SQL = with_base(
    """
SELECT product_id, count(*) AS events, count(DISTINCT price) AS distinct_prices,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> price) AS changes,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT product_id, price,
             lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev
      FROM c WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL)
GROUP BY product_id
"""
)
TOP_PRODUCTS_PER_MONTH_SQL = with_base(
    """
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY purchases DESC, product_id) AS rank FROM (
    SELECT date_trunc('month', event_time) AS month, product_id, count(*) AS purchases
    FROM c WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2))
WHERE rank <= 10
"""
)
USER_RFM_SQL = with_base(
    """
SELECT user_id, max(event_time) AS last_purchase,
       CAST(DATE '2023-03-01' - CAST(max(event_time) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(price) AS DECIMAL(20,2)) AS monetary
FROM c WHERE event_type = 'purchase' AND price > 0 AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
"""
)
CATEGORY_CONVERSION_SQL = with_base(
    f"""
, s AS (SELECT {_TOP} AS top_category, user_id, session,
               bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'purchase') AS bought
        FROM e WHERE event_type IN ('view', 'purchase') GROUP BY 1, 2, 3)
SELECT top_category,
       count(*) FILTER (WHERE viewed AND user_id IS NOT NULL AND session IS NOT NULL) AS viewing_sessions,
       count(*) FILTER (WHERE bought AND user_id IS NOT NULL AND session IS NOT NULL) AS buying_sessions,
       CAST(count(*) FILTER (WHERE bought AND user_id IS NOT NULL AND session IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE viewed AND user_id IS NOT NULL AND session IS NOT NULL), 0) AS conversion
FROM s GROUP BY top_category
"""
)
BASKET_COMPOSITION_SQL = with_base(
    """
SELECT user_id, user_session, count(*) AS items, count(DISTINCT product_id) AS distinct_products,
       CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS basket_value
FROM c WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL
GROUP BY user_id, user_session
"""
)
PRICE_BAND_HISTOGRAM_SQL = with_base(
    """
SELECT CASE WHEN price <= 0 THEN '<=0' WHEN price <= 5 THEN '(0,5]' WHEN price <= 10 THEN '(5,10]'
            WHEN price <= 25 THEN '(10,25]' WHEN price <= 50 THEN '(25,50]'
            WHEN price <= 100 THEN '(50,100]' WHEN price <= 250 THEN '(100,250]' ELSE '>250' END AS band,
       count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM c WHERE event_type = 'purchase' AND price IS NOT NULL GROUP BY 1
"""
)
CO_PURCHASED_PAIRS_SQL = with_base(
    """
, b AS (SELECT DISTINCT user_id, user_session, product_id FROM c
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session IS NOT NULL
          AND product_id IS NOT NULL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.user_session = y.user_session
                        AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, sessions
FROM p ORDER BY sessions DESC, product_a, product_b LIMIT 100
"""
)
USER_LIFESPAN_SQL = with_base(
    """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days, count(*) AS events,
       count(DISTINCT user_session) AS sessions
FROM c WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
"""
)
SESSION_CONVERSION_DAILY_SQL = with_base(
    f"""
SELECT CAST(first_time AS DATE) AS date, count(*) AS sessions,
       count(*) FILTER (WHERE has_purchase) AS buying_sessions,
       CAST(count(*) FILTER (WHERE has_purchase) AS DOUBLE) / count(*) AS conversion
FROM {_SESS} GROUP BY 1
"""
)
CATALOGUE_COVERAGE_BY_MONTH_SQL = with_base(
    """
, i AS (SELECT DISTINCT product_id FROM catalog_rows WHERE product_id IS NOT NULL)
SELECT date_trunc('month', e.event_time) AS month, count(*) AS events,
       count(i.product_id) AS matched,
       count(e.category_code) AS with_code, count(e.brand) AS with_brand,
       CAST(count(i.product_id) AS DOUBLE) / count(*) AS matched_share
FROM e LEFT JOIN i ON e.product_id = i.product_id
WHERE e.event_time IS NOT NULL GROUP BY 1
"""
)
NEW_VS_RETURNING_BUYERS_SQL = with_base(
    """
, ud AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM c
         WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(date) AS first_day FROM ud GROUP BY user_id)
SELECT ud.date, count(*) AS buyers, count(*) FILTER (WHERE ud.date = f.first_day) AS new_buyers,
       count(*) - count(*) FILTER (WHERE ud.date = f.first_day) AS returning_buyers
FROM ud JOIN f USING (user_id) GROUP BY ud.date
"""
)
CART_REMOVAL_RATIO_SQL = with_base(
    """
SELECT product_id, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS DOUBLE)
         / count(*) FILTER (WHERE event_type = 'cart') AS removal_ratio,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM c WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0
"""
)
DAILY_ACTIVE_USERS_SQL = with_base(
    """
SELECT CAST(event_time AS DATE) AS date, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND user_session IS NOT NULL
                           THEN (user_id, user_session) END) AS sessions,
       count(*) AS events
FROM c WHERE event_time IS NOT NULL GROUP BY 1
"""
)
SESSION_FUNNEL_BY_MONTH_SQL = with_base(
    """
, s AS (SELECT user_id, user_session, min(event_time) AS first_time,
               bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS k,
               bool_or(event_type = 'purchase') AS b
        FROM c WHERE user_id IS NOT NULL AND user_session IS NOT NULL
        GROUP BY 1, 2 HAVING min(event_time) IS NOT NULL)
SELECT date_trunc('month', first_time) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS viewing_sessions, count(*) FILTER (WHERE k) AS carting_sessions,
       count(*) FILTER (WHERE b) AS buying_sessions,
       CAST(count(*) FILTER (WHERE k) AS DOUBLE) / nullif(count(*) FILTER (WHERE v), 0) AS view_to_cart,
       CAST(count(*) FILTER (WHERE b) AS DOUBLE) / nullif(count(*) FILTER (WHERE k), 0) AS cart_to_purchase
FROM s GROUP BY 1
"""
)
WEEKDAY_ACTIVITY_PROFILE_SQL = with_base(
    """
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND price > 0), 0) AS DECIMAL(20,2)) AS paid_revenue
FROM c WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
)

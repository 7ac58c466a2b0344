"""The shop's activity and purchase reports over the cleaned event table.

Three populations are used:

- all cleaned events (event mix, daily counts);
- all cleaned purchases, at any price (buyers, spend, baskets);
- "revenue rows": paid purchases made distinct on time, price and user.  Two
  products bought by one shopper at the same instant and price count once.
  That understates revenue, but it is how the shop's revenue charts are
  defined, so it is kept.

Sums stay exact decimals and are cast to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.warehouse import cleaned, with_base
from shoplake.schemas import CART, PURCHASE, REMOVE_FROM_CART, SUM_TYPE, VIEW
from shoplake.session import materialize

# ---------------------------------------------------------------------------
# Operators over a cleaned event frame.


def day_start(column: str = "event_time") -> Column:
    """Start of the UTC day as a timestamp."""
    return F.date_trunc("day", F.col(column))


def month_start(column: str = "event_time") -> Column:
    """First instant of the UTC month as a timestamp."""
    return F.date_trunc("month", F.col(column))


def exact_sum(column: str = "price") -> Column:
    """Exact decimal sum of prices, widened so very many rows cannot overflow."""
    return F.sum(F.col(column)).cast(SUM_TYPE)


def purchases_of(events: DataFrame) -> DataFrame:
    """Purchase events at any price, zero, negative and NULL included."""
    return events.where(F.col("event_type") == F.lit(PURCHASE))


def paid_purchases_of(events: DataFrame) -> DataFrame:
    """Purchase events with a strictly positive price."""
    return purchases_of(events).where(F.col("price") > 0)


def revenue_rows_of(events: DataFrame) -> DataFrame:
    """Paid purchases made distinct on (event_time, price, user_id)."""
    return paid_purchases_of(events).select("event_time", "price", "user_id").distinct()


def event_mix(events: DataFrame) -> DataFrame:
    """Each event type's count and share of all events, largest first.

    The share is computed in decimals, so the half-up rounding to one place is
    exact.  The grand total is a window over the per-type rows: there are only
    as many of those as there are event types.
    """
    per_type = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    share = F.round(F.col("total").cast("decimal(20,0)") * 100 / grand.cast("decimal(20,0)"), 1)
    return per_type.select(
        "event_type", "total", share.cast("double").alias("percent")
    ).orderBy(F.desc("total"), F.col("event_type").asc_nulls_last())


def daily_event_counts_of(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.to_date("event_time").alias("date"), "event_type")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("date").asc_nulls_last(), F.col("event_type").asc_nulls_last())
    )


def daily_event_series_of(events: DataFrame, event_types=(VIEW, CART, REMOVE_FROM_CART, PURCHASE)) -> DataFrame:
    """One row per day, one count column per event type, NULL where a type has no event."""
    counts = [F.count_if(F.col("event_type") == F.lit(t)) for t in event_types]
    rows = events.where(F.col("event_time").isNotNull() & F.col("event_type").isin(*event_types))
    per_day = rows.groupBy(F.to_date("event_time").alias("date")).agg(
        *[c.alias(t) for c, t in zip(counts, event_types)]
    )
    return per_day.select(
        "date", *[F.when(F.col(t) > 0, F.col(t)).cast("bigint").alias(t) for t in event_types]
    ).orderBy("date")


def daily_buyers_of(events: DataFrame) -> DataFrame:
    return (
        purchases_of(events)
        .groupBy(day_start().alias("date"))
        .agg(F.count_distinct("user_id").alias("customers"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def month_label(column: str = "date") -> Column:
    """Abbreviated English month name of a timestamp, such as 'Oct', for chart axes."""
    return F.date_format(F.col(column), "MMM")


def monthly_sales_of(events: DataFrame, unit: float = 1_000_000, label: bool = False) -> DataFrame:
    """Revenue per month of the revenue rows, summed exactly, then divided by ``unit``.

    With ``label`` a ``month`` column carries the abbreviated month name.
    """
    out = (
        revenue_rows_of(events)
        .groupBy(month_start().alias("date"))
        .agg((exact_sum().cast("double") / F.lit(float(unit))).alias("total_sales"))
        .orderBy(F.col("date").asc_nulls_last())
    )
    return out.withColumn("month", month_label()) if label else out


def daily_spend_per_buyer_of(events: DataFrame) -> DataFrame:
    """A day's revenue over its distinct paying users; NULL for a day of NULL users."""
    return (
        revenue_rows_of(events)
        .groupBy(day_start().alias("date"))
        .agg(
            F.try_divide(
                exact_sum().cast("double"), F.count_distinct("user_id").cast("double")
            ).alias("avg_spend")
        )
        .orderBy(F.col("date").asc_nulls_last())
    )


def purchase_trends_of(events: DataFrame) -> DataFrame:
    """The three purchase charts as one long table: series, period, value."""
    parts = [
        daily_buyers_of(events).select(
            F.lit("customers").alias("series"), F.col("date").alias("period"),
            F.col("customers").cast("double").alias("value"),
        ),
        monthly_sales_of(events).select(
            F.lit("total_sales").alias("series"), F.col("date").alias("period"),
            F.col("total_sales").alias("value"),
        ),
        daily_spend_per_buyer_of(events).select(
            F.lit("avg_spend").alias("series"), F.col("date").alias("period"),
            F.col("avg_spend").alias("value"),
        ),
    ]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def average_basket_of(events: DataFrame) -> DataFrame:
    """Per shopper: purchase spend, purchase sessions and their ratio.

    Spend and session count come from one aggregation.  Purchases without a
    session add to the spend but not to the count; a shopper with no session
    has a NULL average.
    """
    per_user = (
        purchases_of(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(exact_sum(), F.lit(0).cast(SUM_TYPE)).alias("total_price"),
            F.count_distinct("user_session").alias("total_transactions"),
        )
    )
    return per_user.select(
        "user_id",
        "total_price",
        "total_transactions",
        F.try_divide(
            F.col("total_price").cast("double"),
            F.when(F.col("total_transactions") > 0, F.col("total_transactions")).cast("double"),
        ).alias("basket_avg"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, folder).


def event_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each event type among all cleaned events, largest first."""
    return event_mix(cleaned(spark, folder))


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned events per UTC date and event type."""
    return daily_event_counts_of(cleaned(spark, folder))


def daily_event_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of the four named event types, one column each."""
    return daily_event_series_of(cleaned(spark, folder))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned purchase events at any price."""
    return purchases_of(cleaned(spark, folder))


def paid_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned purchase events with a positive price."""
    return paid_purchases_of(cleaned(spark, folder))


def daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchasing shoppers per UTC day."""
    return daily_buyers_of(cleaned(spark, folder))


def revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Paid purchases distinct on time, price and user."""
    return revenue_rows_of(cleaned(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per UTC month, in millions."""
    return monthly_sales_of(cleaned(spark, folder))


def daily_spend_per_buyer(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily spend per paying shopper."""
    return daily_spend_per_buyer_of(cleaned(spark, folder))


def purchase_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Daily buyers, monthly sales and daily spend per buyer as one table.

    The three series read one computed copy of the purchases.
    """
    buys = purchases_of(cleaned(spark, folder)).select("event_time", "event_type", "price", "user_id")
    return purchase_trends_of(materialize(buys))


def user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total purchase spend per shopper."""
    return average_basket_of(cleaned(spark, folder)).select("user_id", "total_price")


def user_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase sessions per shopper."""
    return average_basket_of(cleaned(spark, folder)).select("user_id", "total_transactions")


def average_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Average basket per shopper."""
    return average_basket_of(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_P = "(SELECT * FROM c WHERE event_type = 'purchase')"
_R = "(SELECT DISTINCT event_time, price, user_id FROM c WHERE event_type = 'purchase' AND price > 0)"

EVENT_MIX_REPORT_SQL = with_base(
    """
SELECT event_type, count(*) AS total,
       CAST(round(CAST(count(*) AS DECIMAL(20,0)) * 100 / (SELECT count(*) FROM c), 1) AS DOUBLE) AS percent
FROM c GROUP BY event_type ORDER BY total DESC, event_type ASC NULLS LAST
"""
)
DAILY_EVENT_COUNTS_SQL = with_base(
    "SELECT CAST(event_time AS DATE) AS date, event_type, count(*) AS total FROM c"
    " GROUP BY ALL ORDER BY date ASC NULLS LAST, event_type ASC NULLS LAST"
)
DAILY_EVENT_SERIES_SQL = with_base(
    """
SELECT CAST(event_time AS DATE) AS date,
       CAST(nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS BIGINT) AS view,
       CAST(nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS BIGINT) AS cart,
       CAST(nullif(count(*) FILTER (WHERE event_type = 'remove_from_cart'), 0) AS BIGINT) AS remove_from_cart,
       CAST(nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase
FROM c WHERE event_time IS NOT NULL
  AND event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
GROUP BY 1 ORDER BY 1
"""
)
PURCHASES_SQL = with_base(f"SELECT * FROM {_P}")
PAID_PURCHASES_SQL = with_base(f"SELECT * FROM {_P} WHERE price > 0")
DAILY_BUYERS_SQL = with_base(
    f"SELECT date_trunc('day', event_time) AS date, count(DISTINCT user_id) AS customers"
    f" FROM {_P} GROUP BY 1 ORDER BY 1 NULLS LAST"
)
REVENUE_ROWS_SQL = with_base(f"SELECT * FROM {_R}")
MONTHLY_SALES_SQL = with_base(
    f"SELECT date_trunc('month', event_time) AS date,"
    f" CAST(CAST(sum(price) AS DECIMAL(20,2)) AS DOUBLE) / 1000000 AS total_sales"
    f" FROM {_R} GROUP BY 1 ORDER BY 1 NULLS LAST"
)
DAILY_SPEND_PER_BUYER_SQL = with_base(
    f"SELECT date_trunc('day', event_time) AS date,"
    f" CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS avg_spend"
    f" FROM {_R} GROUP BY 1 ORDER BY 1 NULLS LAST"
)
PURCHASE_TRENDS_SQL = with_base(
    f"""
SELECT 'customers' AS series, date_trunc('day', event_time) AS period,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS value FROM {_P} GROUP BY 2
UNION ALL
SELECT 'total_sales', date_trunc('month', event_time), CAST(sum(price) AS DOUBLE) / 1000000
FROM {_R} GROUP BY 2
UNION ALL
SELECT 'avg_spend', date_trunc('day', event_time),
       CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) FROM {_R} GROUP BY 2
"""
)
_BASKET = f"""
SELECT user_id, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_price,
       count(DISTINCT user_session) AS total_transactions,
       CAST(coalesce(sum(price), 0) AS DOUBLE) / nullif(count(DISTINCT user_session), 0) AS basket_avg
FROM {_P} WHERE user_id IS NOT NULL GROUP BY user_id
"""
USER_SPEND_SQL = with_base(f"SELECT user_id, total_price FROM ({_BASKET})")
USER_TRANSACTIONS_SQL = with_base(f"SELECT user_id, total_transactions FROM ({_BASKET})")
AVERAGE_BASKET_SQL = with_base(_BASKET)

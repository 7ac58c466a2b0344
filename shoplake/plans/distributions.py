"""Price and basket distributions: summary statistics and box-plot numbers.

All statistics are exact and run on the executors; see
``functions.quantiles`` for how quartiles avoid a single-task sort.  An
undefined statistic (the deviation of one value, anything of no values) is
NULL, never NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.quantiles import _G, box_stats, exact_quantiles, outliers
from shoplake.plans.reports import average_basket_of, purchases_of
from shoplake.plans.warehouse import cleaned, enriched, with_base
from shoplake.schemas import PURCHASE
from shoplake.session import materialize

PRICE_STATS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]
BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def purchase_rows(events: DataFrame) -> DataFrame:
    """The purchases' columns the distributions need, computed once.

    Price statistics, baskets and their box plots all read this copy rather
    than repeating the cleaning for every branch.
    """
    return materialize(
        purchases_of(events).select("event_type", "user_id", "user_session", "price")
    )


def _purchase_prices(events: DataFrame) -> DataFrame:
    return purchases_of(events).where(F.col("price").isNotNull()).select("price")


def _baskets(events: DataFrame) -> DataFrame:
    return average_basket_of(events).where(F.col("basket_avg").isNotNull())


def summary_of(values: DataFrame, column: str) -> DataFrame:
    """count, mean, std (sample), min, q1, median, q3, max of ``column``; one row."""
    x = F.col(column).cast("double")
    moments = (
        values.where(F.col(column).isNotNull())
        .agg(
            F.count(F.lit(1)).alias("count"),
            # An exact sum over the count: avg of a decimal would round to six places.
            (F.sum(F.col(column)).cast("double") / F.count(F.lit(1))).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
        .withColumn(_G, F.lit(0))
    )
    quart = exact_quantiles(values, column, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    quart = quart.select(F.lit(0).alias(_G), "q1", "median", "q3")
    # Both sides are single rows; NaN from a one-value deviation becomes NULL.
    return moments.join(quart, _G, "left").select(
        "count",
        "mean",
        F.when(~F.isnan("std"), F.col("std")).alias("std"),
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def price_summary_of(events: DataFrame) -> DataFrame:
    return summary_of(_purchase_prices(events), "price")


def price_box_of(events: DataFrame) -> DataFrame:
    return box_stats(_purchase_prices(events), "price").select(*BOX_COLUMNS)


def price_outliers_of(events: DataFrame) -> DataFrame:
    return (
        outliers(_purchase_prices(events), "price")
        .groupBy("price")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def basket_box_of(events: DataFrame) -> DataFrame:
    return box_stats(_baskets(events), "basket_avg").select(*BOX_COLUMNS)


def basket_outliers_of(events: DataFrame) -> DataFrame:
    return outliers(_baskets(events).select("user_id", "basket_avg"), "basket_avg")


def _long(frame: DataFrame, subject: str, stats: list[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats]
    )
    return frame.select(F.lit(subject).alias("subject"), F.inline(pairs))


def purchase_price_report_of(events: DataFrame) -> DataFrame:
    """Price and basket statistics and box numbers as one (subject, statistic, value) table."""
    prices = _purchase_prices(events)
    price_stats = summary_of(prices, "price").withColumn(_G, F.lit(0))
    price_box = box_stats(prices, "price").select(
        F.lit(0).alias(_G), "whisker_low", "whisker_high", "n_outliers"
    )
    price_all = price_stats.join(price_box, _G)

    baskets = _baskets(events)
    basket_stats = summary_of(baskets, "basket_avg").select(
        F.lit(0).alias(_G), "mean", "std", "min", "max"
    )
    basket_box = box_stats(baskets, "basket_avg").select(
        F.lit(0).alias(_G),
        F.col("n").alias("count"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )
    basket_all = basket_box.join(basket_stats, _G)
    box_stats_names = ["whisker_low", "whisker_high", "n_outliers"]
    return _long(price_all, "price", PRICE_STATS + box_stats_names).unionByName(
        _long(basket_all, "basket_avg", PRICE_STATS + box_stats_names)
    )


def brand_price_quartiles_of(enriched_events: DataFrame) -> DataFrame:
    rows = enriched_events.where(
        (F.col("event_type") == F.lit(PURCHASE))
        & F.col("brand").isNotNull()
        & F.col("price").isNotNull()
    )
    return exact_quantiles(rows, "price", [0.25, 0.5, 0.75], by=["brand"], names=["q1", "median", "q3"])


# ---------------------------------------------------------------------------
# Jobs of (spark, folder).


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of all cleaned purchase prices."""
    return price_summary_of(purchase_rows(cleaned(spark, folder)))


def price_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of purchase prices."""
    return price_box_of(purchase_rows(cleaned(spark, folder)))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase prices beyond the fences, with their number of occurrences."""
    return price_outliers_of(purchase_rows(cleaned(spark, folder)))


def price_box_no_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The same box and whiskers as ``price_box``; outliers are only hidden."""
    return price_box_of(purchase_rows(cleaned(spark, folder))).select(
        "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def basket_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the average basket per shopper."""
    return basket_box_of(purchase_rows(cleaned(spark, folder)))


def basket_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers whose average basket lies beyond the basket fences."""
    return basket_outliers_of(purchase_rows(cleaned(spark, folder)))


def purchase_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole distribution job as one long table."""
    return purchase_price_report_of(purchase_rows(cleaned(spark, folder)))


def brand_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact purchase price quartiles per brand."""
    return brand_price_quartiles_of(enriched(spark, folder))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_PRICES = "(SELECT CAST(price AS DOUBLE) AS x FROM c WHERE event_type = 'purchase' AND price IS NOT NULL)"
_BASKETS = """(SELECT user_id, CAST(coalesce(sum(price), 0) AS DOUBLE)
        / nullif(count(DISTINCT user_session), 0) AS x
   FROM c WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id)"""


def _box_sql(values: str, p: str = "") -> str:
    """CTEs {p}q, {p}f and {p}box: the box numbers of column x of ``values``."""
    return f"""
{p}q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM {values} WHERE x IS NOT NULL),
{p}f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM {p}q),
{p}box AS (SELECT f.n, f.q1, f.median, f.q3,
               least(f.q1, (SELECT min(x) FROM {values} WHERE x >= f.lf)) AS whisker_low,
               greatest(f.q3, (SELECT max(x) FROM {values} WHERE x <= f.uf)) AS whisker_high,
               (SELECT count(*) FROM {values} WHERE x < f.lf OR x > f.uf) AS n_outliers,
               f.lf, f.uf
        FROM {p}f f)
"""


PRICE_SUMMARY_SQL = with_base(
    f"""
SELECT count(*) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM {_PRICES}
"""
)
PRICE_BOX_SQL = with_base(
    f", {_box_sql(_PRICES)} SELECT n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM box"
)
PRICE_BOX_NO_OUTLIERS_SQL = with_base(
    f", {_box_sql(_PRICES)} SELECT q1, median, q3, whisker_low, whisker_high FROM box"
)
PRICE_OUTLIERS_SQL = with_base(
    f""", {_box_sql(_PRICES)}
SELECT price, count(*) AS occurrences FROM c, box
WHERE event_type = 'purchase' AND price IS NOT NULL
  AND (CAST(price AS DOUBLE) < box.lf OR CAST(price AS DOUBLE) > box.uf)
GROUP BY price
"""
)
BASKET_BOX_SQL = with_base(
    f", {_box_sql(_BASKETS)} SELECT n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM box"
)
BASKET_OUTLIERS_SQL = with_base(
    f", {_box_sql(_BASKETS)} SELECT user_id, x AS basket_avg FROM {_BASKETS} b, box"
    " WHERE b.x < box.lf OR b.x > box.uf"
)


def _report_rows(subject: str, source: str, stats: list[tuple[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{subject}' AS subject, '{name}' AS statistic, CAST({expr} AS DOUBLE) AS value FROM {source}"
        for name, expr in stats
    )


PURCHASE_PRICE_REPORT_SQL = with_base(
    f""", {_box_sql(_PRICES, "p_")}, {_box_sql(_BASKETS, "b_")},
ps AS (SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx
       FROM {_PRICES}),
bs AS (SELECT avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx
       FROM {_BASKETS} WHERE x IS NOT NULL),
pr AS (SELECT * FROM ps, p_box),
br AS (SELECT * FROM bs, b_box)
"""
    + _report_rows(
        "price",
        "pr",
        [("count", "pr.n"), ("mean", "mean"), ("std", "std"), ("min", "mn"), ("q1", "q1"),
         ("median", "median"), ("q3", "q3"), ("max", "mx"), ("whisker_low", "whisker_low"),
         ("whisker_high", "whisker_high"), ("n_outliers", "n_outliers")],
    )
    + "\nUNION ALL "
    + _report_rows(
        "basket_avg",
        "br",
        [("count", "br.n"), ("mean", "mean"), ("std", "std"), ("min", "mn"), ("q1", "q1"),
         ("median", "median"), ("q3", "q3"), ("max", "mx"), ("whisker_low", "whisker_low"),
         ("whisker_high", "whisker_high"), ("n_outliers", "n_outliers")],
    )
)
BRAND_PRICE_QUARTILES_SQL = with_base(
    """
SELECT brand, count(*) AS n, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
FROM e WHERE event_type = 'purchase' AND brand IS NOT NULL AND price IS NOT NULL
GROUP BY brand
"""
)

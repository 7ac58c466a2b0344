"""Shopper segments and purchase propensity, trained with Spark ML, and a demand forecast.

All models train on executors (k-means and logistic regression aggregate
their updates across partitions); only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.analytics import user_rfm_of
from shoplake.plans.warehouse import cleaned, enriched
from shoplake.schemas import CART, PURCHASE, REMOVE_FROM_CART, VIEW
from shoplake.session import materialize

# ---------------------------------------------------------------------------
# Segments.


def segment_shoppers(
    events: DataFrame,
    k: int = 4,
    as_of: str = "2023-03-01",
    max_iter: int = 2**31 - 1,
    tol: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Group paying shoppers into ``k`` segments by recency, frequency and spend.

    Features are the RFM values (frequency and spend on a log scale, as both
    are heavily skewed), standardised; k-means iterates until the centres
    move less than ``tol``; ``max_iter`` can end it earlier.  Segments are
    numbered by the average spend of their members, 0 the lowest.
    """
    rfm = user_rfm_of(events, as_of).select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="_cluster", k=k, maxIter=max_iter, tol=tol, seed=seed),
        ]
    )
    scored = pipeline.fit(rfm).transform(rfm)
    # Renumber clusters by their members' mean spend: one row per cluster.
    order = scored.groupBy("_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_spend"))
    ranked = order.select(
        "_cluster",
        (F.row_number().over(Window.orderBy("_spend", "_cluster")) - 1)
        .cast("int")
        .alias("segment"),
    )
    return scored.join(F.broadcast(ranked), "_cluster").select(
        "user_id", "segment", "recency_days", "frequency", "monetary"
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Paying shoppers in four RFM segments."""
    return segment_shoppers(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# Purchase propensity.

SESSION_FEATURES = ["events", "views", "carts", "removals", "products", "duration_seconds", "mean_price"]


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def session_features(events: DataFrame) -> DataFrame:
    """Per session (user and session both known): behaviour before its first purchase.

    Columns: keys, ``first_time``, ``last_time``, ``bought`` and the feature
    columns.  Only events up to the first purchase count, so a session's
    features never contain its outcome.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
    first_buy = rows.where(_is(PURCHASE)).groupBy("user_id", "user_session").agg(
        F.min("event_time").alias("_bought_at")
    )
    tagged = rows.join(first_buy, ["user_id", "user_session"], "left")
    before = F.col("_bought_at").isNull() | (F.col("event_time") < F.col("_bought_at"))
    return tagged.groupBy("user_id", "user_session").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max(F.col("_bought_at").isNotNull()).alias("bought"),
        F.count_if(before).cast("double").alias("events"),
        F.count_if(before & _is(VIEW)).cast("double").alias("views"),
        F.count_if(before & _is(CART)).cast("double").alias("carts"),
        F.count_if(before & _is(REMOVE_FROM_CART)).cast("double").alias("removals"),
        F.count_distinct(F.when(before, F.col("product_id"))).cast("double").alias("products"),
        (
            (F.unix_micros(F.max(F.when(before, F.col("event_time")))) - F.unix_micros(F.min("event_time")))
            / F.lit(1e6)
        ).alias("duration_seconds"),
        F.coalesce(F.avg(F.when(before, F.col("price").cast("double"))), F.lit(0.0)).alias("mean_price"),
    ).fillna(0.0, subset=["duration_seconds"])


def score_open_sessions(events: DataFrame, open_hours: float = 24.0) -> DataFrame:
    """Chance that each open session ends in a purchase.

    A session is open when it has no purchase yet and its last event lies in
    the final ``open_hours`` of the data; every session that ended before that
    window is a past session, labelled by whether it bought.  A logistic
    regression on standardised behaviour features is trained on the past
    sessions and scores the open ones.  The features are computed once, however
    often the training reads them.
    """
    features = materialize(session_features(events))
    # The end of the data, as a scalar subquery evaluated once.
    end = features.agg(F.max("last_time")).scalar()
    cutoff = end - F.make_dt_interval(secs=F.lit(float(open_hours * 3600)))
    past = features.where(F.col("last_time") < cutoff).withColumn("label", F.col("bought").cast("double"))
    open_ = features.where((F.col("last_time") >= cutoff) & ~F.col("bought"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SESSION_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(past)
    scored = model.transform(open_)
    return scored.select(
        "user_id",
        "user_session",
        "first_time",
        "last_time",
        *SESSION_FEATURES,
        vector_to_array("probability").getItem(1).alias("purchase_probability"),
    )


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase chance of each open session, from a model of past sessions."""
    return score_open_sessions(cleaned(spark, folder))


# ---------------------------------------------------------------------------
# Demand.

#: Days after which a day's sales count half in a category's level; the best is chosen for each category.
HALF_LIVES = (7.0, 14.0, 28.0, 56.0)


def _levels(sales: DataFrame, until: Column) -> DataFrame:
    """``category, half_life, level``: each category's weighted mean of daily units up to a day."""
    weight = F.pow(F.lit(0.5), F.datediff(until, F.col("date")) / F.col("half_life"))
    aged = sales.where(F.col("date") <= until).withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
    return aged.groupBy("category", "half_life").agg((F.sum(weight * F.col("units")) / F.sum(weight)).alias("level"))


def _weekdays(sales: DataFrame, until: Column) -> DataFrame:
    """``weekday, factor``: how the last eight weeks' units of all categories spread over the week, 1 on average."""
    recent = sales.where((F.col("date") <= until) & (F.col("date") > F.date_sub(until, 56)))
    totals = recent.groupBy(F.weekday("date").alias("weekday")).agg((F.sum("units") / F.count_distinct("date")).alias("_mean"))
    every = totals.agg(F.avg("_mean").alias("_every"))
    return totals.join(F.broadcast(every)).select("weekday", F.coalesce(F.try_divide("_mean", "_every"), F.lit(1.0)).alias("factor"))


def forecast_units(sales: DataFrame, days: int = 28) -> DataFrame:
    """Forecast the units of each category for the ``days`` after the last one.

    ``sales`` has ``category, date, units``, with at most one row for each category and day; days
    without a row sold nothing.  A category's level is a mean that forgets old days at its own rate:
    the one that would have forecast the last ``days`` days best.  The weekday's share comes on top.
    Returns ``category, date, units``.
    """
    end = sales.agg(F.max("date").alias("_end"))
    first = sales.groupBy("category").agg(F.min("date").alias("_first")).join(F.broadcast(end))
    calendar = first.select("category", "_end", F.explode(F.sequence("_first", "_end")).alias("date"))
    every = materialize(
        calendar.join(sales, ["category", "date"], "left").select("category", "date", "_end", F.coalesce("units", F.lit(0)).cast("double").alias("units"))
    )
    last, cut = F.col("_end"), F.date_sub("_end", days)

    tried = every.where(F.col("date") > cut).join(_levels(every, cut), "category").withColumn("weekday", F.weekday("date"))
    missed = F.sum(F.pow(F.col("units") - F.col("level") * F.col("factor"), F.lit(2)))
    errors = tried.join(F.broadcast(_weekdays(every, cut)), "weekday").groupBy("category", "half_life").agg(missed.alias("_error"))
    best = errors.groupBy("category").agg(F.min_by("half_life", F.struct("_error", "half_life")).alias("_best"))

    # A category younger than the trial has no best rate yet and takes the slowest.
    levels = _levels(every, last).join(best, "category", "left").where(F.col("half_life") == F.coalesce("_best", F.lit(max(HALF_LIVES))))
    coming = levels.join(F.broadcast(end)).select("category", "level", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("date"))
    return coming.withColumn("weekday", F.weekday("date")).join(F.broadcast(_weekdays(every, last)), "weekday").select(
        "category", "date", (F.col("level") * F.col("factor")).alias("units")
    )


def daily_units(enriched_events: DataFrame) -> DataFrame:
    """Units sold per category and day; a last day that ends early is left out.

    Products without a category code count as category ``unknown``.
    """
    sold = enriched_events.where((F.col("event_type") == PURCHASE) & F.col("event_time").isNotNull())
    daily = materialize(
        sold.groupBy(F.coalesce("category_code", F.lit("unknown")).alias("category"), F.to_date("event_time").alias("date")).agg(
            F.count(F.lit(1)).alias("units"), F.max("event_time").alias("_latest")
        )
    )
    whole = daily.agg(F.to_date(F.max("_latest") + F.expr("INTERVAL 1 HOUR")).alias("_open"))
    return daily.join(F.broadcast(whole)).where(F.col("date") < F.col("_open")).select("category", "date", "units")


def demand_forecast(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Units that each product category will sell on each of the coming days."""
    return forecast_units(daily_units(enriched(spark, folder)), days)

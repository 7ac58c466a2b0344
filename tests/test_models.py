"""Shopper segments and the purchase-propensity model."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from shoplake.plans import analytics, models
from shoplake.plans.warehouse import cleaned


def test_segments_cover_every_paying_shopper_once(spark, data_root):
    events = cleaned(spark, os.path.join(data_root, "sf0.01"))
    seg = models.segment_shoppers(events, k=4)
    rfm = analytics.user_rfm_of(events)
    assert seg.count() == rfm.count() == seg.select("user_id").distinct().count()
    spend = [
        r["s"]
        for r in seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("s")).orderBy("segment").collect()
    ]
    assert len(spend) == 4 and spend == sorted(spend)
    again = models.segment_shoppers(events, k=4)
    assert sorted(map(tuple, seg.collect())) == sorted(map(tuple, again.collect()))


def test_propensity_beats_chance_on_held_out_sessions(spark, data_root):
    features = models.session_features(cleaned(spark, os.path.join(data_root, "sf0.01"))).withColumn(
        "label", F.col("bought").cast("double")
    )
    fold = F.abs(F.xxhash64("user_id", "user_session")) % 10
    train, test = features.where(fold < 7), features.where(fold >= 7)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=models.SESSION_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(pipeline.fit(train).transform(test))
    assert auc > 0.6


def test_open_sessions_get_a_probability(spark, data_root):
    scored = models.purchase_propensity(spark, os.path.join(data_root, "sf0.01"))
    rows = scored.collect()
    assert rows and all(0.0 <= r["purchase_probability"] <= 1.0 for r in rows)


def test_propensity_computes_the_features_once(spark, data_root):
    scored = models.purchase_propensity(spark, os.path.join(data_root, "sf0.01"))
    # What scores the sessions reads stored features and never shuffles events again.
    assert "Exchange hashpartitioning" not in scored._jdf.queryExecution().executedPlan().toString()

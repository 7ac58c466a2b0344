"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Days and months are calendar periods in UTC.
TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes on a caller's session.

    Truncating to days and months follows the session time zone, so it is fixed
    to UTC.  Adaptive execution re-plans joins from runtime sizes (turning a
    small catalogue side into a broadcast) and splits skewed join partitions,
    such as those of the few very popular products.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", TIME_ZONE)
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``, the one every executor
    can reach.  Nothing is written to a machine-local folder.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext handle
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds many branches of a job: every
    branch then reads the written copy instead of recomputing its lineage, and
    the copy survives the loss of the executors that computed it.  It is stored
    by column and compressed, so branches read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

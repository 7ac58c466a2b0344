"""Reading corpus tables, and tables written between the steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import prepare, shared_folder


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``<folder>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` in the folder all executors share."""
    return f"{shared_folder(spark)}/staged/{name}-{uuid.uuid4().hex}"


#: Paths of the tables staged since the innermost ``scratch`` began.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)

#: Whether Spark deletes a query's shuffle files as soon as the query ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    The lineage ends at the written files, which outlive the executors that
    made them, and Spark knows their size: a later join broadcasts the table
    only if it is below ``spark.sql.autoBroadcastJoinThreshold``.  Nothing needs the
    shuffles behind the table any more, so their files go at once.
    """
    spark = df.sparkSession
    path = staged_path(spark, name)
    made = _scratch.get()
    if made is not None:
        made.append(path)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that are staged inside the block when it ends.

    The block gets a function like ``staged`` for the tables that outlast it.
    """
    outer, made = _scratch.get(), []

    def keep(df: DataFrame, name: str) -> DataFrame:
        inner = _scratch.set(outer)
        try:
            return staged(df, name)
        finally:
            _scratch.reset(inner)

    token = _scratch.set(made)
    try:
        yield keep
    finally:
        _scratch.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


#: Rows of a lookup table that may be sent to every executor: some tens of MB of ids.
LOOKUP_ROWS = 1_000_000


def lookup(small: DataFrame, limit: int = LOOKUP_ROWS) -> DataFrame:
    """Mark a staged table of short rows for broadcast if it has at most ``limit`` rows.

    A larger one is returned as it is and joined by a shuffle, with the same result.
    """
    return F.broadcast(small) if small.count() <= limit else small

"""Streaming jobs: landing files, cleaning and running reports as data arrives.

Every job is a Structured Streaming query with a checkpoint, so a stop and
restart resumes after the last committed micro-batch.  What a micro-batch writes
is the same when it is replayed after a crash: it replaces a table, overwrites its
files' partitions, or appends rows marked with its number, of which the readers take
the latest.  So nothing counts twice, and no batch rewrites what earlier ones wrote.

The jobs of ``(spark, folder)`` run until everything available has been processed
(``availableNow``) and return the table the stream maintains, which then equals the
result of the batch job.  Their checkpoint and tables belong to the input files as they are:
a rerun resumes, and changed files start both anew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import conform, dedup
from shoplake.plans import ingest as jobs
from shoplake.plans import warehouse as wh
from shoplake.plans.reports import day_start
from shoplake.schemas import EVENT_COLUMNS, PURCHASE, SUM_TYPE, VIEW
from shoplake.sources import saved, tables

# Keys seen so far are kept on the executors' disks, not in their memory.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# ---------------------------------------------------------------------------
# Running a stream.


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything the source holds now, batch by batch, then stop."""
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(_STATE_STORE, before)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stored table of ``folder``, one file or a folder of files, read as a stream.

    Without ``files_per_batch`` all files there are make one batch.
    """
    schema = tables.read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream can't start from the path of a single file, but it can from a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The Parquet files of one folder read as a stream, a few files per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where NULL matches NULL."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = [left[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return left.join(renamed, cond, how)


def source_version(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """A text that changes whenever a file of the named tables does."""
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").load(paths)
    marks = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.agg(F.pmod(marks, F.lit(2**62))).first()[0])


def _place(spark: SparkSession, folder: str, job: str, names: Sequence[str]) -> tuple[str, str]:
    """The table and the checkpoint of a job over the named tables as they are now."""
    database = saved.database(spark, folder)
    name = f"stream_{job}_{source_version(spark, folder, names)}"
    return f"{database}.{name}", f"{saved.location(spark, database)}/_checkpoints/{name}"


# ---------------------------------------------------------------------------
# Landing files.


def ingest_landing_stream(lines: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Load landing files as their lines arrive, each file all or nothing.

    A file arrives whole in one micro-batch.  Its rows become its partition of ``<table>_months``,
    and then its verdict is added to ``table``.  Rows count only once there is a
    verdict, see ``landed_rows``.  Returns every verdict so far.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        verdicts = jobs.load_lines(batch, f"{table}_months")
        saved.append(verdicts.withColumn("_batch", F.lit(batch_id)), table)

    run_available(lines, checkpoint, on_batch)
    return landing_verdicts(lines.sparkSession, table)


def landing_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """The last verdict on each file that the stream has seen."""
    latest = F.max_by(F.struct(*jobs.VERDICT_COLUMNS[1:]), "_batch").alias("_v")
    return saved.read(spark, table).groupBy("source_table").agg(latest).select("source_table", "_v.*")


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all files that the stream has loaded, with their ``source_table``."""
    return jobs.rows_of_loaded(f"{table}_months", landing_verdicts(spark, table))


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files loaded as they arrive, with one verdict per .csv file."""
    # A landing file's lines may lie in several of the table's files, and it is judged whole.
    lines = table_stream(spark, folder, tables.EVENT_FILES, files_per_batch=None)
    return ingest_landing_stream(lines, *_place(spark, folder, "landing", [tables.EVENT_FILES]))


# ---------------------------------------------------------------------------
# Cleaning.

SESSION_KEYS = dedup.SESSION_KEYS


def _survivors(log: DataFrame) -> DataFrame:
    """The rows that the last micro-batch to judge them has kept."""
    return log.groupBy(*EVENT_COLUMNS).agg(F.max_by("_kept", "_batch").alias("_kept")).where("_kept").drop("_kept")


def clean_stream(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep a cleaned table equal to the cleaning rule over all rows received.

    Each micro-batch adds its rows to the raw history ``<table>_raw``.  A late row can change
    which of its neighbours survive, so the groups that the batch touches are cleaned again
    from their whole history.  Only what this changes is added to ``table``: rows that
    survive from now on, and rows that no longer do.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = f"{table}_raw"
        saved.append(batch.select(*EVENT_COLUMNS), raw)
        # Rows that a replayed batch adds again are exact copies, which the cleaning removes.
        if not spark.catalog.tableExists(table):
            # The history is this batch, so all its groups are touched.
            changes = dedup.clean_events(spark.table(raw)).withColumn("_kept", F.lit(True))
        else:
            keys = batch.select(*SESSION_KEYS).distinct()
            now = dedup.clean_events(_key_match(spark.table(raw), keys, SESSION_KEYS, "left_semi"))
            earlier = spark.table(table).where(F.col("_batch") < batch_id)
            before = _survivors(_key_match(earlier, keys, SESSION_KEYS, "left_semi"))
            changes = now.subtract(before).withColumn("_kept", F.lit(True))
            changes = changes.unionByName(before.subtract(now).withColumn("_kept", F.lit(False)))
        saved.append(changes.withColumn("_batch", F.lit(batch_id)), table)

    run_available(events, checkpoint, on_batch)
    return _survivors(saved.read(events.sparkSession, table))


def merged_stream(spark: SparkSession, folder: str) -> DataFrame:
    """M as a stream: the monthly tables' rows, then the conformed loose month.

    All files that are there make one batch.  Each batch reads the history again, so a
    batch for every file would read it as often as there are files.
    """
    months = conform.monthly_tables(table_stream(spark, folder, tables.SHOP_EVENTS, files_per_batch=None)).select(*EVENT_COLUMNS)
    loose = conform.conform_loose_month(table_stream(spark, folder, tables.LOOSE_MONTH, files_per_batch=None))
    return months.unionByName(loose)


EVENT_TABLES = [tables.SHOP_EVENTS, tables.LOOSE_MONTH]


def stream_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table, maintained as monthly rows arrive."""
    return clean_stream(merged_stream(spark, folder), *_place(spark, folder, "cleaned", EVENT_TABLES))


# ---------------------------------------------------------------------------
# Running reports over the cleaned table.


def _cleaned_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned events as a stream of files, written once for the tables as they are now.

    All files that are there make one batch.  A session's events lie in many files, so with
    several batches nearly every session would be written again in each.
    """
    database, name = _place(spark, folder, "feed", EVENT_TABLES)[0].split(".")
    written = [t.name for t in spark.catalog.listTables(database, f"{name}_*")]
    feed = f"{database}.{written[0]}" if written else saved.write_version(wh.cleaned(spark, folder), f"{database}.{name}")
    return spark.readStream.table(feed)


def event_mix_stream(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running row count per event type; each batch rewrites the complete counts."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))
    run_available(counts, checkpoint, lambda df, _: saved.replace(df, table), output_mode="complete")
    return events.sparkSession.table(table)


def stream_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per event type over the cleaned events."""
    return event_mix_stream(_cleaned_stream(spark, folder), *_place(spark, folder, "event_mix", EVENT_TABLES))


def _paid(events: DataFrame) -> DataFrame:
    return events.where(
        (F.col("event_type") == F.lit(PURCHASE)) & (F.col("price") > 0) & F.col("event_time").isNotNull()
    )


def daily_revenue_stream(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running daily revenue and paying shoppers over distinct revenue rows.

    Two streaming aggregations share the source: revenue sums the rows made
    distinct on time, price and user, so a copy arriving later adds nothing;
    paying users count distinct (day, user) pairs.  Their state keeps the keys
    seen, which is what exactness against late copies of any age requires.
    """
    spark = events.sparkSession
    rows = _paid(events).select("event_time", "price", "user_id")
    revenue = (
        rows.dropDuplicates(["event_time", "price", "user_id"])
        .groupBy(day_start().alias("date"))
        .agg(F.sum("price").cast(SUM_TYPE).alias("revenue"))
    )
    payers = (
        rows.where(F.col("user_id").isNotNull())
        .select(day_start().alias("date"), "user_id")
        .dropDuplicates(["date", "user_id"])
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("paying_users"))
    )
    run_available(revenue, f"{checkpoint}/revenue", lambda df, _: saved.replace(df, f"{table}_revenue"), "complete")
    run_available(payers, f"{checkpoint}/payers", lambda df, _: saved.replace(df, f"{table}_payers"), "complete")
    joined = spark.table(f"{table}_revenue").join(spark.table(f"{table}_payers"), "date", "left")
    return joined.select(
        "date", "revenue", F.coalesce(F.col("paying_users"), F.lit(0)).cast("bigint").alias("paying_users")
    )


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily revenue and paying shoppers over the cleaned events."""
    return daily_revenue_stream(_cleaned_stream(spark, folder), *_place(spark, folder, "daily_revenue", EVENT_TABLES))


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def session_upsert_stream(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep a session table current by merging each batch's changed sessions.

    A streaming aggregation keeps each session's running totals and emits only
    the sessions a batch changed.  These are added to ``table``, and a session's latest
    totals are its row.
    """
    paid = _is(PURCHASE) & (F.col("price") > 0)
    totals = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is(VIEW)).cast("bigint").alias("views"),
            F.count_if(_is(PURCHASE)).cast("bigint").alias("purchases"),
            F.coalesce(F.sum(F.when(paid, F.col("price"))), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        )
    )

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        saved.append(changed.withColumn("_batch", F.lit(batch_id)), table)

    run_available(totals, checkpoint, on_batch, output_mode="update")
    values = ["first_time", "last_time", "events", "views", "purchases", "revenue"]
    latest = saved.read(events.sparkSession, table).groupBy("user_id", "user_session").agg(F.max_by(F.struct(*values), "_batch").alias("_s"))
    duration = (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(1e6)
    return latest.select("user_id", "user_session", "_s.*").select(
        "user_id", "user_session", "first_time", "last_time", duration.cast("double").alias("duration_seconds"), *values[2:]
    )


def stream_session_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The session table, merged batch by batch from the cleaned events."""
    return session_upsert_stream(_cleaned_stream(spark, folder), *_place(spark, folder, "sessions", EVENT_TABLES))


# ---------------------------------------------------------------------------
# The same results stated in SQL: after all input has arrived, each stream's table equals these.

STREAM_INGEST_LANDING_SQL = jobs.INGEST_EVENT_FILES_SQL
STREAM_CLEAN_EVENTS_SQL = wh.CLEAN_EVENTS_SQL
STREAM_EVENT_MIX_SQL = wh.with_base("SELECT event_type, count(*) AS total FROM c GROUP BY event_type")
STREAM_DAILY_REVENUE_SQL = wh.with_base(
    """
SELECT date_trunc('day', event_time) AS date, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT user_id) AS paying_users
FROM (SELECT DISTINCT event_time, price, user_id FROM c
      WHERE event_type = 'purchase' AND price > 0 AND event_time IS NOT NULL)
GROUP BY 1
"""
)
STREAM_SESSION_UPSERT_SQL = wh.with_base(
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

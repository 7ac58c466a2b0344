"""Removing exact and near-duplicate events.

The cleaning rule: keep one row of each set of whole-row copies, then, within a
group of events with the same key, drop every row that lies at most
``seconds`` after the row before it.  The gap is measured to the previous row
whether or not that row survives, so a burst at 0, 1, 2 and 3.5 s keeps 0 and
3.5.  Rows are ordered by time, then by the tie-break columns, ascending with
NULLs last.  A NULL-time row right after a timed row is dropped (its gap is
unknown); other NULL-time rows stay.

Skew.  A single automated shopper can hold a large share of all rows in one
group.  A plain ``lag`` window would sort that whole group in one task, so the
groups are cut into fixed time buckets and the window runs per (group, bucket).
The first row of a bucket still needs its predecessor: for the cleaning rule
only a predecessor within the repeat window matters, so the rows of each
bucket's final seconds are copied into the next bucket as "marker" rows that
sort in front of it.  The gap audit needs the predecessor at any distance; a
small per-bucket summary, aggregated map-side, supplies it there.

Copies.  A set of whole-row copies can also be huge.  Each (group, bucket) is
gathered as a set, which combines copies on each task before the only shuffle,
and its few rows are then judged in place.  Where copies must be kept (the gap
audit, the pair audit) they are counted instead and multiplied out at the
end, with very large counts cut into chunks spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.schemas import EVENT_COLUMNS
from shoplake.session import materialize

# Group key of the standard cleaning rule.
SESSION_KEYS = ["user_id", "user_session", "event_type", "product_id"]

# Width of the time buckets that split a group across tasks.  A repeat at most
# one second apart can only cross a bucket boundary, which the markers cover.
DEFAULT_BUCKET_SECONDS = 300

_MICROS = 1_000_000
_BUCKET = "_bucket"
_MARKER = "_marker"
_PREV = "_prev_time"


def _micros(column: str | Column) -> Column:
    return F.unix_micros(F.col(column) if isinstance(column, str) else column)


def _previous_time(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str],
    bucket_seconds: int,
    distinct: bool,
    marker_within_seconds: float | None,
) -> DataFrame:
    """Add ``_prev_time``: the event_time of the previous row of the same key.

    ``marker_within_seconds``: when set, a bucket only gets its marker when its
    first time lies at most that many seconds after the previous bucket's last
    time (further apart, the answer cannot change); NULL-time buckets always get
    one.  When None every bucket after the first gets its marker.
    """
    bucket_us = int(bucket_seconds * _MICROS)
    rows = rows.withColumn(_BUCKET, F.floor(_micros("event_time") / F.lit(bucket_us)))

    by_key = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).asc_nulls_last())
    summary = (
        rows.groupBy(*keys, _BUCKET)
        .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
        .select(
            *keys,
            _BUCKET,
            "_first",
            F.lag("_last").over(by_key).alias("_prev_last"),
            F.lag(F.lit(True)).over(by_key).alias("_has_prev"),
        )
        .where(F.col("_has_prev"))
    )
    if marker_within_seconds is not None:
        limit_us = int(marker_within_seconds * _MICROS)
        summary = summary.where(
            F.col(_BUCKET).isNull()
            | ((_micros("_first") - _micros("_prev_last")) <= F.lit(limit_us))
        )
    markers = summary.select(
        *keys, _BUCKET, F.col("_prev_last").alias("event_time"), F.lit(True).alias(_MARKER)
    )

    combined = rows.withColumn(_MARKER, F.lit(False)).unionByName(
        markers, allowMissingColumns=True
    )
    if distinct:
        # Copies collapse on each task before the shuffle, so even a set of
        # copies holding a large share of all rows never meets in one task.
        combined = combined.distinct()

    order = [F.col("event_time").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return combined.withColumn(_PREV, F.lag("event_time").over(in_bucket))


# Rows repeated more often than this are first cut into chunks of this size,
# and the chunks are spread over tasks before they are multiplied out.
REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row of ``df`` as many times as its ``count`` column says.

    A row counted more than ``chunk`` times is cut into chunks first and the
    chunk rows are spread round-robin, so no single task writes out a huge
    multiplicity.  The input is computed once (it feeds both kinds of rows).
    The ``count`` column is dropped.
    """
    df = materialize(df)
    n = F.col(count)
    small = df.where(n <= chunk).withColumn("_one", F.explode(F.sequence(F.lit(1), n)))
    sizes = F.transform(
        F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk))),
        lambda i: F.least(F.lit(chunk).cast("long"), n - i * chunk),
    )
    big = (
        df.where(n > chunk)
        .withColumn("_size", F.explode(sizes))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_one", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .drop("_size")
    )
    return small.unionByName(big).drop("_one", count)


# Groups with NULL-time rows are usually few; up to this many of their keys
# are broadcast to mark the groups' rows in the same pass as the scan.
NULL_GROUPS_BROADCAST_LIMIT = 100_000

# Time carried by the markers of NULL-time buckets: only that it is not NULL matters.
_EPOCH = "1970-01-01 00:00:00"


def _flag_null_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_null_group``: whether the row's group also has NULL-time rows.

    The groups with NULL-time rows are counted first (a scan that skips row
    groups without NULL times).  At most ``NULL_GROUPS_BROADCAST_LIMIT`` of
    them are broadcast and looked up row by row; beyond that every group is
    treated as one, which only costs a marker per group and task.
    """
    null_keys = rows.where(F.col("event_time").isNull()).select(*keys).distinct()
    found = null_keys.count()
    if found == 0:
        return rows.withColumn("_null_group", F.lit(False))
    if found > NULL_GROUPS_BROADCAST_LIMIT:
        return rows.withColumn("_null_group", F.lit(True))
    small = F.broadcast(
        null_keys.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.lit(True).alias("_null_group"))
    )
    joined = rows.join(small, [rows[k].eqNullSafe(small[f"_k_{k}"]) for k in keys], "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_null_group"), F.lit(False)).alias("_null_group"))


# Events are moved by these columns of a rule's key and by their time bucket.  All rules whose keys
# include them share one shuffle when a job applies them to the same events.
_MOVED_BY = ["user_id", "event_type", "product_id"]


def _others(moved_by: Sequence[str]) -> list[str]:
    """The event columns that events aren't moved by, in the order of the standard rule."""
    return [c for c in ("user_id", "event_type", "product_id", "user_session", "event_time", "price") if c not in moved_by]


def _sort_fields(order: Sequence[str], row: Column | None = None) -> list[Column]:
    """Fields by which structs sort with NULLs last: each column follows a flag, since NULLs sort first."""
    names = [n for c in order for n in (f"_no_{c}", c)]
    if row is not None:
        return [row[n].alias(n) for n in names]
    return [F.col(n) if n in order else F.col(n.removeprefix("_no_")).isNull().alias(n) for n in names]


def _gathered(rows: DataFrame, moved_by: Sequence[str], seconds: float, bucket_seconds: int) -> DataFrame:
    """The distinct events of each ``moved_by`` and time bucket as an array ``_set``, with markers.

    Only a previous row within ``seconds`` can change a decision, so the first
    row of a bucket needs to see just the rows of the previous bucket's final
    ``seconds``: those rows are copied into the next bucket as markers, in the
    same pass as the scan.  NULL-time rows form a bucket of their own, where the
    first row of a key is dropped when the key has any timed row; each timed row of
    such a group sends a marker there, and identical markers collapse on each task
    before the shuffle.
    """
    bucket_us = int(bucket_seconds * _MICROS)
    limit_us = int(seconds * _MICROS)
    flagged = _flag_null_groups(rows, moved_by)
    t = _micros("event_time")
    bucket = F.floor(t / F.lit(bucket_us))
    in_tail = t >= (bucket + 1) * F.lit(bucket_us) - F.lit(limit_us)
    timed = F.col("event_time").isNotNull()
    # 0: the row itself; 1: a copy for the next bucket; 2: a marker for the NULL bucket.
    kinds = F.filter(
        F.array(
            F.lit(0),
            F.when(in_tail, F.lit(1)),
            F.when(timed & F.col("_null_group"), F.lit(2)),
        ),
        lambda k: k.isNotNull(),
    )
    expanded = flagged.select(*EVENT_COLUMNS, bucket.alias("_own"), F.explode(kinds).alias("_kind"))
    kind = F.col("_kind")
    expanded = expanded.select(
        F.when(kind == 2, F.to_timestamp(F.lit(_EPOCH))).otherwise(F.col("event_time")).alias("event_time"),
        *[c for c in EVENT_COLUMNS if c != "event_time"],
        F.when(kind == 0, F.col("_own"))
        .when(kind == 1, F.col("_own") + 1)
        .otherwise(F.lit(None))
        .cast("long")
        .alias(_BUCKET),
        (kind != 0).alias(_MARKER),
    )
    # Copies collapse on each task before the shuffle, so even a set of copies
    # holding a large share of all rows never meets in one task.
    return expanded.groupBy(*moved_by, _BUCKET).agg(F.collect_set(F.struct(*_sort_fields(_others(moved_by)), _MARKER)).alias("_set"))


def _survivors(
    rows: DataFrame, keys: Sequence[str], tiebreak: Sequence[str], seconds: float, bucket_seconds: int
) -> DataFrame:
    """Rows that the cleaning rule keeps, judged in their time bucket."""
    moved_by = [k for k in _MOVED_BY if k in keys] or list(keys)
    within = [k for k in keys if k not in moved_by]
    order = [*within, "event_time", *tiebreak]
    order += [c for c in _others(moved_by) if c not in order]
    events = F.col("_set")
    if order != _others(moved_by):
        events = F.transform(events, lambda e: F.struct(*_sort_fields(order, e), e[_MARKER].alias(_MARKER)))
    ordered = _gathered(rows, moved_by, seconds, bucket_seconds).select(*moved_by, _BUCKET, F.sort_array(events).alias("_rows"))

    def kept(row: Column, i: Column) -> Column:
        previous = F.get(F.col("_rows"), i - 1)
        gap_us = _micros(row["event_time"]) - _micros(previous["event_time"])
        other_key = reduce(Column.__or__, [~previous[k].eqNullSafe(row[k]) for k in within], F.lit(False))
        return ~row[_MARKER] & (other_key | previous["event_time"].isNull() | (gap_us > F.lit(int(seconds * _MICROS))))

    return ordered.select(*moved_by, _BUCKET, F.inline(F.filter("_rows", kept)))


def deduplicate_events(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    tiebreak: Sequence[str] = ("price",),
    seconds: float = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Clean ``events``: drop whole-row copies, then repeats within ``seconds``.

    ``keys`` group the events (NULL is a group value), ``tiebreak`` orders rows
    of equal time.  Returns the six event columns of every survivor.
    """
    if seconds > bucket_seconds:
        raise ValueError("bucket_seconds must be at least the repeat window")
    tiebreak = [c for c in tiebreak if c not in keys]
    return _survivors(events.select(*EVENT_COLUMNS), keys, tiebreak, seconds, bucket_seconds).select(*EVENT_COLUMNS)


def clean_events(merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The standard cleaning: key user, session, type and product; ties by price."""
    return deduplicate_events(merged, SESSION_KEYS, ("price",), 1, bucket_seconds)


def clean_in_buckets(merged: DataFrame) -> DataFrame:
    """As ``clean_events``, with the time bucket in which each event was judged.

    The audits below find events that lie together by bucket, and leave them where they are.
    """
    return _survivors(merged.select(*EVENT_COLUMNS), SESSION_KEYS, ["price"], 1, DEFAULT_BUCKET_SECONDS).select(*EVENT_COLUMNS, _BUCKET)


def _bucket_of(events: DataFrame) -> list[str]:
    """The time bucket of ``clean_in_buckets``, if the events have it."""
    return [c for c in events.columns if c == _BUCKET]


def deduplicate_by_price(
    merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Variant where a changed price is a new event: price joins the key."""
    return deduplicate_events(merged, SESSION_KEYS + ["price"], (), 1, bucket_seconds)


def deduplicate_across_sessions(
    merged: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Variant where the session leaves the key: a repeat in another session counts too."""
    return deduplicate_events(
        merged, ["user_id", "event_type", "product_id"], ("price", "user_session"), 1, bucket_seconds
    )


# Groups are counted together in this many parts, which tell where large groups may be.
GROUP_PARTS = 1 << 16

# A part with more events than this may hold a group that is too large for one task.
LARGE_PART = 2_000_000


def _large_parts(events: DataFrame, part: Column) -> list[int]:
    """The parts of the groups with more than LARGE_PART events, counted on each task first."""
    counts = events.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    return [r["_part"] for r in counts.where(F.col("_n") > LARGE_PART).collect()]


def event_gaps(
    merged: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    tiebreak: Sequence[str] = ("price",),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Every event with ``prev_time``, the previous time of its key, and ``gap_seconds``.

    All rows are kept, copies included: the first copy of a row gets the
    previous distinct row's time, and every further copy follows a copy of
    itself, so its gap is 0.  The gap has microsecond precision and is NULL
    when either time is NULL.

    Groups are usually small, and their events move once, copies and all.  Only the
    parts of the groups that hold very many events are split into time buckets.
    """
    events = merged.select(*EVENT_COLUMNS)
    part = F.pmod(F.xxhash64(*keys), F.lit(GROUP_PARTS))
    large = _large_parts(events, part)
    tiebreak = [c for c in tiebreak if c not in keys]
    order = [F.col(c).asc_nulls_last() for c in ("event_time", *tiebreak)]
    small = events.where(~part.isin(large)) if large else events
    rows = small.withColumn("prev_time", F.lag("event_time").over(Window.partitionBy(*keys).orderBy(*order)))
    if large:
        rows = rows.unionByName(_gaps_by_bucket(events.where(part.isin(large)), keys, tiebreak, bucket_seconds))
    gap = (_micros("event_time") - _micros("prev_time")) / F.lit(float(_MICROS))
    return rows.select(*EVENT_COLUMNS, "prev_time", gap.cast("double").alias("gap_seconds"))


def _gaps_by_bucket(events: DataFrame, keys: Sequence[str], tiebreak: Sequence[str], bucket_seconds: int) -> DataFrame:
    """Every event with ``prev_time``, for groups of any size.

    Copies are counted before the shuffle and multiplied out at the end.
    """
    counted = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = _previous_time(
        counted, keys, tiebreak, bucket_seconds, distinct=False, marker_within_seconds=None
    ).where(~F.col(_MARKER))
    # One pass: the first copy follows the previous distinct row, the others
    # follow a copy of themselves.
    first = F.struct(F.col(_PREV).alias("prev_time"), F.lit(1).cast("long").alias("_n"))
    others = F.when(
        F.col("_copies") > 1,
        F.struct(F.col("event_time").alias("prev_time"), (F.col("_copies") - 1).alias("_n")),
    )
    parts = F.filter(F.array(first, others), lambda x: x.isNotNull())
    return repeat_rows(ranked.select(*EVENT_COLUMNS, F.inline(parts)), "_n")


def drop_exact_duplicates(events: DataFrame) -> DataFrame:
    """One row per distinct combination of the six event columns (NULLs equal).

    The events are gathered as for the cleaning, so a job that does both moves them once.
    """
    gathered = _gathered(events.select(*EVENT_COLUMNS), _MOVED_BY, 1, DEFAULT_BUCKET_SECONDS)
    own = F.filter("_set", lambda e: ~e[_MARKER])
    return gathered.select(*_MOVED_BY, F.inline(own)).select(*EVENT_COLUMNS)


def exact_duplicate_groups(events: DataFrame) -> DataFrame:
    """Rows occurring more than once, with their number of ``copies``."""
    return (
        events.groupBy(*EVENT_COLUMNS, *_bucket_of(events))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*EVENT_COLUMNS, "copies")
    )


def near_duplicate_pairs(events: DataFrame, seconds: float = 1) -> DataFrame:
    """Audit: ordered pairs (a, b) of events with equal non-NULL type, product,
    user and session and ``a.t < b.t <= a.t + seconds``; one row per pair with
    a's time, type, product and user.

    Rows are first counted per (key, time), so copies never meet pairwise: an
    event stands for as many pairs as its own count times that of all events
    within ``seconds`` after it.  These are summed by a window per key and time
    bucket, and the first events of a bucket are also offered to the one before.
    """
    width_us = int(seconds * _MICROS)
    bucket_us = max(width_us, DEFAULT_BUCKET_SECONDS * _MICROS)
    keys = ["event_type", "product_id", "user_id", "user_session"]
    present = F.col("event_time").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    in_buckets = _bucket_of(events) if bucket_us == DEFAULT_BUCKET_SECONDS * _MICROS else []
    times = events.where(present).groupBy(*keys, "event_time", *in_buckets).agg(F.count(F.lit(1)).alias("_c"))
    time = _micros("event_time")
    bucket = F.floor(time / F.lit(bucket_us))
    early = time - bucket * F.lit(bucket_us) < F.lit(width_us)
    soon_after = Window.partitionBy(*keys, _BUCKET).orderBy(time).rangeBetween(1, width_us)
    columns = ["event_time", "event_type", "product_id", "user_id", "_n"]
    moved, counts = times, F.col("_c")
    if in_buckets:
        # Only events near a bucket's edge move, to be paired across it.
        late = (bucket + 1) * F.lit(bucket_us) - time <= F.lit(width_us)
        moved, counts = times.where(early | late).drop(_BUCKET), F.when(F.col("_own") > F.col(_BUCKET), F.col("_c"))
    offered = moved.select(
        "*", bucket.alias("_own"), F.explode(F.when(early, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))).alias(_BUCKET)
    )
    counted = (
        offered.withColumn("_n", F.col("_c") * F.sum(counts).over(soon_after))
        .where((F.col(_BUCKET) == F.col("_own")) & F.col("_n").isNotNull())
        .select(*columns)
    )
    if in_buckets:
        within = times.withColumn("_n", F.col("_c") * F.sum("_c").over(soon_after)).where(F.col("_n").isNotNull())
        counted = counted.unionByName(within.select(*columns))
    return repeat_rows(counted, "_n")

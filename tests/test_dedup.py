"""The cleaning rule, its variants and the duplicate audits."""

from __future__ import annotations

import re
from decimal import Decimal
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import dedup
from tests.events import at, events

# Hand-worked case: times in seconds after 2022-10-01 00:00:00; letters are sessions.
G1 = [
    (0, "cart", 1, 5.00, 1, "A"),
    (0, "cart", 1, 5.00, 1, "A"),
    (1, "cart", 1, 5.00, 1, "A"),
    (2, "cart", 1, 5.00, 1, "A"),
    (3.5, "cart", 1, 5.00, 1, "A"),
    (0, "cart", 1, 5.00, 1, "B"),
    (0, "view", 2, 9.00, 2, None),
    (0, "view", 2, 8.00, 2, None),
    (None, "view", 3, 1.00, 3, "C"),
    (None, "view", 3, 1.00, 3, "C"),
    (None, "view", 3, 2.00, 3, "C"),
    (0, "view", 4, 1.00, 4, "D"),
    (None, "view", 4, 1.00, 4, "D"),
]


def _rows(df):
    return sorted(
        (tuple(r) for r in df.collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def test_g1_counts(spark):
    df = events(spark, G1)
    assert dedup.drop_exact_duplicates(df).count() == 11
    assert dedup.clean_events(df).count() == 7
    assert dedup.deduplicate_across_sessions(df).count() == 6
    assert dedup.deduplicate_by_price(df).count() == 8
    assert dedup.exact_duplicate_groups(df).count() == 2
    assert dedup.near_duplicate_pairs(df).count() == 3


def test_g1_survivors(spark):
    kept = _rows(dedup.clean_events(events(spark, G1)))
    times = [(r[0], r[2], r[3], r[5]) for r in kept]
    assert (at(0), 1, Decimal("5.00"), "A") in times
    assert (at(3.5), 1, Decimal("5.00"), "A") in times
    assert (at(1), 1, Decimal("5.00"), "A") not in times
    # The cheaper of two same-time rows wins the tie.
    assert (at(0), 2, Decimal("8.00"), None) in times
    assert (at(0), 2, Decimal("9.00"), None) not in times
    # A NULL-time row right after a timed row is dropped.
    assert (None, 4, Decimal("1.00"), "D") not in times


def _brute_force(rows, keys, tiebreak, seconds=1.0):
    """Brute force: the cleaning rule written out row by row."""
    cols = ["t", "type", "product", "price", "user", "session"]
    distinct = sorted(set(rows), key=lambda r: tuple((v is None, str(v)) for v in r))
    groups = {}
    for r in distinct:
        rec = dict(zip(cols, r))
        groups.setdefault(tuple(rec[k] for k in keys), []).append(rec)
    kept = []
    for recs in groups.values():
        recs.sort(key=lambda x: tuple(((x[c] is None), x[c] if x[c] is not None else 0) for c in ["t"] + tiebreak))
        prev = None
        for i, rec in enumerate(recs):
            if i == 0 or prev["t"] is None or (rec["t"] is not None and rec["t"] - prev["t"] > seconds):
                kept.append(tuple(rec[c] for c in cols))
            prev = rec
    return sorted(kept, key=lambda r: tuple((v is None, str(v)) for v in r))


_event = st.tuples(
    st.one_of(st.none(), st.integers(0, 40).map(lambda x: x / 4)),
    st.sampled_from(["view", "cart"]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([1.0, 2.0, None]),
    st.sampled_from([1, 2]),
    st.sampled_from(["A", "B", None]),
)


def _as_spark_rows(df):
    out = []
    for r in df.collect():
        t = None if r[0] is None else (r[0] - at(0)).total_seconds()
        out.append((t, r[1], r[2], None if r[3] is None else float(r[3]), r[4], r[5]))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_event, min_size=1, max_size=30))
def test_cleaning_matches_brute_force(spark, rows):
    df = events(spark, rows)
    got = _as_spark_rows(dedup.clean_events(df, bucket_seconds=2))
    want = _brute_force(rows, ["user", "session", "type", "product"], ["price"])
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_event, min_size=1, max_size=30))
def test_variants_match_brute_force(spark, rows):
    df = events(spark, rows)
    assert _as_spark_rows(dedup.deduplicate_by_price(df, bucket_seconds=3)) == _brute_force(
        rows, ["user", "session", "type", "product", "price"], []
    )
    assert _as_spark_rows(dedup.deduplicate_across_sessions(df, bucket_seconds=1)) == _brute_force(
        rows, ["user", "type", "product"], ["price", "session"]
    )


def test_bucket_width_does_not_change_the_result(spark):
    # A long burst crossing many bucket edges, plus sparse rows and NULL times.
    rows = [(t * 0.75, "view", 7, 3.0, 9, "S") for t in range(200)]
    rows += [(t * 5.0, "view", 7, 3.0, 9, "S") for t in range(60)]
    rows += [(None, "view", 7, 3.0, 9, "S"), (None, "view", 7, 4.0, 9, "S")]
    df = events(spark, rows)
    results = {w: _rows(dedup.clean_events(df, bucket_seconds=w)) for w in (1, 2, 7, 60, 3600)}
    first = results[1]
    assert all(r == first for r in results.values())
    gaps = {w: _rows(dedup.event_gaps(df, bucket_seconds=w)) for w in (1, 7, 3600)}
    assert gaps[1] == gaps[7] == gaps[3600]


def test_cleaning_is_idempotent(spark):
    df = events(spark, G1 + [(t, "cart", 5, 1.0, 5, "E") for t in (0, 0.5, 1.2, 2.4, 9)])
    once = dedup.clean_events(df)
    assert _rows(dedup.clean_events(once)) != [] and dedup.exact_duplicate_groups(once).count() == 0
    twice = dedup.clean_events(dedup.clean_events(once))
    # Re-cleaning a cleaned table removes nothing already separated by more than a second.
    assert _rows(dedup.clean_events(twice)) == _rows(twice)


def test_event_gaps_of_copies_are_zero(spark):
    df = events(spark, [(0, "cart", 1, 5.0, 1, "A"), (0, "cart", 1, 5.0, 1, "A"), (2.5, "cart", 1, 5.0, 1, "A")])
    gaps = sorted((r["gap_seconds"] for r in dedup.event_gaps(df).collect()), key=lambda g: (g is None, g))
    assert gaps == [0.0, 2.5, None]


def test_near_pairs_follow_band(spark):
    df = events(
        spark,
        [
            (0, "view", 1, 1.0, 1, "A"),
            (0.999, "view", 1, 1.0, 1, "A"),
            (1.0, "view", 1, 1.0, 1, "A"),
            (2.1, "view", 1, 1.0, 1, "A"),
            (0.5, "view", 1, 1.0, 1, None),
        ],
    )
    pairs = sorted((r["event_time"] - at(0)).total_seconds() for r in dedup.near_duplicate_pairs(df).collect())
    # (0, .999), (0, 1.0), (.999, 1.0); 2.1 is more than a second after 1.0.
    assert pairs == [0.0, 0.0, 0.999]


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 250)], "k string, n long")
    out = dedup.repeat_rows(df, "n", chunk=100)
    assert out.columns == ["k"]
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 1, "b": 3, "c": 250}


def test_pairs_multiply_copies_without_pairing_equal_times(spark):
    rows = [(0, "view", 1, 1.0, 1, "A")] * 3 + [(0.5, "view", 1, 1.0, 1, "A")] * 2
    df = events(spark, rows)
    pairs = dedup.near_duplicate_pairs(df).collect()
    assert len(pairs) == 6 and all(r["event_time"] == at(0) for r in pairs)
    gaps = sorted(
        (r["gap_seconds"] for r in dedup.event_gaps(df).collect()), key=lambda g: (g is None, g)
    )
    assert gaps == [0.0, 0.0, 0.0, 0.5, None]


def test_null_groups_beyond_the_broadcast_limit(spark, monkeypatch):
    df = events(spark, G1)
    small = _rows(dedup.clean_events(df))
    monkeypatch.setattr(dedup, "NULL_GROUPS_BROADCAST_LIMIT", 0)
    assert _rows(dedup.clean_events(df)) == small
    assert dedup.clean_events(df).count() == 7
    assert dedup.deduplicate_across_sessions(df).count() == 6


def test_near_pairs_move_the_counted_events_once_more(spark, monkeypatch):
    edge = dedup.DEFAULT_BUCKET_SECONDS
    times = [edge - 0.5, edge, edge + 0.5, edge + 0.6]
    df = events(spark, [(t, "view", 1, 1.0, 1, "A") for t in times])
    found = sorted((r["event_time"] - at(0)).total_seconds() - edge for r in dedup.near_duplicate_pairs(df).collect())
    assert found == [-0.5, -0.5, 0.0, 0.0, 0.5]
    monkeypatch.setattr(dedup, "repeat_rows", lambda counted, _: counted)
    plan = dedup.near_duplicate_pairs(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2


def _moves(df):
    """The shuffles of event rows in a plan, those that Spark reuses left out."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [line for line in lines if "Exchange hashpartitioning(" in line and "user_id" in line and "REPARTITION" not in line]


def test_all_cleaning_rules_share_one_shuffle(spark):
    df = events(spark, [e for e in G1 if e[0] is not None])
    rules = [dedup.drop_exact_duplicates, dedup.clean_events, dedup.deduplicate_by_price, dedup.deduplicate_across_sessions]
    moves = [_moves(rule(df)) for rule in rules]
    assert all(len(m) == 1 for m in moves)
    keys = [re.sub(r"#\d+L?", "", m[0].split("hashpartitioning(")[1].split(", ENSURE")[0]) for m in moves]
    assert len(set(keys)) == 1
    counted = reduce(DataFrame.unionByName, [rule(df).groupBy().count() for rule in rules])
    assert [r[0] for r in counted.collect()] == [8, 5, 6, 4]
    assert "ReusedExchange" in counted._jdf.queryExecution().executedPlan().toString()


def test_gaps_move_the_events_of_small_groups_once(spark, monkeypatch):
    df = events(spark, G1 + [(t, "cart", 5, 1.0, 5, "E") for t in (0, 0.5, 0.5, 4000, 9000)])
    gaps = dedup.event_gaps(df)
    assert len(_moves(gaps)) == 1
    monkeypatch.setattr(dedup, "LARGE_PART", 3)
    assert _rows(dedup.event_gaps(df)) == _rows(gaps)
    monkeypatch.setattr(dedup, "LARGE_PART", 0)
    assert _rows(dedup.event_gaps(df)) == _rows(gaps)


def test_audits_leave_cleaned_events_in_their_buckets(spark):
    edge = dedup.DEFAULT_BUCKET_SECONDS
    times = [0, 2, edge - 0.5, edge, edge + 0.5, edge + 0.6, edge + 5]
    df = events(spark, [(t, "view", 1, 1.0, 1, "A") for t in times])
    cleaned = dedup.clean_in_buckets(df)
    assert _rows(cleaned.drop("_bucket")) == _rows(dedup.clean_events(df))
    assert len(_moves(dedup.exact_duplicate_groups(cleaned))) == 1
    assert dedup.near_duplicate_pairs(cleaned).count() == 0
    # Events that were never cleaned are paired in their buckets and across the edges.
    bucket = F.floor(F.unix_micros("event_time") / F.lit(edge * 1_000_000))
    copies = df.unionByName(df.where(F.col("event_time") == F.lit(at(edge))))
    placed = copies.withColumn("_bucket", bucket)
    assert _rows(dedup.near_duplicate_pairs(placed)) == _rows(dedup.near_duplicate_pairs(copies)) != []
    assert _rows(dedup.exact_duplicate_groups(placed)) == _rows(dedup.exact_duplicate_groups(copies)) != []

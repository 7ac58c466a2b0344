"""Exact quantiles and box-plot numbers, computed without one big sort.

``percentile`` keeps a map of every distinct value in one aggregation buffer,
and a global sort or an unpartitioned window puts every row in one task.
Neither survives many millions of distinct values (one average basket per
shopper).  Instead:

1. Count each distinct value once (aggregated map-side).
2. Cut the distinct values of each group into about ``splits`` ranges with an
   approximate quantile sketch; the sketch only chooses the cut points, so its
   error never reaches the result.
3. Count rows per range; a running sum over at most ``splits`` rows per group
   gives each range's first rank.
4. Only the ranges holding the wanted ranks are opened, and the values inside
   are ranked exactly.

Quantile p of n sorted values v0..v(n-1) is taken at position h = (n - 1) p
with linear interpolation, as pandas and NumPy do by default.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize

DEFAULT_SPLITS = 256
_G = "_group"


def _group_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_G]


def exact_quantiles(
    values: DataFrame,
    column: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    splits: int = DEFAULT_SPLITS,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``column`` per group of ``by``.

    Returns one row per group that has a non-NULL value: the group columns,
    ``n`` and one double column per probability (named by ``names``, default
    ``q0, q1, ...``).  With no ``by`` the result has a single row, or none when
    there are no values.

    Values are cut into ranges by a sketch, and only the ranges that hold a wanted rank
    are sorted, so memory does not depend on the number of distinct values.
    """
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    keys = _group_cols(by)
    v = values.where(F.col(column).isNotNull())
    if not by:
        v = v.withColumn(_G, F.lit(0))
    # Each distinct value once with its count; every later step reads this copy.
    counted = materialize(
        v.groupBy(*keys, F.col(column).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    )

    cut_probs = [i / splits for i in range(1, splits)]
    stats = counted.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.percentile_approx("_v", cut_probs, 10_000).alias("_cuts"),
    )
    cuts = stats.select(*keys, "_cuts")
    # Without grouping the cuts are a single row: broadcasting is safe.
    ranged = counted.join(cuts if by else F.broadcast(cuts), keys).select(
        *keys, "_v", "_c", F.size(F.filter("_cuts", lambda b: b < F.col("_v"))).alias("_r")
    )

    per_range = ranged.groupBy(*keys, "_r").agg(F.sum("_c").alias("_rc"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_start", F.coalesce(F.sum("_rc").over(before), F.lit(0)))

    # The two ranks around each position h, per probability.
    wanted = stats.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_p"),
                        F.lit(float(p)).alias("_prob"),
                        F.lit(side).alias("_side"),
                    )
                    for i, p in enumerate(probs)
                    for side in (0, 1)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "n", "_t.*")
    h = (F.col("n") - 1) * F.col("_prob")
    wanted = wanted.withColumn("_h", h).withColumn(
        "_rank", F.least(F.floor(F.col("_h")) + F.col("_side"), F.col("n") - 1)
    )
    located = wanted.join(per_range, keys).where(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_rc"))
    )

    open_ranges = located.select(*keys, "_r", "_start").distinct()
    inside = ranged.join(open_ranges, keys + ["_r"])
    cum = Window.partitionBy(*keys, "_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_end", F.col("_start") + F.sum("_c").over(cum))
    hits = located.select(*keys, "_p", "_side", "_h", "_rank", "_r").join(
        inside.select(*keys, "_r", "_v", "_c", "_end"), keys + ["_r"]
    ).where((F.col("_rank") >= F.col("_end") - F.col("_c")) & (F.col("_rank") < F.col("_end")))

    result = hits.groupBy(*keys).agg(
        *[
            F.max(F.when((F.col("_p") == i) & (F.col("_side") == 0), F.col("_v"))).alias(f"_lo{i}")
            for i in range(len(probs))
        ],
        *[
            F.max(F.when((F.col("_p") == i) & (F.col("_side") == 1), F.col("_v"))).alias(f"_hi{i}")
            for i in range(len(probs))
        ],
        *[
            F.max(F.when(F.col("_p") == i, F.col("_h") - F.floor(F.col("_h")))).alias(f"_f{i}")
            for i in range(len(probs))
        ],
    )
    result = result.join(stats.select(*keys, "n"), keys)
    quantiles = [
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, name in enumerate(names)
    ]
    out_keys = list(by)
    return result.select(*out_keys, F.col("n").cast("bigint").alias("n"), *quantiles)


def _one_row_per_group(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values if by else values.withColumn(_G, F.lit(0))


def box_stats(
    values: DataFrame, column: str, by: Sequence[str] = (), whis: float = 1.5
) -> DataFrame:
    """Box-plot numbers of ``column`` by Tukey's rule, per group of ``by``.

    Columns: group columns, ``n, q1, median, q3, whisker_low, whisker_high,
    n_outliers, lower_fence, upper_fence``.  Fences lie ``whis`` IQRs beyond
    the quartiles; a whisker is the most extreme value inside its fence
    (inclusive) and never ends inside the box; outliers lie strictly beyond.
    With no ``by`` there is always one row: n = 0 and NULL numbers when there
    are no values.
    """
    keys = _group_cols(by)
    quart = exact_quantiles(values, column, [0.25, 0.5, 0.75], by, names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    quart = _one_row_per_group(quart, by).select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(whis) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(whis) * iqr).alias("upper_fence"),
    )
    v = _one_row_per_group(values.where(F.col(column).isNotNull()), by).select(
        *keys, F.col(column).cast("double").alias("_x")
    )
    fence_rows = quart.select(*keys, "lower_fence", "upper_fence")
    if not by:
        # Without grouping the fences are a single row: broadcasting is safe.
        fence_rows = F.broadcast(fence_rows)
    fenced = v.join(fence_rows, keys)
    x = F.col("_x")
    inside = (x >= F.col("lower_fence")) & (x <= F.col("upper_fence"))
    ends = fenced.groupBy(*keys).agg(
        F.min(F.when(inside, x)).alias("_low"),
        F.max(F.when(inside, x)).alias("_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    if by:
        joined = quart.join(ends, keys, "left")
    else:
        one = values.sparkSession.range(1).select(F.lit(0).alias(_G))
        joined = one.join(quart, keys, "left").join(ends, keys, "left")
    return joined.select(
        *list(by),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_high")).alias("whisker_high"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
        "lower_fence",
        "upper_fence",
    )


def outliers(values: DataFrame, column: str, whis: float = 1.5) -> DataFrame:
    """Rows of ``values`` whose ``column`` lies strictly beyond the box-plot fences."""
    fences = box_stats(values, column, whis=whis).select(
        F.lit(0).alias(_G), "lower_fence", "upper_fence"
    )
    x = F.col(column).cast("double")
    beyond: Column = (x < F.col("lower_fence")) | (x > F.col("upper_fence"))
    # The fences are a single row, so broadcasting them is always safe.
    return (
        values.withColumn(_G, F.lit(0))
        .join(F.broadcast(fences), _G)
        .where(beyond)
        .drop(_G, "lower_fence", "upper_fence")
    )

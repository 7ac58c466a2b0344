"""Warehouse jobs: merged, cleaned and enriched events, and their audits.

Each job takes the Spark session and the folder holding the shop's tables and
returns a lazy DataFrame.  The SQL constants state the same results in plain
SQL over tables registered under their own names; the test suite runs them on
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalog as cat
from shoplake.operators import conform, dedup, enrich
from shoplake.schemas import EVENT_COLUMNS
from shoplake.sources import tables

# ---------------------------------------------------------------------------
# Building blocks shared by every report: M, C, the catalogue and the
# enriched table, each a lazy plan over the stored tables.


def merged(spark: SparkSession, folder: str) -> DataFrame:
    """M: the monthly tables and the conformed loose month, every repeat kept."""
    return conform.merge_months(tables.shop_events(spark, folder), tables.loose_month(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """C: M without exact copies and near repeats (see ``operators.dedup``)."""
    return dedup.clean_events(merged(spark, folder))


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records of the files that pass the limits, all others left out."""
    return cat.loaded_records(tables.catalog_rows(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """C with each event's consolidated product attributes (every record counts)."""
    return enrich.enrich_events(cleaned(spark, folder), tables.catalog_rows(spark, folder))


def warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """C enriched from the catalogue files that load whole."""
    return enrich.enrich_events(cleaned(spark, folder), catalogue(spark, folder))


# ---------------------------------------------------------------------------
# Jobs.


def conform_loose_month(spark: SparkSession, folder: str) -> DataFrame:
    """The loosely typed February table in the standard event types, row for row."""
    return conform.conform_loose_month(tables.loose_month(spark, folder))


def merge_months(spark: SparkSession, folder: str) -> DataFrame:
    """Union of all monthly event tables into M, keeping every repeat."""
    return merged(spark, folder)


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """M with one row per set of whole-row copies."""
    return dedup.drop_exact_duplicates(merged(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of M that occur more than once, with their number of copies."""
    return dedup.exact_duplicate_groups(merged(spark, folder))


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of M with the previous time of its key and the gap in seconds."""
    return dedup.event_gaps(merged(spark, folder))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """C: the cleaned event table."""
    return cleaned(spark, folder)


def dedup_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning variant where a changed price is a new event."""
    return dedup.deduplicate_by_price(merged(spark, folder))


def dedup_across_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning variant where a repeat in another session also counts."""
    return dedup.deduplicate_across_sessions(merged(spark, folder))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of M: pairs with the same non-NULL key at most one second apart."""
    return dedup.near_duplicate_pairs(merged(spark, folder))


def consolidate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """All catalogue records reduced to one row per product."""
    return cat.consolidate_items(tables.catalog_rows(spark, folder))


def catalogue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose catalogue records disagree."""
    return cat.catalogue_conflicts(tables.catalog_rows(spark, folder))


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """C with the consolidated attributes of every catalogue record."""
    return enriched(spark, folder)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tables and catalogue files to the cleaned, enriched event table."""
    return warehouse(spark, folder)


def product_history(
    spark: SparkSession,
    folder: str,
    product_id: int | None = None,
    event_type: str = "remove_from_cart",
) -> DataFrame:
    """All cleaned events of one type for one product, oldest first.

    Without ``product_id`` the product with the most cleaned events of that
    type is inspected (ties to the smallest id); it is found by an ordered
    limit, so only one row joins back.
    """
    rows = cleaned(spark, folder).where(F.col("event_type") == F.lit(event_type))
    if product_id is None:
        busiest = (
            rows.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), "product_id")
            .limit(1)
            .select("product_id")
        )
        rows = rows.join(F.broadcast(busiest), "product_id", "left_semi")
    else:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    return rows.select(*EVENT_COLUMNS).orderBy(
        F.col("event_time").asc_nulls_last(), F.col("price").asc_nulls_last()
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each warehouse stage: merged, distinct, cleaned, enriched.

    The events move once, for all stages; each count is a one-row aggregate, so the
    union moves four numbers, not rows.
    """
    m = merged(spark, folder)
    c = dedup.clean_events(m)
    stages = [
        ("merged", m),
        ("distinct", dedup.drop_exact_duplicates(m)),
        ("cleaned", c),
        ("enriched", enrich.enrich_events(c, tables.catalog_rows(spark, folder))),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count"
        )
        for name, df in stages
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def named_counts(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row with one bigint column per (name, frame): the frame's row count.

    Each count is a one-row aggregate; the union of those rows is folded into
    a single row by a global aggregate, so no row of any frame moves.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("_n")).select(F.lit(name).alias("_name"), "_n")
        for name, df in frames
    ]
    union = parts[0]
    for more in parts[1:]:
        union = union.unionByName(more)
    return union.agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_n"))).alias(name) for name, _ in frames]
    )


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's own checks, one row each: counts, leftover duplicates, join.

    The cleaned events feed four checks, which all find them where the cleaning has moved them.
    """
    m = merged(spark, folder)
    c = dedup.clean_in_buckets(m)
    w = enrich.enrich_events(c, catalogue(spark, folder))

    counts = [
        ("merged_rows", m),
        ("cleaned_rows", c),
        ("enriched_rows", w),
        ("exact_duplicate_groups", dedup.exact_duplicate_groups(c)),
        ("near_duplicate_pairs", dedup.near_duplicate_pairs(c)),
    ]
    numbers = named_counts(counts)
    preserved = (F.col("enriched_rows") == F.col("cleaned_rows")).cast("bigint")
    checks = [
        ("merged_rows", F.col("merged_rows"), F.lit(None).cast("boolean")),
        ("cleaned_rows", F.col("cleaned_rows"), F.lit(None).cast("boolean")),
        ("enriched_rows", F.col("enriched_rows"), F.lit(None).cast("boolean")),
        ("exact_duplicate_groups", F.col("exact_duplicate_groups"), F.col("exact_duplicate_groups") == 0),
        ("near_duplicate_pairs", F.col("near_duplicate_pairs"), F.col("near_duplicate_pairs") == 0),
        ("join_preserves_rows", preserved, preserved == 1),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), value.cast("bigint").alias("value"), passed.alias("passed"))
            for name, value, passed in checks
        ]
    )
    return numbers.select(F.inline(rows))


# ---------------------------------------------------------------------------
# The same results stated in SQL.  ``MERGED_CTE`` and ``CLEANED_CTE`` are CTE bodies that the
# report SQL elsewhere builds on.

MERGED_CTE = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, price, user_id, user_session
FROM shop_events WHERE starts_with(source_table, 'data_20')
UNION ALL
SELECT event_time, event_type, product_id,
       TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
       CAST(user_id AS BIGINT) AS user_id, user_session
FROM loose_month
"""


def _lagged_sql(keys: str, order: str, distinct: bool) -> str:
    source = "(SELECT DISTINCT * FROM m)" if distinct else "m"
    return f"""
SELECT *, LAG(event_time) OVER (PARTITION BY {keys} ORDER BY {order}) AS prev_time
FROM {source}
"""


def _cleaning_sql(keys: str, order: str) -> str:
    return f"""
SELECT event_time, event_type, product_id, price, user_id, user_session
FROM ({_lagged_sql(keys, order, True)}) g
WHERE prev_time IS NULL OR epoch_us(event_time) - epoch_us(prev_time) > 1000000
"""


CLEANED_CTE = _cleaning_sql(
    "user_id, user_session, event_type, product_id",
    "event_time ASC NULLS LAST, price ASC NULLS LAST",
)

CONSOLIDATED_CTE = """
SELECT product_id, max(category_id) AS category_id, max(category_code) AS category_code,
       max(brand) AS brand
FROM catalog_rows GROUP BY product_id
"""

LOADED_CATALOG_CTE = """
SELECT * FROM catalog_rows WHERE source_file NOT IN (
  SELECT DISTINCT source_file FROM catalog_rows
  WHERE (product_id IS NOT NULL AND (product_id < 0 OR product_id > 9999999))
     OR length(brand) > 20 OR length(category_code) > 100)
"""


def _enriched_sql(items: str) -> str:
    return f"""
SELECT c.event_time, c.event_type, c.product_id, c.price, c.user_id, c.user_session AS session,
       i.category_id, i.category_code, i.brand
FROM c LEFT JOIN ({items}) i ON c.product_id = i.product_id
"""


ENRICHED_CTE = _enriched_sql(CONSOLIDATED_CTE)

WAREHOUSE_CTE = _enriched_sql(
    "SELECT product_id, max(category_id) AS category_id, max(category_code) AS category_code,"
    f" max(brand) AS brand FROM ({LOADED_CATALOG_CTE}) GROUP BY product_id"
)


def with_base(body: str) -> str:
    """Prefix ``body`` with the CTEs m (merged), c (cleaned) and e (enriched)."""
    return f"WITH m AS ({MERGED_CTE}), c AS ({CLEANED_CTE}), e AS ({ENRICHED_CTE})\n{body}"


CONFORM_LOOSE_MONTH_SQL = """
SELECT event_time, event_type, product_id,
       TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
       CAST(user_id AS BIGINT) AS user_id, user_session
FROM loose_month
"""

MERGE_MONTHS_SQL = with_base("SELECT * FROM m")
DROP_EXACT_DUPLICATES_SQL = with_base("SELECT DISTINCT * FROM m")
EXACT_DUPLICATE_GROUPS_SQL = with_base(
    "SELECT *, count(*) AS copies FROM m GROUP BY ALL HAVING count(*) > 1"
)
EVENT_GAPS_SQL = with_base(
    "SELECT event_time, event_type, product_id, price, user_id, user_session, prev_time,"
    " CAST(epoch_us(event_time) - epoch_us(prev_time) AS DOUBLE) / 1e6 AS gap_seconds FROM ("
    + _lagged_sql(
        "user_id, user_session, event_type, product_id",
        "event_time ASC NULLS LAST, price ASC NULLS LAST",
        False,
    )
    + ")"
)
CLEAN_EVENTS_SQL = with_base("SELECT * FROM c")
DEDUP_BY_PRICE_SQL = with_base(
    _cleaning_sql("user_id, user_session, event_type, product_id, price", "event_time ASC NULLS LAST")
)
DEDUP_ACROSS_SESSIONS_SQL = with_base(
    _cleaning_sql(
        "user_id, event_type, product_id",
        "event_time ASC NULLS LAST, price ASC NULLS LAST, user_session ASC NULLS LAST",
    )
)
NEAR_DUPLICATE_PAIRS_SQL = with_base(
    """
SELECT a.event_time, a.event_type, a.product_id, a.user_id
FROM m a JOIN m b
  ON a.event_type = b.event_type AND a.product_id = b.product_id
 AND a.user_id = b.user_id AND a.user_session = b.user_session
WHERE a.event_time < b.event_time AND b.event_time <= a.event_time + INTERVAL 1 SECOND
"""
)
CONSOLIDATE_CATALOG_SQL = CONSOLIDATED_CTE
CATALOGUE_CONFLICTS_SQL = """
SELECT product_id, count(*) AS records, count(DISTINCT category_id) AS category_ids,
       count(DISTINCT category_code) AS category_codes, count(DISTINCT brand) AS brands
FROM catalog_rows WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT category_id) > 1 OR count(DISTINCT category_code) > 1
    OR count(DISTINCT brand) > 1
"""
ENRICH_EVENTS_SQL = with_base("SELECT * FROM e")
BUILD_WAREHOUSE_SQL = with_base(WAREHOUSE_CTE)
PRODUCT_HISTORY_SQL = with_base(
    """
SELECT * FROM c WHERE event_type = 'remove_from_cart' AND product_id = (
  SELECT product_id FROM c WHERE event_type = 'remove_from_cart' AND product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
ORDER BY event_time ASC NULLS LAST, price ASC NULLS LAST
"""
)
STAGE_ROW_COUNTS_SQL = with_base(
    """
SELECT 'merged' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM m
UNION ALL SELECT 'distinct', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM m)
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT) FROM c
UNION ALL SELECT 'enriched', CAST(count(*) AS BIGINT) FROM e
"""
)
WAREHOUSE_AUDIT_SQL = with_base(
    f"""
, w AS ({WAREHOUSE_CTE}),
n AS (
  SELECT (SELECT count(*) FROM m) AS merged_rows, (SELECT count(*) FROM c) AS cleaned_rows,
         (SELECT count(*) FROM w) AS enriched_rows,
         (SELECT count(*) FROM (SELECT * FROM c GROUP BY ALL HAVING count(*) > 1)) AS exact_groups,
         (SELECT count(*) FROM c a JOIN c b
            ON a.event_type = b.event_type AND a.product_id = b.product_id
           AND a.user_id = b.user_id AND a.user_session = b.user_session
          WHERE a.event_time < b.event_time
            AND b.event_time <= a.event_time + INTERVAL 1 SECOND) AS near_pairs)
SELECT 'merged_rows' AS "check", CAST(merged_rows AS BIGINT) AS value, CAST(NULL AS BOOLEAN) AS passed FROM n
UNION ALL SELECT 'cleaned_rows', cleaned_rows, NULL FROM n
UNION ALL SELECT 'enriched_rows', enriched_rows, NULL FROM n
UNION ALL SELECT 'exact_duplicate_groups', exact_groups, exact_groups = 0 FROM n
UNION ALL SELECT 'near_duplicate_pairs', near_pairs, near_pairs = 0 FROM n
UNION ALL SELECT 'join_preserves_rows', CAST(enriched_rows = cleaned_rows AS BIGINT),
                 enriched_rows = cleaned_rows FROM n
"""
)

"""Loading jobs: landing files, the catalogue, and the stored warehouse tables.

These jobs write tables into the database that ``sources.saved`` names for the data
folder.  A table is only replaced after its new contents are completely written,
and files and months are partitions, so a load touches no others and a rerun after a
stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import catalog as cat
from shoplake.operators import conform, dedup, enrich
from shoplake.plans import warehouse as wh
from shoplake.schemas import EVENT_COLUMNS
from shoplake.session import materialize
from shoplake.sources import landing, saved, tables

VERDICT_COLUMNS = ["source_table", "rows_loaded", "rows_invalid", "status"]


def table_name(spark: SparkSession, folder: str, table: str) -> str:
    """A written table of a data folder, with its database."""
    return f"{saved.database(spark, folder)}.{table}"


# ---------------------------------------------------------------------------
# Landing files.


def _typed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = tables.event_files(spark, folder)
    return lines, landing.typed_fields(landing.landing_fields(lines))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The .csv landing files as one table of raw text fields, bound by position."""
    fields = landing.landing_fields(tables.event_files(spark, folder))
    return fields.select("source_table", "line_no", "n_fields", *landing.TEXT_COLUMNS)


def event_line_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule broken by a data line of the .csv landing files."""
    _, typed = _typed(spark, folder)
    return landing.line_violations(typed)


class RejectedFile(ValueError):
    """A landing file holds a data line that breaks a rule."""


def load_event_file(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Strictly load one landing CSV file into the standard event types.

    Raises ``RejectedFile`` when any data line breaks a rule, so nothing of a
    bad file is returned.  Without ``file_name`` the first .csv file in name
    order that loads is taken.
    """
    lines, typed = _typed(spark, folder)
    verdicts = landing.file_verdicts(lines, typed)
    if file_name is None:
        first = verdicts.where(F.col("status") == "loaded").agg(F.min("file_name")).first()[0]
        if first is None:
            raise RejectedFile("no landing file loads")
        file_name = first
    verdict = verdicts.where(F.col("file_name") == file_name).first()
    if verdict is None:
        raise FileNotFoundError(file_name)
    if verdict["status"] != "loaded":
        raise RejectedFile(f"{file_name}: {verdict['rows_invalid']} data lines break a rule")
    return typed.where(F.col("file_name") == F.lit(file_name)).select(*EVENT_COLUMNS)


def load_lines(lines: DataFrame, months: str) -> DataFrame:
    """Load files given as ``file_name, line_no, line`` into the table ``months``; return the verdicts.

    Each file that loads becomes the partition of its name and replaces an earlier one.
    """
    typed = landing.typed_fields(landing.landing_fields(lines))
    verdicts = materialize(landing.file_verdicts(lines, typed))
    saved.overwrite_partitions(landing.loaded_rows(typed, verdicts), months, "source_table")
    return verdicts.select(*VERDICT_COLUMNS)


def rows_of_loaded(months: str, verdicts: DataFrame) -> DataFrame:
    """The rows in ``months`` of the files that the verdicts say have loaded any."""
    return saved.of_partitions(saved.read(verdicts.sparkSession, months), verdicts.where("rows_loaded > 0"), "source_table")


def ingest_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each landing .csv file as its own monthly table, all or nothing.

    A file's table is the partition of its name in ``landing_months``.  A file delivered
    again replaces its table; a rejected file's table keeps whatever it held before.
    Returns the verdict per file, which is also written.
    """
    verdicts = load_lines(tables.event_files(spark, folder), table_name(spark, folder, "landing_months"))
    return saved.replace(verdicts, table_name(spark, folder, "landing_verdicts"))


# ---------------------------------------------------------------------------
# Catalogue.


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue file by file, all or nothing; one verdict per file.

    The loaded catalogue (every record of every loaded file) is written in one
    job and replaces the earlier one only once written.
    """
    records = tables.catalog_rows(spark, folder)
    saved.replace(cat.loaded_records(records), table_name(spark, folder, "catalogue"))
    return saved.replace(cat.catalog_verdicts(records), table_name(spark, folder, "catalogue_verdicts"))


def _loaded_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue, loaded from its files as they are now."""
    ingest_catalog(spark, folder)
    return spark.table(table_name(spark, folder, "catalogue"))


# ---------------------------------------------------------------------------
# Warehouse tables.


def merge_months(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged event table M and return it as written."""
    return saved.replace(wh.merged(spark, folder), table_name(spark, folder, "merged"))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned event table C, cleaned from the merged monthly tables."""
    return saved.replace(dedup.clean_events(wh.merged(spark, folder)), table_name(spark, folder, "cleaned"))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Whole warehouse job, written: monthly tables and catalogue files to the
    cleaned, enriched event table.

    The catalogue is loaded file by file first; the events are merged, cleaned
    and joined in one plan and written once.  Input tables are never changed,
    so a rerun from the start gives the same table.
    """
    catalogue = _loaded_catalogue(spark, folder)
    events = dedup.clean_events(wh.merged(spark, folder))
    return saved.replace(enrich.enrich_events(events, catalogue), table_name(spark, folder, "warehouse"))


def append_new_month(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows of landing files that load to the raw event history.

    The history holds every month and every loaded file as a partition.  Only partitions
    that are new, or whose input has changed, are written; a rerun writes nothing.  Nothing
    is deduplicated.
    """
    verdicts = ingest_event_files(spark, folder)
    loaded = rows_of_loaded(table_name(spark, folder, "landing_months"), verdicts)
    months = conform.monthly_tables(tables.shop_events(spark, folder)).select(*EVENT_COLUMNS, "source_table")
    loose = conform.conform_loose_month(tables.loose_month(spark, folder)).withColumn("source_table", F.lit(tables.LOOSE_MONTH_TABLE))
    history = months.unionByName(loose).unionByName(loaded)
    return saved.sync_partitions(history, table_name(spark, folder, "history"), "source_table").select(*EVENT_COLUMNS)


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly job: load new landing files, append them to the raw history, and
    rebuild the cleaned, enriched table from the whole history.

    Cleaning starts from the raw history, never from an earlier cleaned table,
    because dropped rows still serve as predecessors of later ones.
    """
    history = append_new_month(spark, folder)
    catalogue = _loaded_catalogue(spark, folder)
    events = dedup.clean_events(history)
    return saved.replace(enrich.enrich_events(events, catalogue), table_name(spark, folder, "warehouse"))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

_SPLIT = r"""regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
_FIELDS = f"""(SELECT file_name, regexp_replace(file_name, '\\.csv$', '') AS source_table, line_no,
       list_transform({_SPLIT}, lambda t: CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
                                      THEN replace(t[2:-2], '""', '"')
                                      WHEN t = '' THEN NULL ELSE t END) AS f
FROM event_files WHERE ends_with(file_name, '.csv') AND line_no > 1 AND line <> '')"""

LANDING_LINES_SQL = f"""
SELECT source_table, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       f[1] AS event_time, f[2] AS event_type, f[3] AS product_id, f[4] AS price,
       f[5] AS user_id, f[6] AS user_session
FROM {_FIELDS}
"""

_RULES = f"""(
SELECT file_name, source_table, line_no, len(f) AS n, f[1] AS t, f[2] AS y, f[3] AS p, f[4] AS pr,
       f[5] AS u, f[6] AS s
FROM {_FIELDS})"""

_CHECKS = f"""(
SELECT *,
  CASE WHEN n <> 6 THEN NULL WHEN t IS NULL THEN NULL
       WHEN NOT regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?( UTC|[+-]\\d{{2}}(:\\d{{2}})?)?')
         OR TRY_CAST(replace(t, ' UTC', '+00') AS TIMESTAMPTZ) IS NULL THEN 'format' END AS r_time,
  CASE WHEN n <> 6 THEN NULL WHEN length(y) > 20 THEN 'length' END AS r_type,
  CASE WHEN n <> 6 OR p IS NULL THEN NULL WHEN NOT regexp_full_match(p, '-?\\d+') THEN 'format'
       WHEN TRY_CAST(p AS INTEGER) IS NULL THEN 'range' END AS r_product,
  CASE WHEN n <> 6 OR pr IS NULL THEN NULL WHEN NOT regexp_full_match(pr, '-?\\d+(\\.\\d+)?') THEN 'format'
       WHEN abs(round(TRY_CAST(pr AS DECIMAL(38,10)), 2)) >= 100000000
         OR TRY_CAST(pr AS DECIMAL(38,10)) IS NULL THEN 'range' END AS r_price,
  CASE WHEN n <> 6 OR u IS NULL THEN NULL WHEN NOT regexp_full_match(u, '-?\\d+') THEN 'format'
       WHEN TRY_CAST(u AS BIGINT) IS NULL THEN 'range' END AS r_user,
  CASE WHEN n <> 6 OR s IS NULL THEN NULL
       WHEN NOT regexp_full_match(s, '\\{{?([0-9a-fA-F]{{32}}|[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}})\\}}?')
         OR (starts_with(s, '{{') <> ends_with(s, '}}')) THEN 'format' END AS r_session
FROM {_RULES})"""

EVENT_LINE_VIOLATIONS_SQL = f"""
SELECT file_name, line_no, column_name, rule FROM (
  SELECT file_name, line_no, 'line' AS column_name, 'field_count' AS rule FROM {_CHECKS} WHERE n <> 6
  UNION ALL SELECT file_name, line_no, 'event_time', r_time FROM {_CHECKS} WHERE r_time IS NOT NULL
  UNION ALL SELECT file_name, line_no, 'event_type', r_type FROM {_CHECKS} WHERE r_type IS NOT NULL
  UNION ALL SELECT file_name, line_no, 'product_id', r_product FROM {_CHECKS} WHERE r_product IS NOT NULL
  UNION ALL SELECT file_name, line_no, 'price', r_price FROM {_CHECKS} WHERE r_price IS NOT NULL
  UNION ALL SELECT file_name, line_no, 'user_id', r_user FROM {_CHECKS} WHERE r_user IS NOT NULL
  UNION ALL SELECT file_name, line_no, 'user_session', r_session FROM {_CHECKS} WHERE r_session IS NOT NULL)
"""

INGEST_EVENT_FILES_SQL = f"""
WITH files AS (SELECT DISTINCT file_name FROM event_files WHERE ends_with(file_name, '.csv')),
chk AS (SELECT file_name, count(*) AS n_rows,
               count(*) FILTER (WHERE n <> 6 OR r_time IS NOT NULL OR r_type IS NOT NULL
                                OR r_product IS NOT NULL OR r_price IS NOT NULL OR r_user IS NOT NULL
                                OR r_session IS NOT NULL) AS bad
        FROM {_CHECKS} GROUP BY file_name)
SELECT regexp_replace(f.file_name, '\\.csv$', '') AS source_table,
       CAST(CASE WHEN coalesce(bad, 0) = 0 THEN coalesce(n_rows, 0) ELSE 0 END AS BIGINT) AS rows_loaded,
       CAST(coalesce(bad, 0) AS BIGINT) AS rows_invalid,
       CASE WHEN coalesce(bad, 0) = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM files f LEFT JOIN chk USING (file_name)
"""

INGEST_CATALOG_SQL = """
SELECT source_file,
       CAST(CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_invalid,
       CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN 'loaded' ELSE 'rejected' END AS status
FROM (SELECT source_file,
             coalesce(product_id < 0 OR product_id > 9999999, false)
             OR coalesce(length(brand) > 20, false) OR coalesce(length(category_code) > 100, false) AS bad
      FROM catalog_rows)
GROUP BY source_file
"""

_CANONICAL = (
    "CASE WHEN s IS NULL THEN NULL ELSE (SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' ||"
    " substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12)"
    " FROM (SELECT lower(regexp_replace(s, '[{}-]', '', 'g')) AS h)) END"
)

_LOADED_LINES = f"""(
SELECT * FROM {_CHECKS} WHERE file_name IN (
  SELECT file_name FROM {_CHECKS} GROUP BY file_name
  HAVING count(*) FILTER (WHERE n <> 6 OR r_time IS NOT NULL OR r_type IS NOT NULL
                          OR r_product IS NOT NULL OR r_price IS NOT NULL OR r_user IS NOT NULL
                          OR r_session IS NOT NULL) = 0))"""

_TYPED_COLUMNS = f"""timezone('UTC', TRY_CAST(replace(t, ' UTC', '+00') AS TIMESTAMPTZ)) AS event_time, y AS event_type,
       TRY_CAST(p AS INTEGER) AS product_id, TRY_CAST(pr AS DECIMAL(10,2)) AS price,
       TRY_CAST(u AS BIGINT) AS user_id, {_CANONICAL} AS user_session"""

LOADED_LANDING_ROWS_CTE = f"SELECT {_TYPED_COLUMNS} FROM {_LOADED_LINES}"

LOAD_EVENT_FILE_SQL = f"""
SELECT {_TYPED_COLUMNS} FROM {_LOADED_LINES}
WHERE file_name = (SELECT min(file_name) FROM {_LOADED_LINES})
"""

APPEND_NEW_MONTH_SQL = f"{wh.MERGED_CTE} UNION ALL {LOADED_LANDING_ROWS_CTE}"

MONTHLY_REFRESH_SQL = (
    f"WITH m AS ({APPEND_NEW_MONTH_SQL}), c AS ({wh.CLEANED_CTE})\n{wh.WAREHOUSE_CTE}"
)

# The written tables hold exactly what the lazy plans compute.
MERGE_MONTHS_SQL = wh.MERGE_MONTHS_SQL
CLEAN_EVENTS_SQL = wh.CLEAN_EVENTS_SQL
BUILD_WAREHOUSE_SQL = wh.BUILD_WAREHOUSE_SQL

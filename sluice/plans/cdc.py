"""Change-feed jobs over ``cdc_changes`` (changes of the ``customers`` and ``students`` tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc as C
from sluice.session import use_utc
from sluice.sources.tables import read_table


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "cdc_changes")


def cdc_feed_select(spark: SparkSession, data_dir: str, tables=("customers",), mode: str = "initial") -> DataFrame:
    """The change feed of the chosen tables in ``initial`` mode: snapshot reads, then changes."""
    f = C.feed_select(changes(spark, data_dir), list(tables), mode)
    return f.select(F.col("source.file").alias("file"), F.col("source.pos").alias("pos"),
                    F.col("source.row").alias("row"), "op", C.key_of(f).alias("id"), "ts_ms")


def cdc_normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change record as a flat JSON document."""
    return C.normalize(changes(spark, data_dir))


def cdc_retract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change record as retract-stream rows."""
    return C.retract(changes(spark, data_dir))


def cdc_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of every table described by the feed."""
    return C.current_rows(changes(spark, data_dir))


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of every row that the feed describes."""
    return C.row_history(changes(spark, data_dir))


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

CDC_FEED_SELECT_SQL = """
SELECT source.file AS file, source.pos AS pos, source.row AS row, op, coalesce(after.id, before.id) AS id, ts_ms
FROM cdc_changes WHERE source."table" IN ('customers')
"""

CDC_RETRACT_SQL = """
SELECT source."table" AS "table", source.file AS file, source.pos AS pos, source.row AS row, 1 AS step,
       op IN ('r', 'c') AS is_add,
       CASE WHEN op IN ('r', 'c') THEN after.id ELSE before.id END AS id,
       CASE WHEN op IN ('r', 'c') THEN after.name ELSE before.name END AS name,
       CASE WHEN op IN ('r', 'c') THEN after.age ELSE before.age END AS age
FROM cdc_changes WHERE op IN ('r', 'c', 'u', 'd')
UNION ALL
SELECT source."table", source.file, source.pos, source.row, 2, true, after.id, after.name, after.age
FROM cdc_changes WHERE op = 'u'
"""

CDC_HISTORY_SQL = """
WITH k AS (
  SELECT source."table" AS t, coalesce(after.id, before.id) AS id, op = 'd' AS gone, after.name AS name, after.age AS age,
         source.ts_ms AS changed, row_number() OVER (
           PARTITION BY source."table", coalesce(after.id, before.id)
           ORDER BY source.file, source.pos, source.row, ts_ms) AS pos
  FROM cdc_changes WHERE coalesce(after.id, before.id) IS NOT NULL AND (op = 'd' OR after IS NOT NULL)),
p AS (SELECT *, lag(gone) OVER w AS was_gone, lag(name) OVER w AS old_name, lag(age) OVER w AS old_age
      FROM k WINDOW w AS (PARTITION BY t, id ORDER BY pos)),
s AS (SELECT *, NOT gone AND (was_gone IS NULL OR was_gone OR name IS DISTINCT FROM old_name
                              OR age IS DISTINCT FROM old_age) AS starts FROM p),
v AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY t, id ORDER BY pos) AS version,
             first_value(CASE WHEN gone OR starts THEN changed END IGNORE NULLS) OVER (
               PARTITION BY t, id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM s)
SELECT t AS "table", id, CAST(version AS BIGINT) AS version, name, age, changed AS valid_from, valid_to FROM v WHERE starts
"""

CDC_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM cdc_changes),
k AS (SELECT source."table" AS t, coalesce(after.id, before.id) AS id, op, after,
             row_number() OVER (PARTITION BY source."table", coalesce(after.id, before.id)
                                ORDER BY source.file DESC, source.pos DESC, source.row DESC, ts_ms DESC) AS rk
      FROM d)
SELECT t AS "table", id, after.name AS name, after.age AS age FROM k WHERE rk = 1 AND op <> 'd'
"""

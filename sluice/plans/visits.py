"""Page-visit jobs: versioned rule matching and per-user visit profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.enrich import match_rules
from sluice.operators.windows import history_chunks, running_profile
from sluice.session import use_utc
from sluice.sources.tables import read_table


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits whose action contains the keyword of a rule version in force at the visit's time."""
    use_utc(spark)
    visits = read_table(spark, data_dir, "page_visits").select("visit_id", "user_id", "action", "ts")
    rules = read_table(spark, data_dir, "action_rules")
    m = match_rules(visits, rules, "action", "ts")
    return m.select("visit_id", "user_id", "action", "rule", "keyword")


def visit_profile_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: visit count, pages in visit order (NULL times last) and a page -> visits map.

    Page counts are combined per task before the shuffle; only the final history array, which
    the profile holds by definition, gathers a user's pages into one row.
    """
    use_utc(spark)
    v = read_table(spark, data_dir, "page_visits").select("user_id", "visit_id", "ts", "page")
    counts = (v.where(F.col("page").isNotNull()).groupBy("user_id", "page").agg(F.count("*").alias("n"))
              .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("page", "n"))).alias("page_counts")))
    hist = (v.groupBy("user_id")
            .agg(F.count("*").alias("visits"),
                 F.array_sort(F.collect_list(F.struct(F.col("ts").isNull().alias("late"), "ts", "visit_id", "page")))
                 .alias("_h")))
    hist = hist.select("user_id", "visits", F.transform("_h", lambda e: e["page"]).alias("history"))
    out = hist.join(counts, "user_id", "left")
    return out.select("user_id", "visits", "history",
                      F.coalesce(F.col("page_counts"), F.create_map().cast("map<string,bigint>")).alias("page_counts"))


CHUNK_VISITS = 500
"""Visits in one row of a user's history."""


def visit_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's page history in visit order, in numbered rows of at most 500 pages, each with its page counts."""
    use_utc(spark)
    chunks = history_chunks(read_table(spark, data_dir, "page_visits"), "user_id", "ts", "visit_id", "page", CHUNK_VISITS)
    return chunks.withColumnRenamed("item_counts", "page_counts")


def visit_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every visit, the user's visits so far, those of this page among them, and the page before it."""
    use_utc(spark)
    v = read_table(spark, data_dir, "page_visits").select("visit_id", "user_id", "ts", "page")
    return running_profile(v, "user_id", "ts", "visit_id", "page").select(
        "visit_id", "user_id", "page", "visits", F.col("item_visits").alias("page_visits"), "previous_page")


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

RULE_MATCHES_SQL = """
WITH v AS (SELECT DISTINCT rule, valid_from FROM action_rules),
n AS (SELECT rule, valid_from, lead(valid_from) OVER (PARTITION BY rule ORDER BY valid_from) AS valid_to FROM v),
r AS (SELECT a.rule, a.keyword, n.valid_from, n.valid_to FROM action_rules a JOIN n USING (rule, valid_from))
SELECT p.visit_id, p.user_id, p.action, r.rule, r.keyword
FROM page_visits p JOIN r ON p.ts >= r.valid_from AND (r.valid_to IS NULL OR p.ts < r.valid_to)
WHERE r.keyword IS NOT NULL AND p.action IS NOT NULL AND contains(p.action, r.keyword)
"""

VISIT_PROFILE_SQL = """
WITH h AS (SELECT user_id, count(*) AS visits, list(page ORDER BY ts NULLS LAST, visit_id) AS history
           FROM page_visits GROUP BY user_id),
c AS (SELECT user_id, map_from_entries(list(struct_pack(k := page, v := n))) AS page_counts
      FROM (SELECT user_id, page, count(*) AS n FROM page_visits WHERE page IS NOT NULL GROUP BY user_id, page)
      GROUP BY user_id)
SELECT h.user_id, h.visits, h.history, coalesce(c.page_counts, MAP {}) AS page_counts
FROM h LEFT JOIN c ON h.user_id = c.user_id
"""

HISTORY_CHUNKS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, visit_id) - 1 AS pos FROM page_visits),
g AS (SELECT user_id, pos // 500 + 1 AS chunk, list(page ORDER BY pos) AS history FROM n GROUP BY 1, 2),
c AS (SELECT user_id, chunk, map_from_entries(list(struct_pack(k := page, v := num))) AS page_counts
      FROM (SELECT user_id, pos // 500 + 1 AS chunk, page, count(*) AS num FROM n WHERE page IS NOT NULL GROUP BY ALL)
      GROUP BY ALL)
SELECT user_id, chunk, (chunk - 1) * 500 AS before, history, coalesce(page_counts, MAP {}) AS page_counts
FROM g LEFT JOIN c USING (user_id, chunk)
"""

RUNNING_COUNTS_SQL = """
SELECT visit_id, user_id, page, row_number() OVER w AS visits,
       row_number() OVER (PARTITION BY user_id, page ORDER BY ts, visit_id) AS page_visits,
       lag(page) OVER w AS previous_page
FROM page_visits WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id)
"""

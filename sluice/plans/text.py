"""Text jobs: word counts, owner/item expansion, access-log parsing and text-file round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.aggregates import keyed_reduce
from sluice.operators.records import drop_blocked, expand_owner_items, parse_access_log, tokenize
from sluice.session import stage, use_utc, work_dir
from sluice.sources import text as T
from sluice.sources.tables import read_table, stream_table
from sluice.streaming.jobs import keep_table
from sluice.streaming.tables import read_upserted

BLOCKED = ["ba", "Ba", "lo"]
"""Tokens dropped before the comma-separated word count (exact matches only)."""


def word_counts(lines: DataFrame, separator: str = " ", blocked=()) -> DataFrame:
    """``word, num``: occurrences of every token, batch or stream alike."""
    words = tokenize(lines.select("line"), "line", separator)
    if blocked:
        words = drop_blocked(words, "word", list(blocked))
    return words.groupBy("word").agg(F.count("*").alias("num"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-separated words, reading the lines as a stream.

    The stream runs until the available input is consumed. Each micro-batch updates the counts of its
    words in the result table, which is read back.
    """
    use_utc(spark)
    out = work_dir(spark, "word-count")
    keep_table(word_counts(stream_table(spark, data_dir, "text_lines"), " "), f"{out}/result", f"{out}/checkpoint", ["word"])
    return read_upserted(spark, f"{out}/result").select("word", "num")


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count as one batch query."""
    return word_counts(read_table(spark, data_dir, "text_lines"), " ")


def word_count_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comma-separated tokens after dropping blocklisted ones."""
    return word_counts(read_table(spark, data_dir, "text_lines"), ",", BLOCKED)


def owner_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``owner,item,item`` lines into one ``owner has item`` row per item."""
    return expand_owner_items(read_table(spark, data_dir, "text_lines"), "line", ",", " has ", keep=["line_id"])


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access-log lines; malformed lines keep NULL fields and also go to a quarantine folder."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "access_lines")
    parsed = stage(spark, parse_access_log(raw, "line", keep=["line_id"]), "access-parsed")
    bad = parsed.where(~F.col("valid")).select("line_id")
    raw.join(bad, "line_id", "left_semi").write.mode("overwrite").parquet(work_dir(spark, "access-quarantine"))
    return parsed


def ip_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hits per client address (a count folded per task, then per key)."""
    use_utc(spark)
    parsed = parse_access_log(read_table(spark, data_dir, "access_lines"), "line")
    return keyed_reduce(parsed.where("valid"), ["ip"], [F.count("*").alias("hits")])


def access_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, distinct addresses and distinct users per UTC day and page (the path before its first ``?``)."""
    use_utc(spark)
    hits = parse_access_log(read_table(spark, data_dir, "access_lines"), "line").where("valid")
    return (hits.groupBy(F.to_date(F.timestamp_millis("ts_ms")).alias("day"),
                         F.substring_index("path", "?", 1).alias("page"))
            .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("visitors"),
                 F.count_distinct("user_id").alias("users")))


def text_line_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line to UTF-8 text files and read the folder back, one row per line."""
    folder = out_dir or work_dir(spark, "text-lines")
    T.write_lines(read_table(spark, data_dir, "text_lines").select("line"), folder)
    return T.read_lines(spark, folder)


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

def _tokens_sql(sep: str) -> str:
    return (f"CASE WHEN line = '' THEN [''] WHEN rtrim(line, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim(line, '{sep}'), '{sep}') END")


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS num FROM (SELECT unnest({_tokens_sql(' ')}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_BLOCKED_SQL = f"""
SELECT word, count(*) AS num FROM (SELECT unnest({_tokens_sql(',')}) AS word FROM text_lines)
WHERE word NOT IN ('ba', 'Ba', 'lo') GROUP BY word
"""

OWNER_ITEM_SQL = f"""
WITH t AS (SELECT line_id, {_tokens_sql(',')} AS tk FROM text_lines)
SELECT line_id, CAST(i AS INTEGER) AS item_no, tk[1] || ' has ' || tk[i + 1] AS pair
FROM t, range(1, 100000) AS r(i) WHERE i < len(tk)
"""

_ACCESS = r"""
WITH t AS (SELECT line_id, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' +') AS tk
           FROM access_lines),
p AS (SELECT line_id, tk, len(tk) = 5 AS n5,
             CASE WHEN regexp_full_match(tk[2], '[+-]?[0-9]+') THEN TRY_CAST(tk[2] AS INTEGER) END AS uid,
             CASE WHEN regexp_full_match(tk[3], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tk[3], '%d/%m/%Y:%H:%M:%S') END AS t3
      FROM t),
v AS (SELECT *, coalesce(n5 AND uid IS NOT NULL AND t3 IS NOT NULL, false) AS ok FROM p)
SELECT line_id, CASE WHEN ok THEN tk[1] END AS ip, CASE WHEN ok THEN uid END AS user_id,
       CASE WHEN ok THEN epoch_ms(CAST(t3 AS TIMESTAMP)) END AS ts_ms, CASE WHEN ok THEN tk[4] END AS method,
       CASE WHEN ok THEN tk[5] END AS path, ok AS valid
FROM v
"""

ACCESS_LOG_SQL = _ACCESS

IP_HITS_SQL = f"SELECT ip, count(*) AS hits FROM ({_ACCESS}) WHERE valid GROUP BY ip"

PAGE_TRAFFIC_SQL = f"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, string_split(path, '?')[1] AS page, count(*) AS hits,
       count(DISTINCT ip) AS visitors, count(DISTINCT user_id) AS users
FROM ({_ACCESS}) WHERE valid GROUP BY 1, 2
"""

TEXT_LINES_SQL ="SELECT line FROM text_lines"

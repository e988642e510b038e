"""Jobs over the target database's request log.

The log records every statement the replication writer and the monitors sent:
stage creation, bulk inserts into stages, merges, stage clears, key-range
reads and row counts.  These jobs rebuild client activity sessions, check that
every filled stage was cleared, and list what one table received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.ordering import gap_sessions, global_row_number
from tablesync.plans.tables import read_table

# Idle time after which a client's next request starts a new activity session.
SESSION_GAP_SECONDS = 30 * 60
# A stage table name: letters, digits, underscores and dots ending in _stage_<n>.
STAGE_NAME = r"(?<![A-Za-z0-9_.])[A-Za-z0-9_.]*_stage_[0-9]+(?![A-Za-z0-9_.])"
# The monitor's own row-count statement, left out of table activity.
MONITOR_COUNT = "SELECT COUNT(*) FROM app.orders_target"

# Reference SQL (DuckDB) for activity sessions.
REQUEST_SESSIONS_SQL = """
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY session_id ORDER BY ts, req_id) IS NULL
    OR ts - lag(ts) OVER (PARTITION BY session_id ORDER BY ts, req_id) > INTERVAL 30 MINUTE
    THEN 1 ELSE 0 END AS s FROM request_log),
n AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY ts, req_id) AS k FROM g)
SELECT session_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
  count(*) FILTER (WHERE NOT success) AS failed
FROM n GROUP BY session_id, k
"""

# Reference SQL (DuckDB) for the stage lifecycle.
STAGE_LIFECYCLE_SQL = r"""
WITH r AS (SELECT req_id, ts, request, upper(ltrim(request)) AS u FROM request_log WHERE success),
m AS (SELECT r.*, unnest(regexp_extract_all(request, '[A-Za-z0-9_.]*_stage_[0-9]+')) AS raw FROM r),
names AS (SELECT DISTINCT raw AS stage_name FROM m
  WHERE regexp_full_match(raw, '[A-Za-z0-9_.]*_stage_[0-9]+')),
ev AS (
  SELECT n.stage_name, r.req_id, r.ts,
    starts_with(r.u, 'CREATE') AND regexp_extract(r.request, '[A-Za-z0-9_.]*_stage_[0-9]+') = n.stage_name AS is_create,
    regexp_matches(r.request, '^\s*(?i:insert)\s+(?i:into)\s+' || replace(n.stage_name, '.', '\.') || '([^A-Za-z0-9_.]|$)') AS is_insert,
    starts_with(r.u, 'MERGE') AS is_merge,
    regexp_matches(r.request, '^\s*(?i:delete)\s+(?i:from)\s+' || replace(n.stage_name, '.', '\.') || '([^A-Za-z0-9_.]|$)') AS is_clear
  FROM names n JOIN r ON list_contains(regexp_extract_all(r.request, '[A-Za-z0-9_.]*_stage_[0-9]+'), n.stage_name))
SELECT stage_name, count(*) FILTER (WHERE is_create) AS creates, count(*) FILTER (WHERE is_insert) AS inserts,
  count(*) FILTER (WHERE is_merge) AS merges, count(*) FILTER (WHERE is_clear) AS clears,
  coalesce(max((ts, req_id)) FILTER (WHERE is_insert) > max((ts, req_id)) FILTER (WHERE is_clear),
           count(*) FILTER (WHERE is_insert) > 0) AS left_behind
FROM ev GROUP BY stage_name
"""

# Reference SQL (DuckDB) for the activity of the order target.
TARGET_ACTIVITY_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, req_id) AS pos, req_id, ts, user_name, request FROM request_log
WHERE ts >= TIMESTAMP '2026-05-02 00:00:00' AND ts < TIMESTAMP '2026-05-04 00:00:00'
  AND contains(request, 'orders_target') AND request <> '{MONITOR_COUNT}'
"""


def request_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per client session, split where the client idled over 30 minutes."""
    log = read_table(spark, folder, "request_log").select("req_id", "ts", "session_id", "success")
    tagged = gap_sessions(log, "session_id", "ts", "req_id", SESSION_GAP_SECONDS)
    return tagged.groupBy("session_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("requests"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
    )


def _statement_target(keyword_pattern: str) -> F.Column:
    """The stage named right after a leading statement keyword, else empty."""
    return F.regexp_extract(
        F.col("request"), rf"^\s*{keyword_pattern}\s+([A-Za-z0-9_.]*_stage_[0-9]+)(?![A-Za-z0-9_.])", 1
    )


def stage_lifecycle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage table: creates, inserts, merges, clears, and whether it was left filled."""
    log = read_table(spark, folder, "request_log").where(F.col("success"))
    head = F.upper(F.ltrim(F.col("request")))
    mentions = log.select(
        "req_id",
        "ts",
        "request",
        head.alias("_head"),
        F.array_distinct(F.regexp_extract_all(F.col("request"), F.lit(STAGE_NAME), 0)).alias("_names"),
        F.regexp_extract(F.col("request"), STAGE_NAME, 0).alias("_first"),
        _statement_target("(?i:insert)\\s+(?i:into)").alias("_insert_into"),
        _statement_target("(?i:delete)\\s+(?i:from)").alias("_delete_from"),
    ).select("*", F.explode("_names").alias("stage_name"))
    name = F.col("stage_name")
    is_create = F.col("_head").startswith("CREATE") & (F.col("_first") == name)
    is_insert = F.col("_insert_into") == name
    is_merge = F.col("_head").startswith("MERGE")
    is_clear = F.col("_delete_from") == name
    when_ = F.struct("ts", "req_id")
    per_stage = mentions.groupBy("stage_name").agg(
        F.count(F.when(is_create, 1)).alias("creates"),
        F.count(F.when(is_insert, 1)).alias("inserts"),
        F.count(F.when(is_merge, 1)).alias("merges"),
        F.count(F.when(is_clear, 1)).alias("clears"),
        F.max(F.when(is_insert, when_)).alias("_last_insert"),
        F.max(F.when(is_clear, when_)).alias("_last_clear"),
    )
    left = F.col("_last_insert").isNotNull() & (
        F.col("_last_clear").isNull() | (F.col("_last_insert") > F.col("_last_clear"))
    )
    return per_stage.select(
        "stage_name", "creates", "inserts", "merges", "clears", left.alias("left_behind")
    )


def target_activity(
    spark: SparkSession,
    folder: str,
    table: str = "orders_target",
    start: dt.datetime = dt.datetime(2026, 5, 2),
    end: dt.datetime = dt.datetime(2026, 5, 4),
) -> DataFrame:
    """Statements naming ``table`` in ``[start, end)``, numbered in time order.

    The monitor's exact row-count statement is left out.  Numbering runs per
    minute of ``ts`` with offsets from a per-minute count, so no single task
    sorts the whole window.
    """
    log = read_table(spark, folder, "request_log")
    ts = F.col("ts")
    kept = log.where(
        (ts >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (ts < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
        & F.col("request").contains(table)
        & (F.col("request") != MONITOR_COUNT)
    ).select("req_id", "ts", "user_name", "request")
    numbered = global_row_number(kept, F.date_trunc("minute", ts), [ts, F.col("req_id")])
    return numbered.select(F.col("pos").cast("bigint"), "req_id", "ts", "user_name", "request")


def statement_kind(request: F.Column) -> F.Column:
    """The kind of a statement, read from its leading keywords whatever their case and spacing."""
    head = F.upper(F.trim(F.regexp_replace(request, r"\s+", " ")))
    names_stage = request.rlike(STAGE_NAME)
    return (
        F.when(head.startswith("MERGE"), F.lit("merge"))
        .when(head.startswith("INSERT") & names_stage, F.lit("stage_insert"))
        .when(head.startswith("INSERT"), F.lit("insert"))
        .when(head.startswith("DELETE") & names_stage, F.lit("stage_clear"))
        .when(head.startswith("DELETE"), F.lit("delete"))
        .when(head.startswith("CREATE"), F.lit("create"))
        .when(head.rlike(r"^SELECT COUNT\(\*\) FROM [^ ]+$"), F.lit("row_count"))
        .when(head.startswith("SELECT"), F.lit("read"))
        .otherwise(F.lit("other"))
    )


def request_latency_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures and approximate latency quantiles per statement kind.

    Quantiles come from Spark's mergeable quantile summary (rank error at
    most 0.01% of a kind's timed requests); requests without a duration
    count but are not timed.
    """
    log = read_table(spark, folder, "request_log")
    q = F.percentile_approx("duration_us", [0.5, 0.95], 10_000)
    return (
        log.groupBy(statement_kind(F.col("request")).alias("kind"))
        .agg(
            F.count("*").alias("requests"),
            F.count(F.when(~F.col("success"), 1)).alias("failed"),
            q.alias("_q"),
            F.max("duration_us").alias("max_us"),
        )
        .select(
            "kind", "requests", "failed",
            F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"), "max_us",
        )
    )

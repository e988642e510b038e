"""Monitoring jobs over the change feed: delivery, lag, skew and daily state.

Every job reads the landed change log, where a redelivered micro-batch repeats
its rows exactly; a change is identified by its log position ``_seq``.  Jobs
aggregate with map-side combining (counts, sums, maxima, sketches) so that a
hot key or a large batch is reduced in every input partition before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.times import seconds_between, utc_date, utc_hour_start
from tablesync.operators import changes as ch
from tablesync.operators import merge
from tablesync.operators.sketches import frequent_items
from tablesync.plans.tables import ORDER_KEY, change_log, read_table, snapshot_orders
from tablesync.session import new_table_path
from tablesync.streaming.replicate import land_in_order, landed_files
from tablesync.streaming.windowed import hourly_change_counts

_VALID = "order_id IS NOT NULL AND _op IN ('r', 'c', 'u', 'd')"
# A delivery is late when it arrives more than this many seconds after commit.
LATE_AFTER_SECONDS = 60
# Counters per task for the heavy-hitter summary: the overcount is below N / 2001.
HEAVY_HITTER_COUNTERS = 2000

# Reference SQL (DuckDB) for overtaken changes.
LATE_CHANGE_SQL = f"""
WITH v AS (SELECT DISTINCT order_id, _seq, batch_id FROM change_log WHERE {_VALID})
SELECT a.order_id, a._seq, a.batch_id, max(b._seq) AS newer_seq
FROM v a JOIN v b ON a.order_id = b.order_id AND b._seq > a._seq AND b.batch_id < a.batch_id
GROUP BY a.order_id, a._seq, a.batch_id
"""

# Reference SQL (DuckDB) for the batch ledger.
BATCH_LEDGER_SQL = """
SELECT batch_id, count(*) // count(DISTINCT _seq) AS deliveries, count(DISTINCT _seq) AS n_rows,
  min(_seq) AS min_seq, max(_seq) AS max_seq, min(ingested_at) AS first_ingested,
  max(ingested_at) AS last_ingested
FROM change_log GROUP BY batch_id
"""

# Reference SQL (DuckDB) for hourly change counts per operation.
CHANGE_RATE_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, committed_at) AS window_start, _op AS op, count(*) AS changes
FROM (SELECT DISTINCT _seq, _op, committed_at FROM change_log WHERE {_VALID})
GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for hourly delivery lag.
INGEST_LAG_SQL = """
WITH e AS (SELECT DISTINCT _seq, committed_at,
  (epoch_us(ingested_at) - epoch_us(committed_at)) / 1e6 AS lag FROM change_log)
SELECT time_bucket(INTERVAL 1 HOUR, committed_at) AS window_start, count(*) AS changes,
  avg(lag) AS avg_lag_s, max(lag) AS max_lag_s, count(*) FILTER (WHERE lag > 60) AS late
FROM e GROUP BY 1
"""

# Reference SQL (DuckDB) for keys holding at least one percent of the changes.
HOT_KEYS_SQL = f"""
WITH v AS (SELECT DISTINCT _seq, order_id FROM change_log WHERE {_VALID})
SELECT order_id, count(*) AS changes, count(*) / (SELECT count(*) FROM v) AS share
FROM v GROUP BY order_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)
"""

# Reference SQL (DuckDB) for the per-operation summary.
CHANGE_SUMMARY_SQL = f"""
SELECT CASE WHEN coalesce({_VALID}, false) THEN _op ELSE 'invalid' END AS op,
  count(*) AS changes, count(DISTINCT order_id) AS keys
FROM (SELECT DISTINCT _seq, _op, order_id FROM change_log) GROUP BY 1
"""

# Reference SQL (DuckDB) for the end-of-day row counts and key sums.
DAILY_CHECKPOINTS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-05-01', DATE '2026-05-08', INTERVAL 1 DAY) t(d)),
latest AS (
  SELECT day, order_id, _op FROM days, change_log
  WHERE {_VALID} AND committed_at < CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY _seq DESC) = 1),
state AS (
  SELECT d.day, s.order_id FROM days d, src_orders s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = d.day AND l.order_id = s.order_id)
  UNION ALL SELECT day, order_id FROM latest WHERE _op <> 'd')
SELECT day, count(*) AS n_rows, sum(order_id)::BIGINT AS key_sum FROM state GROUP BY day
"""

# Reference SQL (DuckDB) for the surviving latest event per user.
EVENTS_AS_CHANGES_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM (SELECT DISTINCT * FROM events)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC NULLS LAST,
  ts DESC NULLS LAST, value DESC NULLS LAST, event_type DESC NULLS LAST, props DESC NULLS LAST) = 1
  AND event_type IS DISTINCT FROM 'error'
"""


def _distinct_valid(log: DataFrame, *cols: str) -> DataFrame:
    """Valid changes, each ``_seq`` once, with the given columns."""
    return ch.valid_changes(log, ORDER_KEY).select("_seq", *cols).dropDuplicates(["_seq"])


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered after a newer change of the same key had already arrived.

    The change log is first reduced to the greatest ``_seq`` per (key, batch),
    so the per-key running maximum runs over one row per batch the key appears
    in rather than over every change of a hot key.
    """
    changes = _distinct_valid(change_log(spark, folder), ORDER_KEY, "batch_id")
    per_batch = changes.groupBy(ORDER_KEY, "batch_id").agg(F.max("_seq").alias("_batch_max"))
    earlier = Window.partitionBy(ORDER_KEY).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_batch.select(
        ORDER_KEY, "batch_id", F.max("_batch_max").over(earlier).alias("newer_seq")
    ).where(F.col("newer_seq").isNotNull())
    return (
        changes.join(prefix, [ORDER_KEY, "batch_id"])
        .where(F.col("newer_seq") > F.col("_seq"))
        .select(ORDER_KEY, "_seq", "batch_id", "newer_seq")
    )


def batch_commit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered batch: deliveries, distinct rows, log positions, arrival span."""
    log = change_log(spark, folder).select("batch_id", "_seq", "ingested_at")
    per_seq = log.groupBy("batch_id", "_seq").agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_in"),
        F.max("ingested_at").alias("last_in"),
    )
    return per_seq.groupBy("batch_id").agg(
        F.floor(F.sum("copies") / F.count("*")).cast("bigint").alias("deliveries"),
        F.count("*").alias("n_rows"),
        F.min("_seq").alias("min_seq"),
        F.max("_seq").alias("max_seq"),
        F.min("first_in").alias("first_ingested"),
        F.max("last_in").alias("last_ingested"),
    )


def change_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid changes per operation and UTC hour of commit time, read as a stream.

    The landed log is laid out as a file stream sees it.  Every change counts
    once in the hour of its commit, however late it arrives.
    """
    log = change_log(spark, folder)
    landed = new_table_path(spark, "landed_changes")
    land_in_order(log, landed, landed_files(spark))
    out = new_table_path(spark, "change_rate")
    return hourly_change_counts(spark, landed, log.schema, out, ORDER_KEY)


def change_rate_by_hour_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts computed in one batch aggregate."""
    changes = _distinct_valid(change_log(spark, folder), "_op", "committed_at")
    return changes.groupBy(
        utc_hour_start(F.col("committed_at")).alias("window_start"), F.col("_op").alias("op")
    ).agg(F.count("*").alias("changes"))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    log = change_log(spark, folder).select("_seq", "committed_at", "ingested_at")
    return log.dropDuplicates(["_seq"]).withColumn(
        "lag", seconds_between(F.col("committed_at"), F.col("ingested_at"))
    )


def ingest_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per UTC hour of commit time, with late arrivals counted."""
    return _lags(spark, folder).groupBy(
        utc_hour_start(F.col("committed_at")).alias("window_start")
    ).agg(
        F.count("*").alias("changes"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
    )


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delay per UTC day of commit.

    ``percentile_approx`` keeps a mergeable quantile summary per group; an
    accuracy of 10,000 bounds the rank error by 0.01% of the day's entries.
    """
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10_000)
    return (
        _lags(spark, folder)
        .groupBy(utc_date(F.col("committed_at")).alias("day"))
        .agg(F.count("*").alias("changes"), q.alias("_q"))
        .select(
            "day",
            "changes",
            F.col("_q")[0].alias("p50_lag_s"),
            F.col("_q")[1].alias("p95_lag_s"),
            F.col("_q")[2].alias("p99_lag_s"),
        )
    )


def hot_keys(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Keys receiving at least ``min_share`` of all distinct valid changes."""
    changes = _distinct_valid(change_log(spark, folder), ORDER_KEY)
    total = changes.agg(F.count("*").alias("n")).select("n").scalar()
    per_key = changes.groupBy(ORDER_KEY).agg(F.count("*").alias("changes"))
    return per_key.select(
        ORDER_KEY, "changes", (F.col("changes") / total).alias("share")
    ).where(F.col("share") >= min_share)


def heavy_hitter_keys(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most-changed keys from a bounded-memory summary, estimates never below the truth."""
    changes = _distinct_valid(change_log(spark, folder), ORDER_KEY)
    found = frequent_items(changes, ORDER_KEY, HEAVY_HITTER_COUNTERS, top)
    return found.select(ORDER_KEY, F.col("est_count").alias("est_changes"))


def distinct_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct changed orders per UTC day of commit (HyperLogLog++, 1% error)."""
    changes = _distinct_valid(change_log(spark, folder), ORDER_KEY, "committed_at")
    return changes.groupBy(utc_date(F.col("committed_at")).alias("day")).agg(
        F.approx_count_distinct(ORDER_KEY, 0.01).alias("est_keys")
    )


def change_summary_by_op(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and distinct keys per operation, invalid rows in their own class."""
    log = change_log(spark, folder).select("_seq", "_op", ORDER_KEY).dropDuplicates(["_seq"])
    op = F.when(ch.is_valid_change(ORDER_KEY), F.col("_op")).otherwise(F.lit("invalid"))
    return log.groupBy(op.alias("op")).agg(
        F.count("*").alias("changes"), F.countDistinct(ORDER_KEY).alias("keys")
    )


def daily_state_checkpoints(
    spark: SparkSession,
    folder: str,
    first: dt.date = dt.date(2026, 5, 1),
    last: dt.date = dt.date(2026, 5, 7),
) -> DataFrame:
    """Row count and key sum of the table at the end of each UTC day, in one pass.

    Each valid change counts towards every checkpoint at or after its commit
    day; per (key, checkpoint) the change with the highest ``_seq`` decides.
    A checkpoint's table is the snapshot, less its changed keys, plus the keys
    whose deciding change is not a delete, so only changed keys are shuffled.
    """
    log = ch.valid_changes(change_log(spark, folder), ORDER_KEY)
    first_day = F.greatest(utc_date(F.col("committed_at")), F.lit(first))
    per_day = log.where(utc_date(F.col("committed_at")) <= F.lit(last)).select(
        ORDER_KEY,
        F.explode(F.sequence(first_day, F.lit(last))).alias("day"),
        F.struct("_seq", "_op").alias("_c"),
    )
    decided = per_day.groupBy(ORDER_KEY, "day").agg(F.max("_c")["_op"].alias("_op"))
    snap_keys = snapshot_orders(spark, folder).select(ORDER_KEY).withColumn("_in_snap", F.lit(1))
    delta = decided.join(snap_keys, ORDER_KEY, "left").select(
        "day",
        ORDER_KEY,
        ((F.col("_op") != "d").cast("int") - F.coalesce(F.col("_in_snap"), F.lit(0))).alias("_d"),
    )
    base = snap_keys.agg(F.count("*").alias("n"), F.sum(ORDER_KEY).alias("s"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    moved = delta.groupBy("day").agg(
        F.sum("_d").alias("dn"), F.sum(F.col("_d") * F.col(ORDER_KEY)).alias("ds")
    )
    return days.join(moved, "day", "left").select(
        "day",
        (base.select("n").scalar() + F.coalesce(F.col("dn"), F.lit(0))).cast("bigint").alias("n_rows"),
        (F.coalesce(base.select("s").scalar(), F.lit(0)) + F.coalesce(F.col("ds"), F.lit(0)))
        .cast("bigint")
        .alias("key_sum"),
    )


def events_as_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The events table applied as a change log keyed by user: errors delete."""
    events = read_table(spark, folder, "events").where(F.col("user_id").isNotNull())
    latest = merge.latest_by_key(
        events, "user_id", ["event_id", "ts", "value", "event_type", "props"]
    )
    return latest.where(~F.coalesce(F.col("event_type") == "error", F.lit(False))).select(
        "user_id", "event_id", "ts", "event_type", "value", "props"
    )

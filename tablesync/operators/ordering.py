"""Order-dependent operators that stay parallel on large or skewed inputs.

A window over a whole table, or over one very busy key, runs in one task.
These operators split the order into time buckets: the work inside a bucket is
a window over that bucket alone, and only one row per bucket crosses bucket
boundaries, so the single-task part is as small as the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(
    df: DataFrame, bucket: Column, order: Sequence[Column], name: str = "pos"
) -> DataFrame:
    """Number rows from 1 in ``(bucket, *order)`` order without a one-task window.

    ``bucket`` must be monotone in the order (for example the minute of a
    timestamp that leads ``order``).  The per-bucket counts are one row per
    bucket, so they are broadcast to the rows.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_bucket").orderBy(*order)
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_bucket", "_offset")
    )


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    max_gap_seconds: int,
    bucket_unit: str = "hour",
) -> DataFrame:
    """Give each row the start of its activity session within ``key``.

    Rows of a key ordered by ``(ts, tie)`` stay in one session until the gap
    to the previous row exceeds ``max_gap_seconds``.  The previous row and the
    latest session start are found inside each ``(key, time bucket)``; the
    values carried in from earlier buckets come from a window over one row
    per bucket.  A key with a huge share of the rows is thus spread over its
    buckets instead of landing in one task.  Adds ``session_start``.
    """
    b = df.withColumn("_b", F.date_trunc(bucket_unit, F.col(ts)))
    per_bucket = b.groupBy(key, "_b").agg(F.max(ts).alias("_b_last"))
    buckets = Window.partitionBy(key).orderBy("_b")
    carry_prev = per_bucket.select(
        key, "_b", "_b_last", F.lag("_b_last").over(buckets).alias("_prev_bucket_last")
    )
    inside = Window.partitionBy(key, "_b").orderBy(ts, tie)
    gap = F.expr(f"INTERVAL {max_gap_seconds} SECONDS")
    with_prev = b.join(carry_prev, [key, "_b"]).withColumn(
        "_prev", F.coalesce(F.lag(ts).over(inside), F.col("_prev_bucket_last"))
    )
    starts = with_prev.withColumn(
        "_start_ts",
        F.when(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap), F.col(ts)),
    )
    running = Window.partitionBy(key, "_b").orderBy(ts, tie).rowsBetween(
        Window.unboundedPreceding, 0
    )
    starts = starts.withColumn("_local_start", F.max("_start_ts").over(running))
    bucket_starts = starts.groupBy(key, "_b").agg(F.max("_start_ts").alias("_b_start"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_start = bucket_starts.select(
        key, "_b", F.max("_b_start").over(earlier).alias("_carry_start")
    )
    return (
        starts.join(carry_start, [key, "_b"])
        .withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carry_start")))
        .drop("_b", "_b_last", "_prev_bucket_last", "_prev", "_start_ts", "_local_start", "_carry_start")
    )

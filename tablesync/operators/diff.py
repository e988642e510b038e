"""Compare a keyed source table with its replicated target.

The comparison is one full outer join on the key followed by an aggregate on
the same key, so Spark shuffles each side once and reuses that partitioning
for the aggregate.  Column values compare null-safely: two nulls are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = ("missing", "extra", "changed", "equal")


def diff_by_key(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Label every key as missing, extra, changed or equal.

    ``source`` holds one row per key; ``target`` may hold several.  A key is
    ``equal`` when every target row equals the source row in ``columns``,
    ``changed`` when any differs, ``missing`` when only the source has it and
    ``extra`` when only the target has it.  Returns ``(key, status,
    target_rows)`` and, per column, a ``_diff_<column>`` flag that is true when
    some target row differs there.
    """
    src = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn(
        "_s", F.lit(True)
    )
    tgt = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in columns]).withColumn(
        "_t", F.lit(True)
    )
    joined = src.join(tgt, key, "full_outer")
    both = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    per_col = {
        c: F.max((both & ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))).cast("int")) == 1
        for c in columns
    }
    agg = joined.groupBy(key).agg(
        F.max(F.col("_s").isNotNull()).alias("_has_s"),
        F.count("_t").alias("target_rows"),
        *[flag.alias(f"_diff_{c}") for c, flag in per_col.items()],
    )
    any_diff = F.lit(False)
    for c in columns:
        any_diff = any_diff | F.col(f"_diff_{c}")
    status = (
        F.when(F.col("target_rows") == 0, F.lit("missing"))
        .when(~F.col("_has_s"), F.lit("extra"))
        .when(any_diff, F.lit("changed"))
        .otherwise(F.lit("equal"))
    )
    return agg.select(
        key, status.alias("status"), "target_rows", *[f"_diff_{c}" for c in columns]
    )


def status_counts(diff: DataFrame) -> DataFrame:
    """Keys per status, every status present (zero when none)."""
    spark = diff.sparkSession
    all_statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counts = diff.groupBy("status").agg(F.count("*").alias("keys"))
    return all_statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys")
    )


def column_counts(diff: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, how many keys present on both sides differ there."""
    sums = diff.agg(
        *[F.count(F.when(F.col(f"_diff_{c}"), 1)).alias(c) for c in columns]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return sums.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, differing_keys)")

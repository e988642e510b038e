"""Bounded-memory summaries of a key column.

The frequent-items summary keeps at most ``counters`` keys per task, in the
manner of Misra and Gries: when more keys are seen, every counter is lowered by
the same amount and the keys that reach zero are dropped.  Summaries of
different tasks merge by adding counters and pruning again, so one pass over a
partitioned table with any number of tasks keeps the same guarantee: for every
key, ``count - decrement <= kept <= count``, with ``decrement <= N / (counters + 1)``.
Reporting ``kept + decrement`` gives an estimate that never undercounts and
overcounts by at most ``N / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.session import materialize

# Marker row carrying a task's total decrement instead of a key's counter.
_DECREMENT_ROW = "decrement"


def _prune(counts: pd.Series, counters: int) -> tuple[pd.Series, int]:
    """Keep at most ``counters`` positive counters; return them and the amount subtracted."""
    if len(counts) <= counters:
        return counts, 0
    cut = int(counts.nlargest(counters + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def _summarise(counters: int, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            seen = batch[key].value_counts()
            summary = summary.add(seen, fill_value=0).astype("int64")
            summary, cut = _prune(summary, counters)
            decrement += cut
        rows = pd.DataFrame(
            {"kind": "counter", "item": summary.index.astype("int64"), "n": summary.values}
        )
        marker = pd.DataFrame({"kind": [_DECREMENT_ROW], "item": [0], "n": [decrement]})
        yield pd.concat([rows, marker], ignore_index=True).astype(
            {"item": "int64", "n": "int64"}
        )

    return run


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("item", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def frequent_items(
    df: DataFrame, key: str, counters: int, top: int
) -> DataFrame:
    """Estimate the ``top`` most frequent non-null values of an integer ``key``.

    Returns ``(key, est_count)``: every value whose count exceeds
    ``N / (counters + 1)`` is kept by the summary, and each estimate lies
    between the true count and the true count plus that bound.  Each task
    holds at most ``counters`` counters plus one input batch; the merge sees
    at most ``counters`` rows per task.
    """
    # The per-task summaries are written once, so the steps below read a
    # small table instead of running the summary again for each of them.
    local = materialize(
        df.select(key).where(F.col(key).isNotNull()).mapInPandas(
            _summarise(counters, key), _SUMMARY_SCHEMA
        ),
        "frequent_items",
    )
    task_decrement = local.where(F.col("kind") == _DECREMENT_ROW).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    merged = (
        local.where(F.col("kind") == "counter")
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
    )
    # Pruning the merged summary lowers every counter by the (counters+1)-th
    # largest value; that amount joins the decrement of every key.
    ranked = merged.orderBy(F.col("n").desc(), F.col("item")).limit(counters + 1)
    cut = ranked.agg(
        F.when(F.count("*") > counters, F.min("n")).otherwise(F.lit(0)).alias("cut")
    )
    decrement = task_decrement.select("n").scalar() + cut.select("cut").scalar()
    kept = ranked.withColumn("n", F.col("n") - cut.select("cut").scalar()).where(F.col("n") > 0)
    return (
        kept.select(F.col("item").alias(key), (F.col("n") + decrement).alias("est_count"))
        .orderBy(F.col("est_count").desc(), F.col(key))
        .limit(top)
    )

"""Parallel reads of a table split into ranges of a numeric key.

A database table is read with Spark's JDBC source in ``num_ranges`` ranges
of ``column`` between ``lower`` and ``upper``; the bounds only shape the
ranges, so rows outside them and rows with a null key are still read, in the
first and last range.  :func:`range_scan` applies the same split to a table
that is already a DataFrame (a Parquet folder): each range is a filter that
reaches the scan, so files and row groups outside it are skipped by their
statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[Column]:
    """Predicates that split every value of ``column`` (nulls included) into ranges.

    The first range takes everything below its upper edge and the nulls, the
    last everything from its lower edge up; the ranges are disjoint and cover
    all rows.
    """
    if num_ranges < 1:
        raise ValueError("num_ranges must be at least 1")
    c = F.col(column)
    if num_ranges == 1 or upper - lower < num_ranges:
        return [F.lit(True)]
    stride = (upper - lower) // num_ranges
    edges = [lower + i * stride for i in range(1, num_ranges)]
    preds = [(c < edges[0]) | c.isNull()]
    for lo, hi in zip(edges, edges[1:]):
        preds.append((c >= lo) & (c < hi))
    preds.append(c >= edges[-1])
    return preds


def range_scan(df: DataFrame, column: str, lower: int, upper: int, num_ranges: int) -> DataFrame:
    """Read ``df`` as the union of its key ranges: every row exactly once."""
    parts = [df.where(p) for p in range_predicates(column, lower, upper, num_ranges)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_range_read(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_ranges: int,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel key ranges with Spark's JDBC source."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", num_ranges)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()

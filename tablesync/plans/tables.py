"""Loading the replication tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``.  The readers return lazy
DataFrames so that filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_KEY = "order_id"
# Payload columns of the order table, in source order.
ORDER_COLUMNS = [
    "order_id", "source_id", "cust_name", "f_amount", "d_amount", "de_amount",
    "b_vip", "priority_code", "store_code", "qty", "big_ref", "d_create",
    "t_create", "dt_create", "bin_photo", "tags",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def snapshot_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The source order table at the snapshot cut, payload columns only."""
    return read_table(spark, folder, "src_orders").select(*ORDER_COLUMNS)


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The landed change feed over the order table."""
    return read_table(spark, folder, "change_log")

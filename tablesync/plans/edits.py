"""Row edits and key repair on the replicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.plans.tables import ORDER_KEY, read_table

# Reference SQL (DuckDB) for the name rewrite in a key range.
MARK_MODIFIED_SQL = """
SELECT order_id, CASE WHEN order_id > 100 AND order_id <= 150
  THEN cust_name || '-modified' ELSE cust_name END AS cust_name
FROM src_orders
"""

# Reference SQL (DuckDB) for the predicate delete.
DROP_LARGE_VIP_SQL = """
SELECT order_id, qty, b_vip FROM src_orders WHERE NOT coalesce(qty > 40 AND b_vip, false)
"""

# Reference SQL (DuckDB) for the composite-key deduplication.
DEDUPE_LINEITEM_SQL = """
SELECT * FROM lineitem
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY
  l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST,
  l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST,
  l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST) = 1
"""


def mark_modified_names(
    spark: SparkSession, folder: str, lo: int = 100, hi: int = 150
) -> DataFrame:
    """Append ``-modified`` to customer names of orders with ``lo < order_id <= hi``."""
    orders = read_table(spark, folder, "src_orders").select(ORDER_KEY, "cust_name")
    in_range = (F.col(ORDER_KEY) > lo) & (F.col(ORDER_KEY) <= hi)
    return merge.update_where(
        orders, in_range, {"cust_name": F.concat(F.col("cust_name"), F.lit("-modified"))}
    )


def drop_large_vip_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Remove VIP orders with more than 40 items; unknown rows stay."""
    orders = read_table(spark, folder, "src_orders").select(ORDER_KEY, "qty", "b_vip")
    return merge.delete_where(orders, (F.col("qty") > 40) & F.col("b_vip"))


def rekey_target(spark: SparkSession, folder: str) -> DataFrame:
    """One target row per order: the most recently synced one."""
    target = read_table(spark, folder, "tgt_orders")
    return merge.latest_by_key(target, ORDER_KEY, "synced_at")


def dedupe_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """One line item per (order, line number), the greatest by the other columns."""
    lines = read_table(spark, folder, "lineitem")
    return merge.dedupe_by_key(lines, ["l_orderkey", "l_linenumber"])

"""Jobs that check a replicated target against its source.

They answer: is every key there, is every value right, how big is the gap, and
what does a person see at either end of the key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators import diff
from tablesync.plans import changes, conform
from tablesync.plans.tables import ORDER_KEY, read_table
from tablesync.sources.ranges import range_scan

# Columns that source and target hold in the same type.
COMPARED_COLUMNS = [
    "cust_name", "d_amount", "b_vip", "big_ref", "d_create", "t_create", "dt_create",
    "bin_photo", "tags",
]
_CMP = " AND ".join(f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in COMPARED_COLUMNS)

# Reference SQL (DuckDB) for the key-by-key comparison.
TABLE_DIFF_SQL = f"""
SELECT coalesce(s.order_id, t.order_id) AS order_id,
  CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra'
       WHEN bool_and({_CMP}) THEN 'equal' ELSE 'changed' END AS status,
  count(t.order_id) AS target_rows
FROM src_orders s FULL OUTER JOIN tgt_orders t ON s.order_id = t.order_id
GROUP BY coalesce(s.order_id, t.order_id), s.order_id IS NULL, t.order_id IS NULL
"""

# Reference SQL (DuckDB) for differing keys per column.
COLUMN_DIFF_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT s.order_id) FILTER "
    f"(WHERE t.{c} IS DISTINCT FROM s.{c}) AS differing_keys "
    "FROM src_orders s JOIN tgt_orders t ON s.order_id = t.order_id"
    for c in COMPARED_COLUMNS
)

# Reference SQL (DuckDB) for the row-count gap.
REPLICATION_GAP_SQL = """
SELECT (SELECT count(*) FROM src_orders) AS source_rows, (SELECT count(*) FROM tgt_orders) AS target_rows,
  (SELECT count(*) FROM src_orders) - (SELECT count(*) FROM tgt_orders) AS gap
"""

# Reference SQL (DuckDB) for the row count of each replication table.
ROW_COUNTS_SQL = """
SELECT 'src_orders' AS table_name, count(*) AS n_rows FROM src_orders
UNION ALL SELECT 'tgt_orders', count(*) FROM tgt_orders
UNION ALL SELECT 'change_log', count(*) FROM change_log
UNION ALL SELECT 'change_envelopes', count(*) FROM change_envelopes
"""

# Reference SQL (DuckDB) for keys per difference class after the change log.
RECONCILE_SQL = f"""
WITH expected AS ({changes.CURRENT_ORDERS_SQL}),
d AS (
  SELECT CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra'
       WHEN bool_and({_CMP}) THEN 'equal' ELSE 'changed' END AS status
  FROM expected s FULL OUTER JOIN tgt_orders t ON s.order_id = t.order_id
  GROUP BY coalesce(s.order_id, t.order_id), s.order_id IS NULL, t.order_id IS NULL)
SELECT st.status, count(d.status) AS keys
FROM (VALUES ('missing'), ('extra'), ('changed'), ('equal')) st(status)
LEFT JOIN d ON d.status = st.status GROUP BY st.status
"""

_CMP_COPY = _CMP + " AND t.f_amount IS NOT DISTINCT FROM s.f_amount AND t.de_amount IS NOT DISTINCT FROM s.de_amount"

# Reference SQL (DuckDB) for keys per difference class after the batch copy.
VERIFY_AFTER_COPY_SQL = f"""
WITH s AS ({conform.CONFORMED_ORDERS_SQL}),
t AS ({conform.BATCH_COPY_SQL}),
d AS (
  SELECT CASE WHEN t.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra'
       WHEN bool_and({_CMP_COPY}) THEN 'equal' ELSE 'changed' END AS status
  FROM s FULL OUTER JOIN t ON s.order_id = t.order_id
  GROUP BY coalesce(s.order_id, t.order_id), s.order_id IS NULL, t.order_id IS NULL)
SELECT st.status, count(d.status) AS keys
FROM (VALUES ('missing'), ('extra'), ('changed'), ('equal')) st(status)
LEFT JOIN d ON d.status = st.status GROUP BY st.status
"""

# Reference SQL (DuckDB) for the half-open key range.
KEY_RANGE_SQL = "SELECT * FROM src_orders WHERE order_id > 100 AND order_id <= 200"

# Reference SQL (DuckDB) for the range-split read: the whole table.
PARTITIONED_SCAN_SQL = "SELECT * FROM tgt_orders"


def _diff(spark: SparkSession, folder: str, source: DataFrame) -> DataFrame:
    target = read_table(spark, folder, "tgt_orders")
    return diff.diff_by_key(source, target, ORDER_KEY, COMPARED_COLUMNS)


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of source and target labelled missing, extra, changed or equal."""
    d = _diff(spark, folder, read_table(spark, folder, "src_orders"))
    return d.select(ORDER_KEY, "status", "target_rows")


def column_diff_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared column, the keys on both sides whose values differ there."""
    d = _diff(spark, folder, read_table(spark, folder, "src_orders"))
    return diff.column_counts(d, COMPARED_COLUMNS)


def replication_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, target rows and the difference."""
    src = read_table(spark, folder, "src_orders").agg(F.count("*").alias("n"))
    tgt = read_table(spark, folder, "tgt_orders").agg(F.count("*").alias("n"))
    s, t = src.select("n").scalar(), tgt.select("n").scalar()
    return spark.range(1).select(
        s.alias("source_rows"), t.alias("target_rows"), (s - t).alias("gap")
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each replication table, repeats included."""
    names = ["src_orders", "tgt_orders", "change_log", "change_envelopes"]
    counts = [
        read_table(spark, folder, n).agg(F.count("*").alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reconcile_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per difference class between the target and the state the log implies."""
    expected = changes.current_orders(spark, folder)
    return diff.status_counts(_diff(spark, folder, expected))


def verify_after_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch copy, then compare the conformed source with the written target."""
    written = conform.batch_copy_orders(spark, folder)
    accepted, _ = conform.conform_split(spark, folder)
    cols = COMPARED_COLUMNS + ["f_amount", "de_amount"]
    return diff.status_counts(diff.diff_by_key(accepted, written, ORDER_KEY, cols))


def key_range_filter(spark: SparkSession, folder: str, lo: int = 100, hi: int = 200) -> DataFrame:
    """Source rows with ``lo < order_id <= hi``; the bounds reach the Parquet scan."""
    src = read_table(spark, folder, "src_orders")
    return src.where((F.col(ORDER_KEY) > lo) & (F.col(ORDER_KEY) <= hi))


def limit_scan(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """At most ``n`` target rows, whichever the scan yields first."""
    return read_table(spark, folder, "tgt_orders").select(ORDER_KEY, "cust_name", "synced_at").limit(n)


def top_k_both_sides(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the greatest keys on each side, numbered from 1.

    Each side is a top-k (kept per partition, then merged), so only ``2k``
    rows meet in the final numbering.
    """
    sides = []
    for side, table in (("source", "src_orders"), ("target", "tgt_orders")):
        top = (
            read_table(spark, folder, table)
            .select(ORDER_KEY, "cust_name")
            .orderBy(F.col(ORDER_KEY).desc())
            .limit(k)
            .withColumn("side", F.lit(side))
        )
        sides.append(top)
    both = sides[0].unionByName(sides[1])
    pos = F.row_number().over(Window.partitionBy("side").orderBy(F.col(ORDER_KEY).desc()))
    return both.select("side", pos.alias("pos"), ORDER_KEY, "cust_name")


def partitioned_table_scan(
    spark: SparkSession, folder: str, ranges: int = 4, lower: int = 1, upper: int = 1_000_000
) -> DataFrame:
    """The whole target read as ``ranges`` key ranges, every row exactly once."""
    return range_scan(read_table(spark, folder, "tgt_orders"), ORDER_KEY, lower, upper, ranges)

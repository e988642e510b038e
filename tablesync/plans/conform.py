"""Jobs that fit the source order table to the target's declared contract.

The target's contract is the ``column_specs`` table: one row per target
column with its declared type, limits, nullability and default.  Every job
checks the contract first, then conforms, copies or loads rows in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions import scalars
from tablesync.operators import merge
from tablesync.operators.conform import (
    REPORT_SCHEMA,
    Contract,
    check_source,
    contract_report,
    fill_defaults,
    narrow,
    split_by_contract,
)
from tablesync.plans.tables import ORDER_KEY, read_table
from tablesync.session import materialize, new_table_path
from tablesync.sinks import tables as sinks
from tablesync.sources.delimited import load_key_name_amount

# Rows per write batch and number of writers for clustered target writes.
WRITE_BATCH_ROWS = 10_000
WRITERS = 8

#: The target's declared columns, in order.
TARGET_COLUMNS = [
    "order_id", "cust_name", "f_amount", "d_amount", "de_amount", "b_vip", "priority_code", "store_code",
    "qty", "big_ref", "d_create", "t_create", "dt_create", "bin_photo", "tags",
]
_TARGET_COLS = ", ".join(TARGET_COLUMNS)

# Reference SQL (DuckDB) for the refusal reasons of each source row.
REASONS_SQL = """
SELECT *, list_filter([
  CASE WHEN order_id IS NULL THEN 'null:order_id' END,
  CASE WHEN order_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'range:order_id' END,
  CASE WHEN length(cust_name) > 50 THEN 'length:cust_name' END,
  CASE WHEN abs(round(de_amount, 4)) >= 10000000000000 THEN 'precision:de_amount' END,
  CASE WHEN priority_code NOT BETWEEN -128 AND 127 THEN 'range:priority_code' END,
  CASE WHEN store_code NOT BETWEEN -32768 AND 32767 THEN 'range:store_code' END,
  CASE WHEN qty IS NULL THEN 'null:qty' END,
  CASE WHEN qty NOT BETWEEN -2147483648 AND 2147483647 THEN 'range:qty' END,
  CASE WHEN abs(f_amount) > 3.4028234663852886e38 THEN 'range:f_amount' END,
  CASE WHEN octet_length(bin_photo) > 2 THEN 'length:bin_photo' END], lambda x: x IS NOT NULL) AS reasons
FROM src_orders
"""

# Reference SQL (DuckDB) for a fitting row's values in the target's types.
TARGET_VALUES_SQL = """order_id, cust_name, CAST(f_amount AS FLOAT) AS f_amount, d_amount,
  CAST(round(de_amount, 4) AS DECIMAL(17,4)) AS de_amount, b_vip,
  CAST(priority_code AS TINYINT) AS priority_code, CAST(store_code AS SMALLINT) AS store_code,
  CAST(qty AS INTEGER) AS qty, big_ref, d_create, t_create, dt_create, bin_photo, tags"""

# Reference SQL (DuckDB) for the source rows that fit the target.
CONFORMED_ORDERS_SQL = f"""
SELECT {TARGET_VALUES_SQL}
FROM ({REASONS_SQL}) WHERE len(reasons) = 0
"""

# Reference SQL (DuckDB) for the refused source rows and their reasons.
QUARANTINED_ORDERS_SQL = f"""
SELECT order_id, reasons FROM ({REASONS_SQL}) WHERE len(reasons) > 0
"""

# Reference SQL (DuckDB) for narrowing by keeping low bits.
NARROW_WRAP_SQL = """
SELECT order_id,
  CAST(((priority_code + 128) % 256 + 256) % 256 - 128 AS TINYINT) AS priority_code,
  CAST(((store_code + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS store_code,
  CAST(((qty::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS qty,
  big_ref,
  CASE WHEN isnan(f_amount) THEN CAST('nan' AS FLOAT)
       WHEN f_amount > 3.4028234663852886e38 THEN CAST('inf' AS FLOAT)
       WHEN f_amount < -3.4028234663852886e38 THEN CAST('-inf' AS FLOAT)
       ELSE CAST(f_amount AS FLOAT) END AS f_amount
FROM src_orders
"""

# Reference SQL (DuckDB) for narrowing with nulls for values that do not fit.
NARROW_TO_NULL_SQL = """
SELECT order_id, TRY_CAST(priority_code AS TINYINT) AS priority_code,
  TRY_CAST(store_code AS SMALLINT) AS store_code, TRY_CAST(qty AS INTEGER) AS qty, big_ref,
  CASE WHEN abs(f_amount) <= 3.4028234663852886e38 THEN CAST(f_amount AS FLOAT) END AS f_amount
FROM src_orders
"""

# Reference SQL (DuckDB) for the demo's key-derived columns.
DEMO_DEFAULTS_SQL = """
SELECT order_id, 'cust-' || order_id AS cust_name,
  CAST(CAST(order_id AS DECIMAL(38,5)) + 0.12345 AS FLOAT) AS f_amount,
  CAST(CAST(order_id AS DECIMAL(38,15)) + 0.123456789012345 AS DOUBLE) AS d_amount,
  CAST(order_id + 0.1234 AS DECIMAL(17,4)) AS de_amount,
  order_id % 2 <> 0 AS b_vip,
  DATE '2006-09-09' + CAST((order_id - 1) % 365 AS INTEGER) AS d_create,
  123456 + ((order_id - 1) % 86400) * 1000000 AS t_create,
  CAST(DATE '2006-09-09' + CAST((order_id - 1) % 365 AS INTEGER) AS TIMESTAMP) + INTERVAL 123456 MICROSECOND AS dt_create,
  unhex(CASE WHEN length(hex(order_id % 365)) % 2 = 1 THEN '0' ELSE '' END || hex(order_id % 365)) AS bin_photo
FROM src_orders
"""

# Reference SQL (DuckDB) for the run of appended keys.
APPEND_KEY_RANGE_SQL = """
SELECT k AS order_id, 'cust-' || k AS cust_name, CAST(NULL AS FLOAT) AS f_amount,
  CAST(NULL AS DOUBLE) AS d_amount, CAST(NULL AS DECIMAL(17,4)) AS de_amount, k % 2 = 1 AS b_vip,
  CAST(0 AS TINYINT) AS priority_code, CAST(NULL AS SMALLINT) AS store_code, 1 AS qty,
  CAST(NULL AS BIGINT) AS big_ref, CAST(NULL AS DATE) AS d_create, CAST(NULL AS BIGINT) AS t_create,
  CAST(NULL AS TIMESTAMP) AS dt_create, CAST(NULL AS BLOB) AS bin_photo, CAST(NULL AS VARCHAR[]) AS tags
FROM (SELECT unnest(range(max(order_id) + 1, max(order_id) + 101)) AS k FROM src_orders)
"""

# Reference SQL (DuckDB) for the keyless append.
APPEND_KEYLESS_SQL = f"""
SELECT {_TARGET_COLS} FROM tgt_orders
UNION ALL
SELECT * FROM ({CONFORMED_ORDERS_SQL})
"""

# Reference SQL (DuckDB) for the batch copy into the keyed target.
BATCH_COPY_SQL = f"""
WITH src AS ({CONFORMED_ORDERS_SQL})
SELECT {_TARGET_COLS} FROM tgt_orders t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.order_id = t.order_id)
UNION ALL
SELECT * FROM src
"""

# Reference SQL (DuckDB) for the hour-shifted time of day.
TIME_OF_DAY_SQL = """
SELECT order_id, (t_create + 3600000000) % 86400000000 AS t_shifted,
  strftime(make_timestamp((t_create + 3600000000) % 86400000000), '%H:%M:%S.%f') AS t_text
FROM src_orders
"""

# Reference SQL (DuckDB) for UTC wall clocks of each source's timestamps.
NORMALIZE_ZONE_SQL = """
SELECT o.order_id, o.source_id,
  CASE WHEN ok AND s.server_zone SIMILAR TO '[+-][0-9]{2}:[0-9]{2}' THEN o.dt_create
         - (CASE WHEN s.server_zone[1] = '-' THEN -1 ELSE 1 END)
           * (CAST(s.server_zone[2:3] AS INTEGER) * INTERVAL 1 HOUR + CAST(s.server_zone[5:6] AS INTEGER) * INTERVAL 1 MINUTE)
       WHEN ok THEN timezone('UTC', timezone(s.server_zone, o.dt_create))::TIMESTAMP END AS dt_utc,
  coalesce(ok, false) AS zone_ok
FROM src_orders o LEFT JOIN (
  SELECT source_id, server_zone,
    regexp_matches(server_zone, '^(UTC|[+-][0-9]{2}:[0-9]{2}|[A-Za-z][A-Za-z_+-]*(/[A-Za-z0-9][A-Za-z0-9_+-]*)+)$') AS ok
  FROM source_systems) s ON o.source_id = s.source_id
"""

# Reference SQL (DuckDB) for tags carried as JSON text.
TAGS_JSON_SQL = """
SELECT order_id, to_json(tags)::VARCHAR AS tags_json, tags AS tags_back FROM src_orders
"""

# Reference SQL (DuckDB) for the vector round trip.
EMBEDDING_ROUNDTRIP_SQL = """
SELECT vec_id, embedding, label FROM embeddings
"""


def order_contract(spark: SparkSession, folder: str) -> Contract:
    """The target's declared contract from ``column_specs``, with the types the target stores."""
    declared = Contract.from_table(read_table(spark, folder, "column_specs"))
    return declared.with_storage(read_table(spark, folder, "tgt_orders").schema)


def conform_split(spark: SparkSession, folder: str, also: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the target's types, rejected rows with reasons).

    The source's own schema is checked first: a missing or incompatible column is refused by name.
    ``also`` names further source columns to keep on accepted rows.
    """
    contract = order_contract(spark, folder)
    src = read_table(spark, folder, "src_orders")
    check_source(contract, src.schema)
    return split_by_contract(src, contract, also=also)


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that fit the target, converted to its types; refusals are written aside."""
    accepted, rejected = conform_split(spark, folder)
    materialize(rejected, "quarantined_orders")
    return accepted


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that break a target limit, with every reason."""
    return conform_split(spark, folder)[1]


def _narrowed(spark: SparkSession, folder: str, policy: str) -> DataFrame:
    src = read_table(spark, folder, "src_orders")
    return src.select(
        ORDER_KEY,
        narrow(F.col("priority_code"), T.ByteType(), policy).alias("priority_code"),
        narrow(F.col("store_code"), T.ShortType(), policy).alias("store_code"),
        narrow(F.col("qty"), T.IntegerType(), policy).alias("qty"),
        F.col("big_ref"),
        narrow(F.col("f_amount"), T.FloatType(), policy).alias("f_amount"),
    )


def narrow_wrap(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow integers to their low bits and floats to infinity when out of range."""
    return _narrowed(spark, folder, "wrap")


def narrow_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Narrow values, turning those that do not fit into nulls."""
    return _narrowed(spark, folder, "null")


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared column: its Spark type, the source's type, narrowing and support."""
    contract = order_contract(spark, folder)
    source = read_table(spark, folder, "src_orders").schema
    return spark.createDataFrame(contract_report(contract, source), REPORT_SCHEMA)


def demo_default_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed column derived from the key alone, as the batch demo fills them."""
    k = F.col(ORDER_KEY)
    day = F.date_add(F.lit("2006-09-09").cast("date"), ((k - 1) % 365).cast("int"))
    return read_table(spark, folder, "src_orders").select(
        k,
        F.concat(F.lit("cust-"), k.cast("string")).alias("cust_name"),
        (k.cast("decimal(25,0)") + F.lit(0.12345).cast("decimal(6,5)")).cast("float").alias("f_amount"),
        (k.cast("decimal(22,0)") + F.lit("0.123456789012345").cast("decimal(16,15)"))
        .cast("double")
        .alias("d_amount"),
        (k.cast("decimal(20,0)") + F.lit("0.1234").cast("decimal(5,4)"))
        .cast("decimal(17,4)")
        .alias("de_amount"),
        ((k % 2) != 0).alias("b_vip"),
        day.alias("d_create"),
        (F.lit(123456) + ((k - 1) % 86400) * scalars.MICROS_PER_SECOND).alias("t_create"),
        F.timestamp_add("MICROSECOND", F.lit(123456), day.cast("timestamp_ntz")).alias("dt_create"),
        scalars.integer_to_bytes(k % 365).alias("bin_photo"),
    )


def append_key_range(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """``n`` new rows after the greatest key, every other column from its default."""
    contract = order_contract(spark, folder)
    top = read_table(spark, folder, "src_orders").agg(F.max(ORDER_KEY).alias("m"))
    keys = top.select(
        F.explode(F.sequence(F.col("m") + 1, F.col("m") + n)).alias(ORDER_KEY)
    )
    return fill_defaults(keys, contract)


def reset_and_load_target(spark: SparkSession, folder: str) -> DataFrame:
    """Empty a target, keep its declared types and load the conformed source."""
    contract = order_contract(spark, folder)
    accepted, rejected = conform_split(spark, folder)
    materialize(rejected, "quarantined_orders")
    path = new_table_path(spark, "orders_target")
    return sinks.reset_and_load(accepted, path, contract.schema(), WRITE_BATCH_ROWS)


def _target_rows(spark: SparkSession, folder: str, contract: Contract) -> DataFrame:
    """The target as last synced, without its sync time, in declared types."""
    tgt = read_table(spark, folder, "tgt_orders")
    return tgt.select(*[F.col(c.name).cast(c.stored_type()) for c in contract.columns])


def append_orders_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """The target with the conformed source appended, no key matching."""
    contract = order_contract(spark, folder)
    accepted, rejected = conform_split(spark, folder)
    materialize(rejected, "quarantined_orders")
    path = new_table_path(spark, "orders_target")
    sinks.reset_and_load(_target_rows(spark, folder, contract), path, contract.schema())
    return sinks.append_rows(accepted, path, contract.schema(), WRITE_BATCH_ROWS)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed source written hashed and sorted by key."""
    accepted, rejected = conform_split(spark, folder)
    materialize(rejected, "quarantined_orders")
    path = new_table_path(spark, "orders_target")
    return sinks.clustered_write(accepted, path, [ORDER_KEY], WRITERS, WRITE_BATCH_ROWS)


def copy_into_target(
    spark: SparkSession, folder: str, target: DataFrame, contract: Contract
) -> DataFrame:
    """Upsert the conformed source into ``target`` and write the result.

    Source rows are reduced to one per key before the merge; target rows of
    other keys are kept as they are, duplicates included.
    """
    accepted, rejected = conform_split(spark, folder)
    materialize(rejected, "quarantined_orders")
    batch = merge.dedupe_by_key(accepted, contract.keys)
    result = merge.upsert(target, batch, contract.keys)
    path = new_table_path(spark, "orders_target")
    return sinks.reset_and_load(
        result.select(*contract.names), path, contract.schema(), WRITE_BATCH_ROWS
    )


def batch_copy_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the conformed source into the keyed target, keeping its other rows."""
    contract = order_contract(spark, folder)
    return copy_into_target(spark, folder, _target_rows(spark, folder, contract), contract)


def load_delimited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed ``key[,name[,amount]]`` lines, filling omitted columns from defaults."""
    contract = order_contract(spark, folder)
    lines = read_table(spark, folder, "landed_lines")
    loaded, rejected = load_key_name_amount(lines, contract)
    materialize(rejected, "rejected_lines")
    return loaded


def time_of_day_shift(spark: SparkSession, folder: str, seconds: int = 3600) -> DataFrame:
    """Times of day moved by ``seconds``, wrapped at midnight and rendered in full."""
    shifted = scalars.shift_time_of_day(F.col("t_create"), seconds)
    return read_table(spark, folder, "src_orders").select(
        ORDER_KEY,
        shifted.alias("t_shifted"),
        scalars.format_time_of_day(shifted).alias("t_text"),
    )


def normalize_time_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's wall-clock time read in its source's zone, as UTC wall clock.

    The source table is a few rows per source system, so it is broadcast to
    the order scan; its size is bounded by the number of systems.
    """
    systems = read_table(spark, folder, "source_systems").select("source_id", "server_zone")
    orders = read_table(spark, folder, "src_orders").select(ORDER_KEY, "source_id", "dt_create")
    joined = orders.join(F.broadcast(systems), "source_id", "left")
    zone = F.col("server_zone")
    return joined.select(
        ORDER_KEY,
        "source_id",
        scalars.wall_clock_to_utc(F.col("dt_create"), zone).alias("dt_utc"),
        scalars.zone_accepted(zone).alias("zone_ok"),
    )


def tags_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Tags written as JSON text and read back."""
    text = scalars.array_to_json(F.col("tags"))
    return read_table(spark, folder, "src_orders").select(
        ORDER_KEY,
        text.alias("tags_json"),
        scalars.json_to_array(text).alias("tags_back"),
    )


def embedding_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors written as JSON text and decoded back to float arrays."""
    text = scalars.floats_to_json(F.col("embedding"))
    return read_table(spark, folder, "embeddings").select(
        "vec_id", scalars.json_to_floats(text).alias("embedding"), "label"
    )

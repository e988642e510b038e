"""Database targets reached over JDBC: read, append, reset and stage-and-merge upsert.

Spark writes every partition of a DataFrame on its own connection, in batches
of ``batch_size`` rows, so a bulk upsert cannot use a session-local temporary
table.  :func:`upsert` therefore stages each attempt in an ordinary table named
for it, checks the stage's row count against the batch (a retried task may
have written its partition twice), merges the stage in one ``MERGE`` sent from
the driver, and drops the stage in every case.  Statements are sent through a
:class:`StatementRunner`; the default one opens a ``java.sql`` connection in
the driver's JVM, and callers may pass any object with the same two methods.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablesync.functions.scalars import array_to_json
from tablesync.sinks.staged import STAGE_ATTEMPTS, merge_statement, quote_identifier, refuse_unstorable

# Rows per JDBC insert batch and per read fetch.
BATCH_ROWS = 10_000


class StatementRunner:
    """Runs SQL statements on the target from the driver, over a JDBC connection."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def execute(self, statements: Sequence[str]) -> None:
        """Run ``statements`` in one transaction; roll back and re-raise on failure."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def scalar(self, sql: str) -> int:
        """The first column of the first row of a query."""
        conn = self._connect()
        try:
            stmt = conn.createStatement()
            try:
                rs = stmt.executeQuery(sql)
                rs.next()
                return int(rs.getLong(1))
            finally:
                stmt.close()
        finally:
            conn.close()


def read(
    spark: SparkSession,
    url: str,
    table: str,
    fetch_size: int = BATCH_ROWS,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table; wall-clock timestamps stay ``timestamp_ntz``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def arrays_as_text(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, since databases without an array type can't take them."""
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    return df.withColumns({name: array_to_json(df[name]) for name in arrays}) if arrays else df


def _writer(df: DataFrame, url: str, table: str, batch_size: int, properties: dict[str, str] | None):
    w = (
        arrays_as_text(df).write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    return w


def append(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = BATCH_ROWS,
    writers: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Plain batched insert with no key matching; ``writers`` bounds the connections."""
    refuse_unstorable(df.schema)
    out = df if writers is None else df.coalesce(writers)
    _writer(out, url, table, batch_size, properties).mode("append").save()


def reset_and_load(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    batch_size: int = BATCH_ROWS,
    properties: dict[str, str] | None = None,
) -> None:
    """Empty the target, keeping its declared column types, and load ``df``."""
    refuse_unstorable(df.schema)
    w = _writer(df, url, table, batch_size, properties).mode("overwrite").option("truncate", "true")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.save()


def stage_name(table: str, attempt: str) -> str:
    """The stage table for one attempt, in the target's schema."""
    return f"{table}_stage_{attempt}"


def upsert(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    runner: StatementRunner,
    op_col: str = "_op",
    batch_size: int = BATCH_ROWS,
    properties: dict[str, str] | None = None,
) -> None:
    """Stage ``batch`` (one row per key, ``op_col`` = ``d`` marks a delete) and merge it.

    Unsupported column types are refused before any write.  The stage is
    filled again when its count differs from the batch's, merged in one
    statement covering updates, inserts and deletes, and dropped afterwards.
    """
    refuse_unstorable(batch.schema)
    columns = [c for c in batch.columns if c != op_col]
    expected = batch.count()
    stage = stage_name(table, uuid.uuid4().hex[:12])
    q = quote_identifier
    created = False
    try:
        for _ in range(STAGE_ATTEMPTS):
            _writer(batch, url, q(stage), batch_size, properties).mode("overwrite").save()
            created = True
            if runner.scalar(f"SELECT COUNT(*) FROM {q(stage)}") == expected:
                break
        else:
            raise RuntimeError(f"stage {stage} never held the {expected} rows of its batch")
        runner.execute([merge_statement(table, stage, keys, columns, op_col)])
    finally:
        if created:
            runner.execute([f"DROP TABLE {q(stage)}"])

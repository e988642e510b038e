"""Rules a replicated table must keep, each on a few hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tablesync.operators import merge
from tablesync.operators.conform import narrow
from tablesync.sinks.jdbc import stage_name
from tablesync.sinks.staged import merge_statement, quote_identifier


def test_matched_row_is_overwritten_even_with_null(spark):
    target = spark.createDataFrame([(1, "a", 5)], "k long, name string, n long")
    source = spark.createDataFrame([(1, None, 6)], "k long, name string, n long")
    assert [tuple(r) for r in merge.upsert(target, source, "k").collect()] == [(1, None, 6)]


def test_integer_overflow_fails_by_default(spark):
    df = spark.createDataFrame([(40000,)], "v long")
    with pytest.raises(Exception):
        df.select(narrow(F.col("v"), T.ShortType())).collect()
    wrapped = df.select(narrow(F.col("v"), T.ShortType(), "wrap").alias("v")).first()["v"]
    assert wrapped == 40000 - 65536
    assert df.select(narrow(F.col("v"), T.ShortType(), "null").alias("v")).first()["v"] is None


def test_bigint_keeps_all_64_bits(spark):
    big = 2**62 + 12345
    df = spark.createDataFrame([(big,)], "v long")
    assert df.select(narrow(F.col("v"), T.LongType(), "wrap").alias("v")).first()["v"] == big


def test_schema_qualified_names_stage_in_their_schema():
    assert stage_name("app.orders_target", "7") == "app.orders_target_stage_7"
    assert quote_identifier("app.orders_target_stage_7") == '"app"."orders_target_stage_7"'


def test_key_and_column_names_are_not_rewritten():
    sql = merge_statement("app.part", "app.part_stage_1", ["p_brand", "p_and"], ["p_brand", "p_and", "RESIDUAL"])
    assert 't."p_brand" = s."p_brand" AND t."p_and" = s."p_and"' in sql
    assert '"RESIDUAL" = s."RESIDUAL"' in sql
    assert "DUAL" not in sql.replace("RESIDUAL", "")

"""Declared keys and proposed column types, on rows made up for these tests and on whole tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import odd_dir
from helpers import assert_same_rows
from tablesync.operators.conform import Contract, split_by_contract
from tablesync.operators.integrity import DeclaredKey, broken_rows
from tablesync.operators.profile import propose_columns
from tablesync.plans import schemas
from tablesync.plans.tables import read_table
from tablesync.session import materialize


def test_rows_that_break_a_key(spark):
    shops = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "id int, name string")
    sales = spark.createDataFrame([(1, 1, 1), (1, 2, 9), (1, 2, 9), (2, None, None), (2, 1, 8)], "sale long, line int, shop long")
    keys = [DeclaredKey("shops", ("id",)), DeclaredKey("sales", ("sale", "line")), DeclaredKey("sales", ("shop",), ("shops", "id"))]
    tables = {"shops": shops, "sales": sales}
    found = schemas.check_keys(keys, tables).collect()
    assert {tuple(r) for r in found} == {
        ("shops", "id", "primary", 1, 2, 1), ("sales", "sale,line", "primary", 1, 2, 1), ("sales", "shop", "foreign", 1, 3, 2)
    }
    listed = [(r["key_value"], r["row"]) for r in broken_rows(keys[2], tables).collect()]
    assert sorted(listed)[0] == ('{"shop":8}', '{"sale":2,"line":1,"shop":8}') and len(listed) == 3
    empty = {name: t.limit(0) for name, t in tables.items()}
    assert {tuple(r)[3:] for r in schemas.check_keys(keys, empty).collect()} == {(0, 0, 0)}


def test_a_key_that_nothing_breaks_shuffles_no_whole_rows(spark, monkeypatch):
    plans = {}

    def written(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, name)

    monkeypatch.setattr(schemas, "materialize", written)
    shops = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    sales = spark.createDataFrame([(1, 1, "x"), (2, 2, "y")], "sale long, shop int, note string")
    keys = [DeclaredKey("sales", ("sale",)), DeclaredKey("sales", ("shop",), ("shops", "id"))]
    found = schemas.check_keys(keys, {"shops": shops, "sales": sales}).collect()
    assert {tuple(r)[3:] for r in found} == {(0, 0, 0)}
    assert "hashpartitioning" not in plans["broken_rows"]


D = Decimal


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        ("long", [-128, 127, None], ("TINYINT", None, None, None, True)),
        ("long", [-129], ("SMALLINT", None, None, None, False)),
        ("int", [32768], ("INTEGER", None, None, None, False)),
        ("long", [2**31], ("BIGINT", None, None, None, False)),
        ("long", [None], ("TINYINT", None, None, None, True)),
        ("double", [0.5, float("nan"), float("-inf"), -0.0], ("FLOAT", None, None, None, False)),
        ("double", [0.1], ("DOUBLE", None, None, None, False)),
        ("double", [1e300], ("DOUBLE", None, None, None, False)),
        ("double", [2.0**-149], ("FLOAT", None, None, None, False)),
        ("double", [2.0**-150], ("DOUBLE", None, None, None, False)),
        ("decimal(22,6)", [D("0.5"), D("-0.25"), None], ("DECIMAL", None, 2, 2, True)),
        ("decimal(22,6)", [D("120"), D("0.1")], ("DECIMAL", None, 4, 1, False)),
        ("decimal(22,6)", [D("0")], ("DECIMAL", None, 1, 0, False)),
        ("decimal(38,18)", [D("99999999999999999999.999999999999999999")], ("DECIMAL", None, 38, 18, False)),
        ("decimal(38,10)", [D("0.0000000001")], ("DECIMAL", None, 10, 10, False)),
        ("decimal(38,0)", [D(10) ** 37], ("DECIMAL", None, 38, 0, False)),
        ("string", ["", None], ("VARCHAR", 1, None, None, True)),
        ("string", ["\U0001f600é"], ("VARCHAR", 3, None, None, False)),
        ("binary", [b"\x00\x01"], ("VARBINARY", 2, None, None, False)),
        ("array<string>", [[], None], ("ARRAY", None, None, None, True)),
    ],
)
def test_proposed_type(spark, kind, values, expected):
    table = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    assert tuple(propose_columns(table, "t").first())[3:] == expected


def test_proposals_for_an_empty_table(spark):
    table = spark.createDataFrame([], "a long, b double, c decimal(9,2), d string, e boolean, f timestamp")
    found = [(r["position"], r["declared_type"], r["nullable"]) for r in propose_columns(table, "t").collect()]
    types = ["TINYINT", "FLOAT", "DECIMAL", "VARCHAR", "BOOLEAN", "TIMESTAMP WITH LOCAL TIME ZONE"]
    assert found == [(i, t, False) for i, t in enumerate(types, 1)]


@pytest.mark.parametrize("where", ["tiny"] + (["odd"] if odd_dir() else []))
def test_proposed_types_refuse_and_change_nothing(spark, tiny, where):
    folder = tiny if where == "tiny" else odd_dir()
    specs = schemas.propose_column_specs(spark, folder).withColumns({"is_key": F.lit(False), "default_expr": F.lit(None)}).cache()
    for name in ("src_orders", *schemas.SHOP_TABLES):
        table = read_table(spark, folder, name)
        accepted, refused = split_by_contract(table, Contract.from_table(specs.where(F.col("table_name") == name)))
        assert refused.isEmpty()
        assert_same_rows(accepted.collect(), table.collect())

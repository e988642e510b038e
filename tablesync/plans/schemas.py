"""Jobs on what a database declares about its tables: column types before a migration, keys after it."""

from __future__ import annotations

from functools import reduce
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.integrity import DeclaredKey, breaking_keys, broken_rows, null_counts
from tablesync.operators.profile import propose_columns
from tablesync.plans.tables import ORDER_KEY, read_table
from tablesync.plans.upkeep import SHOP_TABLES
from tablesync.session import materialize

#: The keys that the shop database and the order target declare.
DECLARED_KEYS = [
    *[DeclaredKey(table, tuple(columns)) for table, columns in SHOP_TABLES.items()],
    DeclaredKey("tgt_orders", (ORDER_KEY,)),
    DeclaredKey("nation", ("n_regionkey",), ("region", "r_regionkey")),
    DeclaredKey("customer", ("c_nationkey",), ("nation", "n_nationkey")),
    DeclaredKey("supplier", ("s_nationkey",), ("nation", "n_nationkey")),
    DeclaredKey("orders", ("o_custkey",), ("customer", "c_custkey")),
    DeclaredKey("lineitem", ("l_orderkey",), ("orders", "o_orderkey")),
    DeclaredKey("lineitem", ("l_partkey",), ("part", "p_partkey")),
    DeclaredKey("lineitem", ("l_suppkey",), ("supplier", "s_suppkey")),
]


def _key_account_sql(key: DeclaredKey) -> str:
    columns, first = ", ".join(key.columns), key.columns[0]
    null = " OR ".join(f"{c} IS NULL" for c in key.columns)
    if key.references:
        broken = f"{first} NOT IN (SELECT {key.references[1]} FROM {key.references[0]} WHERE {key.references[1]} IS NOT NULL)"
    else:
        broken = f"({columns}) IN (SELECT ({columns}) FROM {key.table} GROUP BY {columns} HAVING count(*) > 1)"
    return f"""SELECT '{key.table}' AS table_name, '{",".join(key.columns)}' AS key_columns, '{key.kind}' AS kind,
  count(*) FILTER (WHERE {null}) AS null_rows, count(*) FILTER (WHERE NOT ({null}) AND {broken}) AS broken_rows,
  count(DISTINCT ({columns})) FILTER (WHERE NOT ({null}) AND {broken}) AS broken_keys FROM {key.table}"""


# Reference SQL (DuckDB) for the account of each declared key.
KEY_ACCOUNT_SQL = " UNION ALL ".join(map(_key_account_sql, DECLARED_KEYS))


def check_keys(keys: list[DeclaredKey], tables: dict[str, DataFrame]) -> DataFrame:
    """Write the rows that break any of ``keys``, and return one row of counts per key.

    ``null_rows`` counts rows with a null in the key, ``broken_rows`` the written ones and
    ``broken_keys`` their distinct values.  A key that nothing breaks has zeros.
    """
    breaking = [materialize(breaking_keys(k, tables), "breaking_keys") for k in keys]
    written = materialize(reduce(DataFrame.unionByName, map(broken_rows, keys, repeat(tables), breaking)), "broken_rows")
    name = ["table_name", "key_columns", "kind"]
    values = [
        found.agg(F.count("*").alias("broken_keys")).withColumns(
            {"table_name": F.lit(k.table), "key_columns": F.lit(",".join(k.columns)), "kind": F.lit(k.kind)}
        )
        for k, found in zip(keys, breaking, strict=True)
    ]
    broken = written.groupBy(*name).agg(F.count("*").alias("broken_rows")).join(reduce(DataFrame.unionByName, values), name)
    of_table = {k.table: [other for other in keys if other.table == k.table] for k in keys}
    nulls = reduce(DataFrame.unionByName, [null_counts(of_table[t], tables[t]) for t in of_table])
    return nulls.join(broken, name, "left").fillna(0, ["broken_rows", "broken_keys"])


def check_declared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared key of the shop and of the order target: rows without it, rows and values that break it."""
    return check_keys(DECLARED_KEYS, {name: read_table(spark, folder, name) for name in [*SHOP_TABLES, "tgt_orders"]})


def propose_column_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of every source table, the narrowest declared type that holds all its values unchanged."""
    names = ["src_orders", *SHOP_TABLES]
    return reduce(DataFrame.unionByName, [propose_columns(read_table(spark, folder, n), n) for n in names])

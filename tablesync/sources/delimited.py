"""Bulk loading of delimited text lines into some of a table's columns.

Lines arrive as a table of ``(line_id, file_name, line_no, line)``, as a
text reader produces them.  Each line is cleaned, split into fields with
Spark's CSV parser (double quotes may hold commas), checked, and typed; lines
that do not parse go to a reject table with their file, line number and text.
Omitted trailing fields take the target's declared defaults, while an empty
field is an explicit null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.conform import Contract, default_columns

# A sentinel no line holds, so that an empty field reads as "" rather than null
# and only an omitted field reads as null.
_NO_NULL_TOKEN = "\u0000\u0001"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``(file_name, line)`` rows under a declared schema."""
    return spark.read.schema("value string").text(paths).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line")
    )


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark, a trailing carriage return and outer spaces."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    no_cr = F.regexp_replace(no_bom, "\r$", "")
    return F.trim(no_cr)


def field_count(line: Column) -> Column:
    """How many comma-separated fields a line holds; commas inside quotes do not count."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def split_fields(line: Column, max_fields: int) -> Column:
    """Split a cleaned line into a struct ``f1 .. f{max_fields}`` of strings.

    The CSV parser reads an empty field and an omitted one alike, so callers
    tell them apart with :func:`field_count`.
    """
    schema = ", ".join(f"f{i} string" for i in range(1, max_fields + 1))
    return F.from_csv(
        line,
        schema,
        {"nullValue": _NO_NULL_TOKEN, "emptyValue": "", "quote": '"', "escape": '"'},
    )


def load_key_name_amount(
    lines: DataFrame,
    contract: Contract,
    key: str = "order_id",
    name_col: str = "cust_name",
    amount_col: str = "de_amount",
    columns: Sequence[str] = ("b_vip", "priority_code", "qty"),
) -> tuple[DataFrame, DataFrame]:
    """Parse ``key[,name[,amount]]`` lines; return (loaded rows, rejected lines).

    The key must be a decimal integer within 64 bits and the amount a decimal
    number that fits the declared amount type.  ``columns`` are further target
    columns filled from their defaults.
    """
    amount_type = contract.spec(amount_col).stored_type()
    name_type = contract.spec(name_col).stored_type()
    parsed = (
        lines.withColumn("_clean", clean_line(F.col("line")))
        .where(F.col("_clean") != "")
        .withColumn("_f", split_fields(F.col("_clean"), 3))
        .withColumn("_n", field_count(F.col("_clean")))
    )
    f1, f2, f3 = (F.col(f"_f.f{i}") for i in range(1, 4))
    n = F.col("_n")
    key_val = F.when(f1.rlike(_INTEGER), F.expr("try_cast(_f.f1 AS bigint)"))
    amount_txt = F.when(f3 != "", f3)
    amount_val = F.expr(f"try_cast(_f.f3 AS {amount_type.simpleString()})")
    reason = (
        F.when(n > 3, F.lit("too_many_fields"))
        .when(key_val.isNull(), F.lit("bad_key"))
        .when(
            amount_txt.isNotNull() & (~amount_txt.rlike(_DECIMAL) | amount_val.isNull()),
            F.lit("bad_amount"),
        )
    )
    tagged = parsed.withColumn("_reason", reason)
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    ok = tagged.where(F.col("_reason").isNull()).withColumn(key, key_val)
    defaults = default_columns(contract, [name_col, *columns])
    loaded = ok.select(
        "line_id",
        F.col(key),
        F.when(n < 2, defaults[name_col])
        .when(f2.isNull() | (f2 == ""), F.lit(None).cast(name_type))
        .otherwise(f2)
        .alias(name_col),
        F.when(amount_txt.isNull(), F.lit(None).cast(amount_type))
        .otherwise(amount_val)
        .alias(amount_col),
        *[defaults[c].alias(c) for c in columns],
    )
    return loaded, rejected


LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

"""Find the rows that break keys which a database declares but doesn't enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeclaredKey:
    """A table's primary key or, with ``references``, a foreign key to that table's column."""

    table: str
    columns: tuple[str, ...]
    references: tuple[str, str] | None = None

    @property
    def kind(self) -> str:
        return "foreign" if self.references else "primary"


def breaking_keys(key: DeclaredKey, tables: dict[str, DataFrame]) -> DataFrame:
    """The values of ``key`` that break it, once each: repeated ones, or ones that the other table lacks.

    Rows are reduced to one per value where they are read, so a value that most rows share
    reaches no single task whole.
    """
    values = tables[key.table].dropna(subset=list(key.columns)).groupBy(*key.columns).agg(F.count("*").alias("_rows"))
    if key.references is None:
        return values.where("_rows > 1").select(*key.columns)
    table, column = key.references
    return values.join(tables[table].select(F.col(column).alias(key.columns[0])), key.columns[0], "left_anti").select(*key.columns)


def broken_rows(key: DeclaredKey, tables: dict[str, DataFrame], breaking: DataFrame | None = None) -> DataFrame:
    """Every row that breaks ``key``, as JSON, with the name of the key and its value as text.

    Rows with a null in the key break nothing.  Repeated rows are listed each time.  With
    ``breaking``, the written result of :func:`breaking_keys`, Spark knows how few values it has
    to look for, and needn't shuffle a whole table to find none.
    """
    table = tables[key.table]
    breaking = breaking_keys(key, tables) if breaking is None else breaking
    return table.join(breaking, list(key.columns), "left_semi").select(
        F.lit(key.table).alias("table_name"),
        F.lit(",".join(key.columns)).alias("key_columns"),
        F.lit(key.kind).alias("kind"),
        F.to_json(F.struct(*key.columns)).alias("key_value"),
        F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def null_counts(keys: Sequence[DeclaredKey], table: DataFrame) -> DataFrame:
    """Per key of one table, how many rows have a null in it; the table is read once for all keys."""
    counts = [
        F.struct(
            F.lit(k.table).alias("table_name"),
            F.lit(",".join(k.columns)).alias("key_columns"),
            F.lit(k.kind).alias("kind"),
            F.count_if(F.greatest(*[F.col(c).isNull() for c in (*k.columns, k.columns[0])])).alias("null_rows"),
        )
        for k in keys
    ]
    return table.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts"))

"""Propose a target's declared columns from the values that a source table holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.conform import INTEGER_BITS

# Declared types that don't depend on the values.
_FIXED = {
    T.BooleanType: "BOOLEAN", T.DateType: "DATE", T.FloatType: "FLOAT", T.TimestampNTZType: "TIMESTAMP",
    T.TimestampType: "TIMESTAMP WITH LOCAL TIME ZONE", T.ArrayType: "ARRAY",
}


def _integer_type(c: Column) -> Column:
    """The narrowest integer type from the least and greatest value; TINYINT without any."""
    fits = F
    for root, bits in INTEGER_BITS.items():
        half = 2 ** (bits - 1)
        fits = fits.when((F.min(c) >= -half) & (F.max(c) <= half - 1) | F.max(c).isNull(), root)
    return fits


def _decimals(c: Column, scale: int) -> Column:
    """How many decimals a value needs: the first count at which nothing is left over."""
    needed = F
    for n in range(scale):
        unit = F.expr("1BD" if n == 0 else f"0.{'1'.zfill(n)}BD")
        needed = needed.when(c % unit == 0, n)
    return F.when(c.isNull(), 0).otherwise(needed.otherwise(scale) if scale else 0)


def _proposal(field: T.StructField) -> dict[str, Column]:
    """Aggregates for the declared type of one column and its limits."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, T.IntegralType):
        return {"declared_type": _integer_type(c)}
    if isinstance(kind, T.DoubleType):
        single = F.coalesce(F.bool_and(c.cast("float").cast("double") == c), F.lit(True))
        return {"declared_type": F.when(single, "FLOAT").otherwise("DOUBLE")}
    if isinstance(kind, T.DecimalType):
        scale = F.coalesce(F.max(_decimals(c, kind.scale)), F.lit(0))
        whole = F.floor(F.max(F.abs(c)))
        digits = F.when(whole > 0, F.length(whole.cast("string"))).otherwise(0)
        return {"declared_type": F.lit("DECIMAL"), "num_precision": F.greatest(scale + digits, F.lit(1)), "num_scale": scale}
    if isinstance(kind, T.StringType):
        return {"declared_type": F.lit("VARCHAR"), "max_length": F.greatest(F.max(F.char_length(c)), F.lit(1))}
    if isinstance(kind, T.BinaryType):
        return {"declared_type": F.lit("VARBINARY"), "max_length": F.greatest(F.max(F.octet_length(c)), F.lit(1))}
    if type(kind) in _FIXED:
        return {"declared_type": F.lit(_FIXED[type(kind)])}
    raise ValueError(f"no declared type holds {field.name} {kind.simpleString()}")


def propose_columns(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``, the narrowest declared type that holds all its values unchanged.

    Gives ``table_name``, ``column_name``, ``position`` (from 1), ``declared_type``,
    ``max_length``, ``num_precision``, ``num_scale`` and ``nullable``.  Nulls only decide
    ``nullable``; a column without values gets the narrowest type of its kind.  All columns are
    judged in one aggregate, so the table is read once and no row is shuffled.
    """
    columns = []
    for position, field in enumerate(table.schema.fields, 1):
        found = _proposal(field)
        columns.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                found["declared_type"].alias("declared_type"),
                *[found.get(n, F.lit(None)).cast("int").alias(n) for n in ("max_length", "num_precision", "num_scale")],
                (F.count_if(F.col(f"`{field.name}`").isNull()) > 0).alias("nullable"),
            )
        )
    return table.agg(F.array(*columns).alias("_columns")).select(F.inline("_columns"))

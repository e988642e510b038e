"""Conform rows to a target's declared column contract.

A target declares, per column, a type root (INTEGER, VARCHAR, DECIMAL, ...),
limits (length, precision, scale), nullability and an optional default
expression.  :class:`Contract` holds that declaration; the functions here turn
it into column expressions so that checking, narrowing and filling happen in
one projection that Catalyst compiles into the scan's code-generated stage.

Narrowing follows one of three policies:

* ``error``  - a value that does not fit fails the job (Spark's ANSI cast);
* ``null``   - a value that does not fit becomes null;
* ``wrap``   - an integer keeps its low bits, a float beyond range becomes
  infinity, as a plain Java narrowing conversion would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen declared type roots a target may use.
SUPPORTED_ROOTS = (
    "CHAR", "VARCHAR", "BOOLEAN", "VARBINARY", "DECIMAL", "TINYINT", "SMALLINT",
    "INTEGER", "BIGINT", "FLOAT", "DOUBLE", "DATE", "TIME", "TIMESTAMP",
    "TIMESTAMP WITH LOCAL TIME ZONE", "ARRAY",
)

# Largest finite single-precision float, as a double.
FLOAT_MAX = 3.4028234663852886e38

# Bit width of each integer root.
INTEGER_BITS = {"TINYINT": 8, "SMALLINT": 16, "INTEGER": 32, "BIGINT": 64}

# Order in which refusal reasons are reported for the order table; codes not
# listed here follow in column order.
REASON_ORDER = (
    "null:order_id", "range:order_id", "length:cust_name", "precision:de_amount",
    "range:priority_code", "range:store_code", "null:qty", "range:qty",
    "range:f_amount", "length:bin_photo",
)


@dataclass(frozen=True)
class ColumnSpec:
    """One declared target column."""

    name: str
    position: int
    declared_type: str
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None
    nullable: bool = True
    is_key: bool = False
    default_expr: str | None = None
    storage: T.DataType | None = None

    @property
    def root(self) -> str:
        return self.declared_type.strip().upper()

    @property
    def supported(self) -> bool:
        return self.root in SUPPORTED_ROOTS

    def stored_type(self) -> T.DataType:
        """The type the target actually stores; the declared type unless told otherwise."""
        return self.storage if self.storage is not None else self.spark_type()

    def spark_type(self) -> T.DataType:
        """The Spark type of the declared type."""
        root = self.root
        if root in ("CHAR", "VARCHAR"):
            return T.StringType()
        if root == "BOOLEAN":
            return T.BooleanType()
        if root == "VARBINARY":
            return T.BinaryType()
        if root == "DECIMAL":
            return T.DecimalType(self.precision or 10, self.scale or 0)
        if root == "TINYINT":
            return T.ByteType()
        if root == "SMALLINT":
            return T.ShortType()
        if root == "INTEGER":
            return T.IntegerType()
        if root == "BIGINT":
            return T.LongType()
        if root == "FLOAT":
            return T.FloatType()
        if root == "DOUBLE":
            return T.DoubleType()
        if root == "DATE":
            return T.DateType()
        if root == "TIME":
            # Microseconds since midnight: Spark's own TIME type is not enabled
            # by default.
            return T.LongType()
        if root == "TIMESTAMP":
            return T.TimestampNTZType()
        if root == "TIMESTAMP WITH LOCAL TIME ZONE":
            return T.TimestampType()
        if root == "ARRAY":
            return T.ArrayType(T.StringType())
        raise ValueError(f"unsupported declared type {self.declared_type!r} for {self.name}")


@dataclass(frozen=True)
class Contract:
    """A target's declared columns, in position order."""

    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    def spec(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.stored_type(), c.nullable) for c in self.columns]
        )

    def with_storage(self, stored: T.StructType) -> Contract:
        """The same contract, with column types taken from the target as it is stored.

        A target may declare a narrower type than it stores (an INTEGER key
        kept in a 64-bit column): the declared type still sets the limits that
        rows are checked against, while converted rows take the stored type.
        """
        by_name = {f.name: f.dataType for f in stored.fields}
        return Contract(
            tuple(replace(c, storage=by_name.get(c.name, c.storage)) for c in self.columns)
        )

    @classmethod
    def from_table(cls, specs: DataFrame) -> Contract:
        """Read a contract from a table with one row per declared column.

        The table is a schema declaration of a few dozen rows, so it is read
        on the driver like any other schema.
        """
        rows = specs.orderBy("position").collect()
        return cls(
            tuple(
                ColumnSpec(
                    name=r["column_name"],
                    position=r["position"],
                    declared_type=r["declared_type"],
                    max_length=r["max_length"],
                    precision=r["num_precision"],
                    scale=r["num_scale"],
                    nullable=bool(r["nullable"]),
                    is_key=bool(r["is_key"]),
                    default_expr=r["default_expr"],
                )
                for r in rows
            )
        )


def type_name(dtype: T.DataType | None) -> str | None:
    return None if dtype is None else dtype.simpleString()


def is_narrowing(source: T.DataType | None, target: T.DataType) -> bool:
    """True when ``source`` can hold values that ``target`` cannot."""
    if source is None:
        return False
    ints = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}
    s_bits = ints.get(type(source))
    t_bits = ints.get(type(target))
    if s_bits and t_bits:
        return s_bits > t_bits
    if isinstance(source, T.DoubleType) and isinstance(target, T.FloatType):
        return True
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        s_int = source.precision - source.scale
        t_int = target.precision - target.scale
        return s_int > t_int or source.scale > target.scale
    if isinstance(source, T.DecimalType) and t_bits:
        return True
    if s_bits and isinstance(target, T.DecimalType):
        return len(str(2 ** (s_bits - 1))) > target.precision - target.scale
    return False


def contract_report(contract: Contract, source: T.StructType) -> list[tuple]:
    """Per declared column: name, declared type, Spark type, source type, narrowing, supported."""
    by_name = {f.name: f.dataType for f in source.fields}
    out = []
    for c in contract.columns:
        target = c.spark_type() if c.supported else None
        src = by_name.get(c.name)
        out.append(
            (
                c.name,
                c.declared_type,
                type_name(target),
                type_name(src),
                bool(target is not None and is_narrowing(src, target)),
                c.supported,
            )
        )
    return out


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("spark_type", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("narrowing", T.BooleanType()),
        T.StructField("supported", T.BooleanType()),
    ]
)


def check_supported(contract: Contract) -> None:
    """Refuse a contract with a type root the target cannot store."""
    bad = [f"{c.name} {c.declared_type}" for c in contract.columns if not c.supported]
    if bad:
        raise ValueError("unsupported declared types: " + ", ".join(bad))


_KINDS = {
    "number": T.NumericType, "text": T.StringType, "truth value": T.BooleanType, "bytes": T.BinaryType,
    "date": T.DateType, "timestamp": (T.TimestampType, T.TimestampNTZType), "array": T.ArrayType,
}


def _kind(dtype: T.DataType) -> str:
    return next((name for name, types in _KINDS.items() if isinstance(dtype, types)), dtype.simpleString())


def check_source(contract: Contract, source: T.StructType) -> None:
    """Refuse a source that lacks a declared column or holds another kind of values in it.

    Only schemas are compared, so this comes before any row is read.  A wider type of the same
    kind is fine here: rows whose values don't fit are refused one by one.
    """
    check_supported(contract)
    held = {f.name: f.dataType for f in source.fields}
    wrong = []
    for spec in contract.columns:
        if spec.name not in held:
            wrong.append(f"{spec.name} is missing")
        elif _kind(held[spec.name]) != _kind(spec.spark_type()):
            wrong.append(f"{spec.name} is {held[spec.name].simpleString()}, not {spec.declared_type}")
    if wrong:
        raise ValueError("the source doesn't fit the declared columns: " + "; ".join(wrong))


def _int_range(bits: int) -> tuple[int, int]:
    return -(2 ** (bits - 1)), 2 ** (bits - 1) - 1


def wrap_integer(c: Column, bits: int) -> Column:
    """Keep the low ``bits`` bits of a 64-bit integer as a signed value."""
    shift = 64 - bits
    return F.shiftright(F.shiftleft(c.cast("bigint"), shift), shift)


def narrow(c: Column, target: T.DataType, policy: str = "error") -> Column:
    """Convert ``c`` to ``target`` under an overflow policy (error, null or wrap)."""
    bits = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32}.get(type(target))
    if bits is not None:
        lo, hi = _int_range(bits)
        if policy == "wrap":
            return wrap_integer(c, bits).cast(target)
        if policy == "null":
            return F.when(c.between(lo, hi), c.cast(target))
        return c.cast(target)
    if isinstance(target, T.FloatType):
        d = c.cast("double")
        if policy == "wrap":
            return (
                F.when(F.isnan(d), d)  # compares as greater than any number
                .when(d > FLOAT_MAX, F.lit(float("inf")))
                .when(d < -FLOAT_MAX, F.lit(float("-inf")))
                .otherwise(d)
                .cast("float")
            )
        if policy == "null":
            return F.when(F.abs(d) <= FLOAT_MAX, d.cast("float"))
        return F.when(
            F.abs(d) > FLOAT_MAX, F.raise_error(F.lit("float overflow"))
        ).otherwise(d).cast("float")
    if isinstance(target, T.DecimalType):
        bound = F.lit(10 ** (target.precision - target.scale)).cast(
            T.DecimalType(38, 0)
        )
        rounded = F.round(c, target.scale)
        if policy == "null":
            return F.when(F.abs(rounded) < bound, rounded.cast(target))
        return rounded.cast(target)
    return c.cast(target)


def violations(contract: Contract, source: T.StructType) -> list[tuple[str, Column]]:
    """Per check, its reason code and a column that is true when the row breaks it.

    The checks cover ``NOT NULL``, integer range, text and binary length,
    decimal integer digits (after rounding to the declared scale) and the
    float range.  Columns the source lacks are not checked.
    """
    present = {f.name: f.dataType for f in source.fields}
    found: list[tuple[str, Column]] = []
    for spec in contract.columns:
        if spec.name not in present:
            continue
        c = F.col(spec.name)
        src = present[spec.name]
        root = spec.root
        if not spec.nullable or spec.is_key:
            found.append((f"null:{spec.name}", c.isNull()))
        if root in ("TINYINT", "SMALLINT", "INTEGER") and is_narrowing(src, spec.spark_type()):
            lo, hi = _int_range(INTEGER_BITS[root])
            found.append((f"range:{spec.name}", ~c.between(lo, hi)))
        elif root in ("CHAR", "VARCHAR") and spec.max_length is not None:
            found.append((f"length:{spec.name}", F.char_length(c) > spec.max_length))
        elif root == "VARBINARY" and spec.max_length is not None:
            found.append((f"length:{spec.name}", F.octet_length(c) > spec.max_length))
        elif root == "DECIMAL" and is_narrowing(src, spec.spark_type()):
            target = spec.spark_type()
            bound = F.lit(10 ** (target.precision - target.scale)).cast(T.DecimalType(38, 0))
            found.append(
                (f"precision:{spec.name}", F.abs(F.round(c, target.scale)) >= bound)
            )
        elif root == "FLOAT" and is_narrowing(src, spec.spark_type()):
            found.append((f"range:{spec.name}", F.abs(c.cast("double")) > FLOAT_MAX))
    rank = {code: i for i, code in enumerate(REASON_ORDER)}
    return sorted(found, key=lambda item: rank.get(item[0], len(rank)))


def with_reasons(df: DataFrame, contract: Contract, name: str = "reasons") -> DataFrame:
    """Add an array of every reason code the row breaks (empty when it fits)."""
    checks = violations(contract, df.schema)
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    reasons = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return df.withColumn(name, reasons)


def project_to_contract(
    df: DataFrame, contract: Contract, policy: str = "error", also: Sequence[str] = ()
) -> DataFrame:
    """Select the contract's columns in order, each converted to its declared type, then those of ``also``.

    Columns the source lacks become typed nulls (use :func:`fill_defaults`
    to compute them instead).
    """
    present = set(df.columns)
    cols = []
    for spec in contract.columns:
        target = spec.stored_type()
        if spec.name in present:
            cols.append(narrow(F.col(spec.name), target, policy).alias(spec.name))
        else:
            cols.append(F.lit(None).cast(target).alias(spec.name))
    return df.select(*cols, *also)


def split_by_contract(
    df: DataFrame, contract: Contract, carry: Sequence[str] = (), also: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return (accepted rows in the target's types, rejected rows with reasons).

    ``carry`` names source columns kept on the rejected side besides the
    contract's keys, ``also`` those kept on the accepted side.  Both outputs come from one tagged projection, so each
    source row is checked once.
    """
    check_supported(contract)
    tagged = with_reasons(df, contract, "_reasons")
    accepted = project_to_contract(
        tagged.where(F.size("_reasons") == 0), contract, "error", also
    )
    keep = [k for k in contract.keys if k in df.columns] + [
        c for c in carry if c not in contract.keys
    ]
    rejected = tagged.where(F.size("_reasons") > 0).select(
        *keep, F.col("_reasons").alias("reasons")
    )
    return accepted, rejected


def default_columns(contract: Contract, names: Sequence[str]) -> dict[str, Column]:
    """Default expressions for ``names``, each cast to its declared type."""
    out = {}
    for name in names:
        spec = contract.spec(name)
        expr = F.expr(spec.default_expr) if spec.default_expr else F.lit(None)
        out[name] = expr.cast(spec.stored_type())
    return out


def fill_defaults(df: DataFrame, contract: Contract) -> DataFrame:
    """Add every declared column the frame lacks, computed from its default.

    Columns already present stay as they are, explicit nulls included.  The
    result has the contract's columns in order.
    """
    missing = [c for c in contract.names if c not in df.columns]
    filled = df.withColumns(default_columns(contract, missing)) if missing else df
    return filled.select(
        *[F.col(c.name).cast(c.stored_type()).alias(c.name) for c in contract.columns]
    )

"""Change tables: validate, deduplicate and apply inserts, updates and deletes.

A change table holds the payload columns of a keyed table plus ``_op``
(``r`` snapshot row, ``c`` insert, ``u`` update, ``d`` delete) and ``_seq``
(position in the source log).  Applying a change table to a snapshot gives the
current table: for each key the change with the highest ``_seq`` decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.merge import _as_list, latest_by_key

OP = "_op"
SEQ = "_seq"
VALID_OPS = ("r", "c", "u", "d")
# Columns a landed change feed adds besides _op and _seq.
DELIVERY_COLUMNS = ("committed_at", "ingested_at", "batch_id")


def is_valid_change(keys: str | Sequence[str], op_col: str = OP) -> Column:
    """True for rows with a non-null key and an operation exactly r, c, u or d."""
    cond = F.col(op_col).isin(*VALID_OPS)
    for k in _as_list(keys):
        cond = cond & F.col(k).isNotNull()
    return F.coalesce(cond, F.lit(False))


def valid_changes(changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """The applicable change rows."""
    return changes.where(is_valid_change(keys))


def quarantine_changes(
    changes: DataFrame, keys: str | Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows that cannot be applied, once per ``_seq``, with a ``reason``.

    ``reason`` is ``null_key`` when a key column is null, else ``bad_op``.
    Repeated deliveries of the same ``_seq`` are identical, so keeping one row
    per ``_seq`` is exact.
    """
    keys = _as_list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = changes.where(~is_valid_change(keys)).withColumn(
        "reason", F.when(null_key, "null_key").otherwise("bad_op")
    )
    cols = list(columns) if columns is not None else bad.columns
    return bad.select(*cols).dropDuplicates([SEQ])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows sharing a ``_seq`` are the same change."""
    return changes.dropDuplicates([SEQ])


def latest_changes(changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Per key, the valid change with the highest ``_seq``, deletes included."""
    return latest_by_key(valid_changes(changes, keys), keys, SEQ)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: str | Sequence[str],
) -> DataFrame:
    """The target after every valid change, latest ``_seq`` winning per key.

    A winning delete removes the key; a winning ``r``, ``c`` or ``u`` replaces
    the row with the change's payload, nulls included.  Keys without a valid
    change keep their target row.  Arrival order does not matter, so applying
    the same log twice, or any split of it in ``_seq`` order, gives the same
    table.

    The plan is one aggregate over the changes (combined map-side, so a hot
    key does not pile into one task), an anti-join of the target against the
    changed keys and a union: the target is shuffled once by key and never
    gathered on the driver.
    """
    keys = _as_list(keys)
    latest = latest_changes(changes, keys)
    survivors = target.join(latest.select(*keys), keys, "left_anti")
    upserted = latest.where(F.col(OP) != "d").select(
        *[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    return survivors.select(*target.columns).unionByName(upserted)

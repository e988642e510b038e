"""Reduce a change log to what each period changed on balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators import changes as ch
from tablesync.operators.merge import latest_by_key


def net_changes(snapshot: DataFrame, changes: DataFrame, key: str, period: str) -> DataFrame:
    """One row per period and key whose row differs between the period's start and its end.

    ``snapshot`` is the table before the first change, one row per key; ``period`` is a column of
    ``changes`` that grows with time.  ``change`` is ``inserted``, ``deleted`` or ``updated``.
    The other columns hold the row at the period's end, nulls for ``deleted``.  What cancelled
    out within a period leaves no row.  Nulls equal each other, and so do NaNs.

    Applied in order of the periods, the rows turn the snapshot into the current table.  Changes
    are reduced to one per key and period where they are read, so the order within a key is only
    looked up over periods, however hot the key.
    """
    columns = [c for c in snapshot.columns if c != key]
    held = F.when(F.col(ch.OP) != "d", F.struct(*columns)).alias("_row")
    last = latest_by_key(ch.valid_changes(changes, key).select(period, *snapshot.columns, ch.OP, ch.SEQ), [key, period], ch.SEQ)
    start = snapshot.select(key, F.lit(None).cast(changes.schema[period].dataType).alias(period), F.struct(*columns).alias("_row"))
    steps = start.unionByName(last.select(key, period, held, ch.SEQ), allowMissingColumns=True)
    # The snapshot's null period comes first.
    by_key = Window.partitionBy(key).orderBy(period)
    # A change committed later but at an earlier log position has no effect.
    top = F.max(ch.SEQ).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("_top", top).where(f"_top IS NULL OR {ch.SEQ} > _top")
    steps = steps.withColumn("_was", F.lag("_row").over(by_key))
    change = F.when(F.col("_was").isNull(), "inserted").when(F.col("_row").isNull(), "deleted").otherwise("updated")
    differs = steps.where(F.col(period).isNotNull() & ~F.col("_was").eqNullSafe(F.col("_row")))
    return differs.select(period, key, change.alias("change"), *[F.col("_row")[c].alias(c) for c in columns])

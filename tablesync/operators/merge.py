"""Keyed merge operators over DataFrames.

A target table is a DataFrame with a key; a batch of source rows is merged into
it by key.  All operators are joins and aggregates that Catalyst plans: no row
is collected to the driver and no group is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str],
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    Ties on ``order_by`` are broken by the remaining columns, so the survivor
    is fully determined.  Rows with a null key are kept as their own group.

    This is an aggregate (``max`` over a struct led by the order columns), not
    a window: the aggregate combines rows on the map side before the shuffle,
    so a key that holds a large share of the rows is reduced in every input
    partition instead of landing whole in one task.
    """
    keys = _as_list(keys)
    order = _as_list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col("_row")[c].alias(c) for c in order + rest]).select(
        *df.columns
    )


def dedupe_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key.

    With ``order_by`` the row with the highest order value wins, ties broken
    by the other columns.  Without it every column after the key breaks the
    tie, which still makes the survivor deterministic.
    """
    keys = _as_list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    return latest_by_key(df, keys, order_by)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    order_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Update matched keys, insert new keys, keep the target's other rows.

    Every column the source carries overwrites the target's, nulls included.
    Target columns the source lacks are null on inserted rows; use
    :func:`upsert_columns` to leave them alone on matched rows.
    """
    keys = _as_list(keys)
    batch = dedupe_by_key(source, keys, order_by)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    inserted = batch.select(
        *[
            F.col(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
            for c in target.columns
        ]
    )
    return kept.unionByName(inserted)


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    columns: Sequence[str],
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Upsert only ``columns``: matched rows change there and nowhere else.

    New keys get the given columns from the source and the others from
    ``defaults`` (null when absent).  The source must hold one row per key.
    """
    keys = _as_list(keys)
    defaults = defaults or {}
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn(
        "_s_present", F.lit(True)
    )
    tgt = target.withColumn("_t_present", F.lit(True))
    joined = tgt.join(src, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(
                F.when(F.col("_s_present"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
            )
        else:
            fill = defaults.get(c, F.lit(None)).cast(target.schema[c].dataType)
            out.append(
                F.when(F.col("_t_present"), F.col(c)).otherwise(fill).alias(c)
            )
    return joined.select(*out)


def delete_keys(
    target: DataFrame, deleted: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Remove every target row whose key appears in ``deleted``."""
    keys = _as_list(keys)
    return target.join(deleted.select(*keys).distinct(), keys, "left_anti")


def update_where(df: DataFrame, predicate: Column, updates: dict[str, Column]) -> DataFrame:
    """Rewrite ``updates`` columns on rows where ``predicate`` is true.

    A null predicate leaves the row unchanged, as SQL ``UPDATE ... WHERE`` does.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, e).otherwise(F.col(c)) for c, e in updates.items()}
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; an unknown predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))

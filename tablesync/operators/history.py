"""Turn a snapshot and its change log into versions with the time span in which each held."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators import changes as ch

#: Log positions in one stretch.  A key has at most one change at each position, so no task
#: orders more rows than this for one key, however many changes the key has.
STRETCH = 100_000


def versions(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    cut: dt.datetime,
    columns: Sequence[str],
    stretch: int = STRETCH,
) -> DataFrame:
    """Every version of every key: ``columns``, ``_seq``, ``valid_from`` and ``valid_to``.

    Snapshot rows are versions at position 0 from ``cut`` on.  A version ends when the key's
    next valid change by position was committed; a delete ends a version without being one.
    ``valid_to`` is null for the version that still holds.

    A key's changes are ordered within stretches of the log.  Only the first change of each
    stretch is passed to the key's stretch before it, so a hot key is spread over its stretches.
    """
    start = snapshot.select(*columns).withColumns(
        {ch.OP: F.lit("r"), ch.SEQ: F.lit(0).cast("bigint"), "committed_at": F.lit(cut).cast("timestamp")}
    )
    log = ch.valid_changes(changes, key).select(*start.columns)
    place = [key, "_stretch"]
    rows = start.unionByName(log).withColumn("_stretch", F.floor(F.col(ch.SEQ) / stretch))
    # Repeated deliveries lie in the same stretch, so the partitioning serves them and the window.
    rows = rows.repartition(*place).dropDuplicates([*place, ch.SEQ])
    firsts = rows.groupBy(*place).agg(F.min_by("committed_at", ch.SEQ).alias("_first"))
    after = firsts.select(*place, F.lead("_first").over(Window.partitionBy(key).orderBy("_stretch")).alias("_next_stretch"))
    following = F.lead("committed_at").over(Window.partitionBy(*place).orderBy(ch.SEQ))
    spans = rows.withColumn("_following", following).join(after, place)
    return spans.where(F.col(ch.OP) != "d").select(
        *columns,
        ch.SEQ,
        F.col("committed_at").alias("valid_from"),
        F.coalesce("_following", "_next_stretch").alias("valid_to"),
    )

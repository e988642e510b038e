"""Keep totals per group in step with a keyed table while its changes stream in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators import changes as ch
from tablesync.operators import merge
from tablesync.streaming.last_applied import LastApplied
from tablesync.streaming.replicate import write_once


class GroupTotals:
    """Row counts and exact sums of ``measures`` per ``group``, one small table per micro-batch.

    A change takes the row that it replaces out of its old group and adds its own values to
    the new one; a delete only takes out.  Changes count by log position, so late and repeated
    ones don't distort the totals.
    """

    def __init__(self, rows: LastApplied, group: str, measures: Sequence[str]) -> None:
        self.rows, self.group, self.measures = rows, group, list(measures)

    def _path(self, epoch: int) -> str:
        return f"{self.rows.folder}/totals/epoch={epoch}"

    def _sums(self, parts: DataFrame) -> DataFrame:
        """Add up rows of group, ``n_rows``, and each measure with the number of its values."""
        sums = [F.sum("n_rows").alias("n_rows")]
        for m in self.measures:
            # Types stay those of the first totals, whatever a sum would widen them to.
            sums += [F.sum(m).cast(parts.schema[m].dataType).alias(m), F.sum(f"n_{m}").alias(f"n_{m}")]
        return parts.groupBy(self.group).agg(*sums).where("n_rows <> 0")

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        columns = [F.lit(sign).cast("long").alias("n_rows")]
        for m in self.measures:
            wide = "decimal(32,6)" if rows.schema[m].dataType.typeName() == "decimal" else "long"
            columns += [
                (F.coalesce(m, F.lit(0)) * sign).cast(wide).alias(m),
                F.when(F.col(m).isNull(), 0).otherwise(sign).cast("long").alias(f"n_{m}"),
            ]
        return rows.select(self.group, *columns)

    def start(self, snapshot: DataFrame) -> None:
        """Begin with the rows of a snapshot."""
        older = {c: F.lit(None).cast("long") for c in self.rows.order}
        self.rows.start(snapshot.withColumns({ch.OP: F.lit(None).cast("string"), **older}))
        write_once(self._sums(self._signed(snapshot, 1)), self._path(-1))

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Take one micro-batch of changes into the totals; invalid rows are set aside."""
        invalid = ~ch.is_valid_change(self.rows.key)
        write_once(batch.where(invalid), f"{self.rows.folder}/quarantine/epoch={epoch}")
        latest = merge.latest_by_key(batch.where(~invalid).select(*self.rows.columns), self.rows.key, self.rows.order)
        counted = self.rows.apply(latest, epoch)
        replaced = counted.where("_was IS NOT NULL").select("_was.*")
        moves = self._signed(counted.where(f"{ch.OP} <> 'd'"), 1)
        moves = moves.unionByName(self._signed(replaced.where(f"{ch.OP} IS DISTINCT FROM 'd'"), -1))
        before = self.rows.spark.read.parquet(self._path(epoch - 1))
        write_once(self._sums(before.unionByName(moves)), self._path(epoch))

    def current(self) -> DataFrame:
        """The totals now: the group, ``n_rows`` and each measure's sum, null where the group has no value."""
        found = self.rows.spark.read.parquet(self._path(self.rows.epochs() - 1))
        return found.select(self.group, "n_rows", *[F.when(F.col(f"n_{m}") > 0, F.col(m)).alias(m) for m in self.measures])

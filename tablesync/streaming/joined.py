"""Keep a joined table in step while both of its sides change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators import changes as ch
from tablesync.operators import merge
from tablesync.streaming.last_applied import LastApplied
from tablesync.streaming.replicate import write_once


class JoinedTable:
    """Rows with the columns of the row that their ``reference`` names, such as orders with their customer.

    ``rows`` and ``others`` remember the last change of each key on either side; both have
    ``_op`` and are ordered by ``_seq``.  A change of a referenced row alters all rows that refer
    to it, also those written long before.  A row whose reference leads nowhere stays, with nulls.
    """

    def __init__(self, folder: str, rows: LastApplied, others: LastApplied, reference: str) -> None:
        self.rows, self.others, self.reference = rows, others, reference
        self.added = [c for c in others.columns if c not in (others.key, ch.OP, *others.order)]
        columns = [*(c for c in rows.columns if c not in rows.order), *self.added]
        self.joined = LastApplied(rows.spark, folder, rows.key, columns, ["_epoch"], rows.fold_every)

    def _present(self, row: str | None = None) -> Column:
        """What other rows see of a referenced row: null once it is deleted."""
        of = F.col if row is None else F.col(row).getField
        return F.when(F.coalesce(of(ch.OP) != "d", F.lit(True)), F.struct(*[of(c).alias(c) for c in self.added]))

    def _join(self, rows: DataFrame, others: DataFrame, epoch: int | None) -> DataFrame:
        seen = others.select(F.col(self.others.key).alias(self.reference), self._present().alias("_seen"))
        joined = rows.join(seen, self.reference, "left").withColumn("_epoch", F.lit(epoch).cast("long"))
        return joined.withColumns({c: F.col("_seen")[c] for c in self.added}).select(*self.joined.columns)

    def start(self, rows: DataFrame, others: DataFrame) -> None:
        """Begin with the rows that both sides hold before their first change."""
        sides = []
        for side, held in ((self.rows, rows), (self.others, others)):
            held = held.withColumns({ch.OP: F.lit(None).cast("string"), ch.SEQ: F.lit(None).cast("long")})
            side.start(held)
            sides.append(held)
        self.joined.start(self._join(*sides, None))

    def _latest(self, side: LastApplied, changes: DataFrame, epoch: int) -> DataFrame:
        valid = ch.is_valid_change(side.key)
        write_once(changes.where(~valid), f"{side.folder}/quarantine/epoch={epoch}")
        return merge.latest_by_key(changes.where(valid).select(*side.columns), side.key, side.order)

    def add(self, row_changes: DataFrame, other_changes: DataFrame, epoch: int) -> None:
        """Take one micro-batch of changes of both sides into the joined table."""
        own = self.rows.add(self._latest(self.rows, row_changes, epoch), epoch).select(self.rows.key, F.lit(True).alias("_own"))
        moved = self.others.apply(self._latest(self.others, other_changes, epoch), epoch)
        before = F.when(F.col("_was").isNotNull(), self._present("_was"))
        moved = moved.where(~before.eqNullSafe(self._present()))  # changes of other columns concern no one
        moved = moved.select(F.col(self.others.key).alias(self.reference), F.lit(True).alias("_moved"))
        rows = self.rows.after(epoch).join(own, self.rows.key, "left").join(moved, self.reference, "left")
        self.joined.add(self._join(rows.where("_own OR _moved"), self.others.after(epoch), epoch), epoch)

    def run(self, row_changes: DataFrame, other_changes: DataFrame) -> None:
        """Follow two change streams until neither has more; they share one saved position."""
        both = row_changes.select(F.struct("*").alias("_row")).unionByName(
            other_changes.select(F.struct("*").alias("_other")), allowMissingColumns=True
        )

        def each(batch: DataFrame, epoch: int) -> None:
            self.add(*(batch.where(f"{side} IS NOT NULL").select(f"{side}.*") for side in ("_row", "_other")), epoch)

        self.joined.follow(both, each)

    def current(self) -> DataFrame:
        """The joined table now."""
        found = self.joined.current().where(f"{ch.OP} IS DISTINCT FROM 'd'")
        return found.drop(ch.OP, "_epoch")

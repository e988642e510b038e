"""Stage-and-merge writes: each batch lands in a stage, is checked, then merged once.

Bulk targets take a batch fastest as one set-based statement over a staging
table rather than row-by-row upserts.  For every batch the writer:

1. refuses column types the target cannot store, before anything is written;
2. fills a stage named for the batch and this attempt;
3. checks the stage's row count against the batch and refills it on mismatch;
4. merges the stage into the target in one step covering updates, inserts and
   deletes (rows whose operation is ``d`` are delete markers);
5. drops the stage.

:class:`StagedTarget` does this for a Parquet target kept merge-on-read: the
merge is an atomic rename of the stage into the target's delta folders, so a
batch's rows become visible all at once.  :func:`merge_statement` builds the
equivalent SQL ``MERGE`` for a database target reached over JDBC, with every
identifier quoted so that schema-qualified names, reserved words and
mixed-case columns need no special handling.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablesync.operators import changes as ch
from tablesync.operators import merge
from tablesync.streaming.replicate import Replicator, StopAfterBatch, fs_for, write_once

# Spark types a bulk target can store.
STORABLE_TYPES = (
    T.StringType, T.BooleanType, T.BinaryType, T.DecimalType, T.ByteType, T.ShortType,
    T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType, T.TimestampType,
    T.TimestampNTZType, T.ArrayType,
)
# Times a stage is refilled when its count does not match the batch.
STAGE_ATTEMPTS = 3


def refuse_unstorable(schema: T.StructType) -> None:
    """Raise before any write when a column's type cannot be stored."""
    bad = [
        f"{f.name} {f.dataType.simpleString()}"
        for f in schema.fields
        if not isinstance(f.dataType, STORABLE_TYPES)
        or (isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType, T.StringType))
    ]
    if bad:
        raise ValueError("column types the target cannot store: " + ", ".join(bad))


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote each dotted part of an identifier, doubling embedded quotes."""
    return ".".join(quote + part.replace(quote, quote * 2) + quote for part in name.split("."))


def merge_statement(
    table: str, stage: str, keys: Sequence[str], columns: Sequence[str], op_col: str = "_op"
) -> str:
    """One SQL ``MERGE`` applying a stage of upserts and delete markers to ``table``."""
    q = quote_identifier
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in keys)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (
        f"MERGE INTO {q(table)} t USING {q(stage)} s ON {on} "
        f"WHEN MATCHED AND s.{q(op_col)} = 'd' THEN DELETE "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND s.{q(op_col)} <> 'd' THEN INSERT ({cols}) VALUES ({vals})"
    )


class StagedTarget(Replicator):
    """A replicated target that takes every micro-batch through a checked stage."""

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        refuse_unstorable(batch.select(*self.columns).schema)
        valid = ch.valid_changes(batch, self.key)
        reduced = self._reduce(valid).persist()
        try:
            expected = reduced.count()
            stage = None
            for _ in range(STAGE_ATTEMPTS):
                stage = self._path(f"_stage_{epoch}_{uuid.uuid4().hex}")
                reduced.write.mode("errorifexists").parquet(stage)
                if self.spark.read.parquet(stage).count() == expected:
                    break
                self._drop(stage)
                stage = None
            if stage is None:
                raise RuntimeError(f"stage for micro-batch {epoch} never matched the batch")
            self._merge(stage, epoch)
            self._drop(stage)
            invalid = batch.where(~ch.is_valid_change(self.key))
            write_once(invalid, self._path(f"quarantine/epoch={epoch}"))
        finally:
            reduced.unpersist()
        if self.stop_after_epoch is not None and epoch >= self.stop_after_epoch:
            raise StopAfterBatch(f"stopped after writing micro-batch {epoch}")

    def _reduce(self, valid: DataFrame) -> DataFrame:
        extra = [c for c in self.order if c not in self.columns]
        return merge.latest_by_key(
            valid.select(*self.columns, ch.OP, *extra), self.key, self.order
        )

    def _merge(self, stage: str, epoch: int) -> None:
        """Make the stage the micro-batch's delta in one rename."""
        fs, src = fs_for(self.spark, stage)
        _, dst = fs_for(self.spark, self._path(f"deltas/epoch={epoch}"))
        fs.mkdirs(dst.getParent())
        if fs.exists(dst):
            # Merged before the position was recorded: the replay adds nothing.
            return
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not merge stage {stage}")

    def _drop(self, stage: str) -> None:
        fs, p = fs_for(self.spark, stage)
        if fs.exists(p):
            fs.delete(p, True)


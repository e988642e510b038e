"""Windowed counts of a change feed as a Structured Streaming job.

Every micro-batch of the file stream writes the log position, hour and operation
of its valid changes.  The counts are taken over these, each position once, so a
change counts however late it arrives and however often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.times import utc_hour_start
from tablesync.operators import changes as ch
from tablesync.streaming.replicate import write_once


def hourly_change_counts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_dir: str,
    key: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Run the stream over every file in ``source_dir``; return the final counts."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    positions = stream.where(ch.is_valid_change(key)).select(
        ch.SEQ, utc_hour_start(F.col("committed_at")).alias("window_start"), F.col(ch.OP).alias("op")
    )

    def keep(found: DataFrame, epoch: int) -> None:
        write_once(found.distinct(), f"{out_dir}/positions/epoch={epoch}")

    query = (
        positions.writeStream.foreachBatch(keep)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    found = spark.read.parquet(f"{out_dir}/positions").dropDuplicates([ch.SEQ])
    return found.groupBy("window_start", "op").agg(F.count("*").alias("changes"))

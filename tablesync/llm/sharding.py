"""Cut a corpus into shards that each hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled with
a seed and given their fractional rank, (rank - 0.5) / rows of the source.
Sorting the whole corpus by fractional rank interleaves the sources in
proportion, so any contiguous cut has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators.ordering import global_row_number

SHARDS = 8
SEED = 17


def interleave(
    docs: DataFrame, shards: int, seed: int = SEED, key: str = "doc_id", stratum: str = "source"
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most.  A null stratum counts as the empty one.
    Repeated rows each take a slot of their own; an empty table stays empty.
    Ranks are taken within (source, hash range), so a source holding most rows
    is spread over as many tasks as ``spark.sql.shuffle.partitions`` says.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = docs.count()
    shuffled = docs.withColumns(
        {
            "_stratum": F.coalesce(F.col(stratum).cast("string"), F.lit("")),
            "_draw": F.xxhash64(F.lit(seed), F.col(key)),
        }
    ).withColumn("_range", F.floor((F.col("_draw") / 2.0**64 + 0.5) * ranges))
    earlier = Window.partitionBy("_stratum").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = shuffled.groupBy("_stratum", "_range").agg(F.count("*").alias("_n")).select(
        "_stratum",
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_stratum")).alias("_rows"),
    )
    inside = Window.partitionBy("_stratum", "_range").orderBy("_draw", key)
    ranked = shuffled.withColumn("_rank", F.row_number().over(inside)).join(counts, ["_stratum", "_range"])
    fraction = ranked.withColumn("_part", (F.col("_before") + F.col("_rank") - 0.5) / F.col("_rows"))
    placed = global_row_number(
        fraction, F.floor(F.col("_part") * ranges), [F.col("_part"), F.xxhash64("_stratum")], "_pos"
    )
    at = F.col("_pos") - 1
    shard = F.expr(f"(_pos - 1) * {shards} div {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", at - first).drop(
        "_stratum", "_draw", "_range", "_rank", "_before", "_rows", "_part", "_pos"
    )


def write_shards(docs: DataFrame, path: str, shards: int, rows_per_file: int = 100_000) -> None:
    """Write the corpus as one folder per shard, its rows in slot order in files of bounded size."""
    placed = interleave(docs, shards).withColumn("_file", F.floor(F.col("slot") / rows_per_file))
    placed.repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file").write.partitionBy(
        "shard"
    ).parquet(path)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )

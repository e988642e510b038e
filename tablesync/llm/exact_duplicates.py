"""Find documents with equal texts by splitting them byte for byte, most significant bytes first.

Documents are first parted by length and leading bytes, then every part is parted again by
its next, longer stretch of bytes.  A document leaves as soon as it is alone in its part, and
a part is done when its texts have ended.  Bytes are compared with bytes: no digest decides
what is equal, and texts that differ early are never compared as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import materialize

#: Bytes that the first split looks at; each later one looks at ``GROWTH`` times as many.
FIRST_BYTES, GROWTH = 32, 64
#: A part holding more than one in ``SHARES`` of all documents is spread over several tasks.
SHARES = 1000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def _split(docs: DataFrame, width: int, total: int, name: str) -> DataFrame:
    """Part ``docs`` by the next ``width`` bytes of ``rest``.

    ``part`` is the part a document is in so far and ``spread`` over how many tasks that part
    is dealt; null in the first split, where the parts that need it are few by their share.
    """
    keyed = docs.withColumn("digit", F.substring("rest", 1, width))
    key = ["size", "part", "digit"]
    parts = keyed.groupBy(*key).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.first("spread").alias("spread")
    )
    # Written once, so that a part keeps its number when a task is repeated.
    parts = parts.filter("group_size > 1").withColumn("next_part", F.monotonically_increasing_id())
    parts = parts.withColumn("next_spread", F.floor(F.col("group_size") * SHARES / F.lit(total)) + 1)
    parts = materialize(parts, f"{name}-parts")
    if width == FIRST_BYTES:
        parts = parts.withColumn("spread", F.col("next_spread"))
        large = parts.filter("spread > 1").select("size", "digit", F.col("spread").alias("_spread"))
        # At most SHARES rows of a length and FIRST_BYTES bytes.
        keyed = keyed.join(F.broadcast(large), ["size", "digit"], "left")
        keyed = keyed.withColumn("spread", F.coalesce("_spread", F.lit(1))).drop("_spread")
    keyed = keyed.withColumn("deal", F.pmod(F.xxhash64("doc_id"), "spread"))
    dealt = parts.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1))).drop("spread")
    # Parts grow with the documents, so both sides are shuffled at every size.
    found = keyed.drop("spread").join(dealt.hint("merge"), [*key, "deal"], "left")
    going_on = F.col("next_part").isNotNull() & (F.octet_length("rest") > width)
    return materialize(
        found.select(
            "doc_id",
            "text_sha256",
            F.when(F.col("next_part").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            "size",
            F.col("next_part").alias("part"),
            F.col("next_spread").alias("spread"),
            going_on.alias("open"),
            F.when(going_on, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        ),
        name,
    )


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which document stays for its text.

    Columns: doc_id, keep_id (the least doc_id with that text), group_size (rows with that
    text), kept, and text_sha256 of the normalised text.  Texts are equal when they are so
    after :func:`normalised`; a null text is an empty one.  Rows that repeat a doc_id and its
    text are all counted, and all kept if that doc_id stays.  A row without a doc_id stays
    only if no document with that text has one.  An empty table gives an empty table.
    """
    text = normalised(F.col("text"))
    open_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("size"),
        F.lit(0).cast("long").alias("part"),
        F.lit(None).cast("long").alias("spread"),
        text.cast("binary").alias("rest"),
    )
    total, width, done = max(docs.count(), 1), FIRST_BYTES, []
    while not done or not open_docs.isEmpty():
        split = _split(open_docs, width, total, f"split-{len(done) + 1}")
        done.append(split.filter("NOT open").select("doc_id", "keep_id", "group_size", "text_sha256"))
        open_docs = split.filter("open").drop("open", "keep_id", "group_size")
        width = min(width * GROWTH, 2**31 - 1)
    stays = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return reduce(DataFrame.unionByName, done).select("doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """Keep one row of each text, that with the least doc_id; rows without a doc_id are left out of it and stay."""
    kept = equal_texts(docs.filter("doc_id IS NOT NULL")).filter("kept").select("doc_id", "text_sha256").distinct()
    named = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)).dropDuplicates(["doc_id", "text_sha256"])
    named = named.join(kept, ["doc_id", "text_sha256"], "left_semi")
    return named.select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))

"""Fixed-size document fingerprints from one pass over the shingles, in DataFrame functions only.

One-permutation MinHash: every five-word shingle is hashed once, the leading bits of the
hash choose a bin and each bin keeps its least hash.  An empty bin borrows from a bin
chosen by a hash of its own number (optimal densification).  The low-order byte of each
bin is stored; likeness is the share of equal bytes, corrected for chance agreement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Low-order bits kept of each bin.
KEPT_BITS = 8
#: Prime modulus of the hash that orders the bins an empty bin may borrow from.
PRIME = 8191


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``, however often."""
    return F.transform(F.array(value), body)[0]


def shingles(text: Column) -> Column:
    """The hashes of all runs of five lower-case words; a shorter text has one run of all its words."""

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        run = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
        )
        return F.when(F.size(words) > 0, run).otherwise(F.array().cast("array<bigint>"))

    # Punctuation and white space part words.
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def fingerprint_bins(text: Column) -> Column:
    """The low-order byte of each bin; all zeros for a text without words."""

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - BIN_BITS).cast("int")

    def low(x: Column) -> Column:
        return x.bitwiseAND((1 << KEPT_BITS) - 1)

    def fill(least: Column) -> Column:
        held = F.map_from_arrays(F.transform(least, bin_of), F.transform(least, low))

        def borrow(i: Column) -> Column:
            # The order of the candidates depends on i alone, so alike texts borrow alike.
            def order(x: Column) -> Column:
                return ((i * 2477 + 1009) % PRIME * (bin_of(x) + 1) + i * 4099) % PRIME

            return low(F.array_min(F.transform(least, lambda x: order(x) * (1 << KEPT_BITS) + low(x))))

        return _let(
            held, lambda bins: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(bins[i], borrow(i)))
        )

    def least_in_bin(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    empty = F.array_repeat(F.lit(0).cast("bigint"), BINS)
    return _let(
        _let(F.sort_array(shingles(text)), least_in_bin), lambda least: F.when(F.size(least) > 0, fill(least)).otherwise(empty)
    )


def packed(bins: Column) -> Column:
    """The fingerprint as text: two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x), KEPT_BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles from their bins, 0 to 1."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-KEPT_BITS
    return F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows in ``doc_id`` order; the first follows the last.

    The order is cut into ranges, one task each.  The first row of a range is also added,
    marked, to the end of the range before it.  Rows without a doc_id come first.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    cuts = [k / ranges for k in range(1, ranges)]
    borders = sorted(set(ids.approxQuantile("doc_id", cuts, 0.1 / ranges))) if cuts else []
    border_list = F.array(*(F.lit(int(b)) for b in borders)).cast("array<bigint>")
    in_range = F.size(F.filter(border_list, lambda b: b <= F.col("doc_id")))
    # One row for each range reaches the driver.
    heads = ids.groupBy(in_range.alias("range")).agg(F.min("doc_id").alias("head")).orderBy("range").collect()
    heads = [r for r in heads if r["head"] is not None]
    rows = docs.withColumns({"_range": in_range, "_mark": F.lit(False)})
    if heads:
        before = F.create_map(
            *(F.lit(x) for r, previous in zip(heads, [heads[-1], *heads], strict=False) for x in (r["head"], previous["range"]))
        )
        firsts = docs.filter(F.col("doc_id").isin([r["head"] for r in heads]))
        rows = rows.unionByName(firsts.withColumns({"_range": before[F.col("doc_id")], "_mark": F.lit(True)}))
    following = Window.partitionBy("_range").orderBy("_mark", "doc_id")
    return (
        rows.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .filter("NOT _mark")
        .drop("_range", "_mark")
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text whose second half the next document replaces.

    A null text is read as empty.  Texts without words have equal fingerprints.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(texts.withColumn("bins", fingerprint_bins(F.col("text"))), ["text", "bins"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)
    )
    both = marked.select("doc_id", n.cast("long").alias("n_chars"), "bins", "next_bins", edited.alias("edited"))
    both = both.withColumn("edited_bins", fingerprint_bins(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        F.coalesce(likeness(F.col("bins"), F.col("next_bins")), F.lit(0.0)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its likeness to an edited text and to its neighbour."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet"))

"""Find benchmark passages in training documents, substitutions included, by spaced-seed hashes.

A mask reads five of up to six words in a row and ignores the rest, so a changed word
spoils few hashes.  Together the masks hit every stretch of 15 words with up to three
words replaced.  Documents and benchmark are joined on these hashes, and the texts are
then compared word by word around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.words import mix, slices, spread, word_hashes
from tablesync.session import materialize

#: Word places that each mask reads.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: Benchmark texts of so few words are found word for word; of one or two words, only as a whole document.
SHORT = (1, 2, 3, 4)
#: Least words of an overlap; a benchmark text of fewer words has to be there in full length.
OVERLAP_WORDS = 13
#: Least share of equal words in an overlap.
IDENTITY = 0.8
#: Bits of the filter that documents are screened with (4 MB), whatever the benchmark's size.
FILTER_BITS = 25
#: Alignments cut out of documents at once.
ALIGNMENTS = 10_000

SEEDS = "id long, place int, seed long"


def _seeds(words: np.ndarray, first: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every masked run of words, and of the short runs.

    These are whole texts only, for benchmark texts and for runs that many documents hold anyway.
    """
    size, found = np.diff(first), []
    for number, mask in enumerate([*MASKS, *map(range, SHORT)]):
        short = number >= len(MASKS)
        runs = size == len(mask) if short and (whole or len(mask) < 3) else np.maximum(size - mask[-1], 0)
        doc, place = spread(runs.astype(np.int64))
        at, total = first[doc] + place, np.full(len(doc), number + 1, dtype=np.uint64)
        for step in mask:
            total = mix(total) + words[at + step]
        found.append((doc, place, mix(total)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _seed_table(batch: pa.RecordBatch, keep: np.ndarray | None = None) -> pa.RecordBatch:
    doc, place, seed = _seeds(*word_hashes(batch.column("text")), whole=keep is None)
    if keep is not None:
        slot = seed >> np.uint64(64 - FILTER_BITS)
        hit = (keep[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
        doc, place, seed = doc[hit], place[hit], seed[hit]
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(pa.array(doc)), pa.array(place.astype(np.int32)), pa.array(seed.view(np.int64))],
        names=["id", "place", "seed"],
    )


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """The masked hashes of all benchmark texts."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _seed_table(part)

    return benchmark.mapInArrow(seeds, SEEDS)


def screen(seeds: DataFrame) -> np.ndarray:
    """A bit for each leading part of a hash that occurs; its size is fixed, so it may be sent to all tasks."""
    slot = f"shiftrightunsigned(seed, {64 - FILTER_BITS})"
    bits = F.expr(f"bit_or(shiftleft(1, cast({slot} & 7 as int)))").alias("bits")
    rows = seeds.groupBy(F.expr(f"{slot} div 8").alias("byte")).agg(bits).toPandas()
    filled = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    filled[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return filled


def best_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the longest stretch whose share of equal words is high enough.

    ``same`` says for each aligned pair of words whether they are equal.
    """
    score = np.concatenate([[0], np.cumsum(np.where(same, 1 - IDENTITY, -IDENTITY))]).round(6)
    highest = np.maximum.accumulate(score[::-1])[::-1]
    best = (0, 0)
    for start in np.flatnonzero(same):
        end = int(np.searchsorted(-highest, -score[start], side="right")) - 1
        if end - start > best[1] - best[0]:
            best = (int(start), end)
    return *best, int(same[best[0] : best[1]].sum())


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each benchmark text."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, first = word_hashes(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], names=["item_id", "item"])


def _aligned_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each alignment, the document's words that lie beside the benchmark text."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, first = word_hashes(part.column("text"))
            every = pc.list_parent_indices(part.column("tries")).to_numpy()
            flat = part.column("tries").flatten()
            for k in range(0, len(every), ALIGNMENTS):
                doc, tries = every[k : k + ALIGNMENTS], flat.slice(k, ALIGNMENTS)
                shift, length = (tries.field(c).to_numpy().astype(np.int64) for c in ("shift", "length"))
                low = np.maximum(shift, 0)
                size = np.minimum(shift + length, np.diff(first)[doc]) - low
                owner, place = spread(size)
                held = words[(first[doc] + low)[owner] + place].view(np.int64)
                bounds = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)),
                        tries.field("item_id"),
                        tries.field("shift"),
                        pa.ListArray.from_arrays(bounds, pa.array(held)),
                    ],
                    names=["doc_id", "item_id", "shift", "held"],
                )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The overlap of each alignment, if it is long enough."""
    for batch in batches:
        rows = []
        for doc_id, item_id, shift, held, item in zip(*(batch.column(c) for c in batch.schema.names), strict=True):
            move, beside, words = shift.as_py(), held.values.to_numpy(), item.values.to_numpy()
            low = max(0, -move)
            size = min(len(words) - low, len(beside))
            start, end, equal = best_overlap(beside[:size] == words[low : low + size])
            if end - start >= min(OVERLAP_WORDS, max(len(words), 1)):
                at = low + start
                rows.append((doc_id.as_py(), item_id.as_py(), at + move, at, end - start, equal))
        if rows:
            types = (pa.int64(), pa.int64(), *[pa.int32()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                names=["doc_id", "item_id", "doc_word", "item_word", "words", "equal_words"],
            )


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The overlaps of documents with benchmark texts, one row for each pair and alignment.

    Columns: doc_id, item_id, doc_word and item_word (where the overlap starts), words,
    equal_words.  Benchmark texts of three or four words are found word for word, those of one
    or two only where a document holds nothing else.  Null texts, texts without words and rows
    without an id have no overlap.  Repeated rows count once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").dropna().distinct()
    seeds = materialize(benchmark_seeds(items), "benchmark-seeds")
    keep = spark.sparkContext.broadcast(screen(seeds))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _seed_table(part, keep.value)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").dropna()
    found = texts.mapInArrow(hits, SEEDS).join(
        seeds.select("seed", F.col("id").alias("item_id"), F.col("place").alias("item_place")), "seed"
    )
    alignments = found.select(
        F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift")
    )
    alignments = materialize(alignments.distinct(), "alignments")

    # These words and the documents' stretches are written out, so that no task needs two Python workers at once.
    item_words = materialize(items.mapInArrow(_word_lists, "item_id long, item array<long>"), "benchmark-words")
    longest = item_words.groupBy("item_id").agg(F.max(F.size("item")).alias("length"))
    tries = alignments.join(longest, "item_id").groupBy("doc_id")
    tries = tries.agg(F.collect_list(F.struct("item_id", "shift", "length")).alias("tries"))
    aligned = texts.withColumnRenamed("id", "doc_id").join(tries, "doc_id").select("doc_id", "text", "tries")
    stretches = aligned.mapInArrow(_aligned_words, "doc_id long, item_id long, shift int, held array<long>")
    found = materialize(stretches, "stretches").join(item_words, "item_id").select("doc_id", "item_id", "shift", "held", "item")
    return found.mapInArrow(
        _verify, "doc_id long, item_id long, doc_word int, item_word int, words int, equal_words int"
    ).distinct()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark passage; rows without a doc_id stay."""
    found = contaminated_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return contaminated_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )

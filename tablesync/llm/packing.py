"""Pack tokenised documents into as few training sequences as possible.

Piece lengths are at most one sequence long, so the packing problem is a
histogram with as many bars as a sequence has tokens, whatever the corpus size.
The driver solves that histogram and executors place the pieces by it:

1. Dominance reduction: for the longest pieces first, a set of partners that
   dominates every other choice (every alternative fits in its place) is fixed.
2. Best fit, longest first, packs what no such set could be proven for.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.token_ids import ENCODED_BYTES, as_binary, encoder
from tablesync.llm.words import slices, spread
from tablesync.session import materialize

SEQUENCE_TOKENS = 1024
#: Chunks of text remembered within a task; packing leaves memory to the sorting around it.
REMEMBERED = 200_000
END_ID = 2

PIECES = (
    "doc_id long, piece int, start long, length int, ids binary, _task int, _nth long"
)
PLAN = "length int, _from long, _to long, _sequence long, _offset int, _copies int"

#: A group of equal sequences: how many, and (length, copies) of the pieces in each.
Group = tuple[int, tuple[tuple[int, int], ...]]


def reduce_by_dominance(counts: dict[int, int], size: int) -> tuple[list[Group], dict[int, int]]:
    """Fix sequences that some best packing holds; return them and the lengths left over.

    For a length ``a`` let ``b`` be the longest partner that fits.  {a, b} dominates if it
    fills the sequence, or if no two others fit beside ``a``, or if no three do and the best
    two are no longer than ``b``: whatever another packing puts beside ``a`` fits in place of ``b``.
    """
    left = {n: c for n, c in counts.items() if c}
    fixed: list[Group] = []

    def take(*lengths: int) -> None:
        need = {n: lengths.count(n) for n in lengths}
        times = min(left[n] // k for n, k in need.items())
        fixed.append((times, tuple(need.items())))
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]

    for a in sorted(left, reverse=True):
        while a in left:
            room = size - a
            others = sorted(n for n in left if n <= room and (n != a or left[a] > 1))
            if not others:
                take(a)
                continue
            b = others[-1]
            small = [n for n in others[:3] for _ in range(min(3, left[n] - (n == a)))][:3]
            fits_two = len(small) > 1 and small[0] + small[1] <= room
            fits_three = len(small) > 2 and sum(small) <= room
            if b < room and fits_two and (fits_three or _best_pair(others, left, a, room) > b):
                break
            take(a, b)
    return fixed, left


def _best_pair(others: list[int], left: dict[int, int], a: int, room: int) -> int:
    """The largest total of two of ``others`` that fits in ``room``."""
    best, low, high = 0, 0, len(others) - 1
    while low <= high:
        pair = others[low] + others[high]
        if pair > room or (low == high and left[others[low]] - (others[low] == a) < 2):
            high -= 1
        else:
            best = max(best, pair)
            low += 1
    return best


def best_fit(counts: dict[int, int], size: int) -> list[Group]:
    """Best-fit decreasing on a histogram: each length goes to the fullest sequences it fits."""
    rooms: dict[int, list[Group]] = defaultdict(list)
    for n in sorted(counts, reverse=True):
        wanted = counts[n]
        for room in [*sorted(r for r in rooms if r >= n and r < size), size]:
            each = room // n
            groups = [(-(-wanted // each), ())] if room == size else rooms.pop(room, [])
            for times, held in groups:
                full = min(times, wanted // each)
                rest = min(wanted - full * each, each) if full < times else 0
                wanted -= full * each + rest
                for some, copies in ((full, each), (1 if rest else 0, rest)):
                    if some:
                        rooms[room - copies * n].append((some, (*held, (n, copies))))
                untouched = times - full - (1 if rest else 0)
                if untouched:
                    rooms[room].append((untouched, held))
            if not wanted:
                break
    return [group for groups in rooms.values() for group in groups]


def placements(groups: list[Group]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by their rank among pieces of that length.

    Rows: length, first rank, end rank, first sequence, offset, copies in a sequence.
    """
    rows, used, sequence = [], defaultdict(int), 0
    for times, held in groups:
        offset = 0
        for n, copies in held:
            rows.append((n, used[n], used[n] + times * copies, sequence, offset, copies))
            used[n] += times * copies
            offset += n * copies
        sequence += times
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Encode every document, append ``end_id`` and cut longer ones into pieces of ``size``.

    A null text is read as empty.  Only a document's first piece may be shorter than
    ``size``.  ``_nth`` numbers the pieces of one length within the task that made them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        with encoder(tokenizer, REMEMBERED, keep=False) as known:
            for batch in batches:
                for part in slices(batch, "text", ENCODED_BYTES // 2):
                    ids, n = known.encode(part.column("text"), end_id)
                    doc, piece = spread(-(-n // size))
                    head = ((n - 1) % size + 1)[doc]
                    length = np.where(piece == 0, head, size)
                    start = np.where(piece == 0, 0, head + (piece - 1) * size)
                    order, copies = np.argsort(length, kind="stable"), np.bincount(length, minlength=size + 1)
                    nth = np.empty(len(length), dtype=np.int64)
                    nth[order] = seen[length[order]] + spread(copies)[1]
                    seen += copies
                    names = part.column("doc_id").take(pa.array(doc))
                    rows = (names, piece, start, length, as_binary(ids, length), np.full(len(doc), task), nth)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c).cast(t) for c, t in zip(rows, _PIECE_TYPES, strict=True)],
                        names=[c.split()[0] for c in PIECES.split(", ")],
                    )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its ids, sequence and offset in the sequence.

    Columns: doc_id, piece, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), sequence_id, offset.  Repeated rows are packed
    as often as they occur; an empty table gives no sequences.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer, size, end_id), "pieces")
    per_task = materialize(pieces.groupBy("length", "_task").agg(F.count("*").alias("_n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    fixed, left = reduce_by_dominance(counts, size)
    # From an Arrow table, as rows would start Python workers on the executors only to be read.
    plan = np.array(placements(fixed + best_fit(left, size)), dtype=np.int64).reshape(-1, len(PLAN.split(", ")))
    plan = spark.createDataFrame(pa.table([*plan.T], names=[c.split()[0] for c in PLAN.split(", ")]), PLAN)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    here = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # The plan has a few rows for each possible length, however large the corpus is.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & here)
    return placed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids",
        F.expr("_sequence + (_rank - _from) div _copies").alias("sequence_id"),
        (F.col("_offset") + (F.col("_rank") - F.col("_from")) % F.col("_copies") * F.col("length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: sequence_id, doc_ids in order, length, ids."""
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids", "length")))
    return packed.groupBy("sequence_id").agg(held.alias("_held")).select(
        "sequence_id",
        F.col("_held.doc_id").alias("doc_ids"),
        F.aggregate("_held.length", F.lit(0).cast("long"), lambda total, n: total + n).alias("length"),
        F.expr("unhex(array_join(transform(_held.ids, x -> hex(x)), ''))").alias("ids"),
    )


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document, with the checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(docs, tokenizer_text("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )

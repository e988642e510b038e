"""Delete passages that an earlier part of the corpus already holds, by winnowing line hashes.

A line is split at sentence ends, so a passage pasted into the middle of a line is
found too.  Every run of lines with at least ``MIN_WORDS`` words is a window; the
least line hash in a window is its fingerprint.  Equal runs have equal fingerprints,
so only windows whose fingerprint occurs again can be repeats.  These are compared
whole, and overlapping repeats join into the longest repeated run around a fingerprint.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.near_duplicates import SHINGLE_SETS, SHINGLE_WORDS, SIMILARITY, shingle_batches, similar_pairs
from tablesync.llm.words import SLICE_BYTES, mix, slices, span_hashes, spread, text_buffer, wide_characters, word_spans
from tablesync.session import discard, materialize

#: Shorter runs are left alone: a few common words recur by chance.
MIN_WORDS = 8
#: Signs that end a sentence without a space after them.
SENTENCE_ENDS = [ord(c) for c in "。｡！？।؟۔"]
#: The arrays for lines take about thirty times the bytes of their texts, so these come in smaller slices.
LINE_SLICE = SLICE_BYTES // 4

Batches = Iterator[pa.RecordBatch]

FINGERPRINTS = (
    "doc_id long, words int, fingerprint long, "
    "runs array<struct<run: long, start: int, end: int, words: int>>"
)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, words, start byte and end byte (in its text) of each line, and each text's first line."""
    data, starts, ends, first = word_spans(texts)
    _, bounds = text_buffer(texts)
    body = data[:-8]
    stop = body == 10
    closes = (body[:-1] == 46) | (body[:-1] == 33) | (body[:-1] == 63)
    stop[1:] |= closes & ((body[1:] == 32) | (body[1:] == 10))
    _, after, code = wide_characters(data)
    stop[after[np.isin(code, SENTENCE_ENDS)] - 1] = True
    line_of_byte = np.cumsum(stop)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    line = line_of_byte[starts] if len(starts) else np.zeros(0, dtype=np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(new)
    words = np.diff(np.append(head, len(starts)))
    _, place = spread(words)
    hashes = mix(span_hashes(data, starts, ends) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.add.reduceat(hashes, head) if len(head) else np.zeros(0, dtype=np.uint64)
    doc = owner[head]
    last = np.append(head[1:], len(starts))[: len(head)] - 1
    return mix(total), words, starts[head] - bounds[doc], ends[last] - bounds[doc], np.searchsorted(doc, np.arange(len(first)))


def _runs(hashes: np.ndarray, words: np.ndarray, first: np.ndarray, least: int):
    """For each line, the shortest run from it with ``least`` words: start, end, hash, fingerprint's line."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    upto = np.concatenate([[0], np.cumsum(words)])
    end = np.searchsorted(upto, upto[:-1] + least)
    start = np.flatnonzero(end <= first[doc + 1]) if len(doc) else np.zeros(0, dtype=np.int64)
    end = end[start]
    run, low = np.zeros(len(start), dtype=np.uint64), start.copy()
    more, k = np.arange(len(start)), 0
    while len(more):
        here = start[more] + k
        run[more] = mix(run[more] * np.uint64(0x9E3779B97F4A7C15) + hashes[here])
        low[more] = np.where(hashes[here] < hashes[low[more]], here, low[more])
        k += 1
        more = more[start[more] + k < end[more]]
    return start, end, run, low


def fingerprints(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """One row per selected line of each document, with the runs that it stands for."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", LINE_SLICE):
                hashes, words, at, upto, first = _lines(part.column("text"))
                start, end, run, low = _runs(hashes, words, first, least)
                new = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]])) if len(low) else low
                doc = np.searchsorted(first, low[new], side="right") - 1
                total = np.concatenate([[0], np.cumsum(words)])
                size = total[first[1:]] - total[first[:-1]]
                held = pa.StructArray.from_arrays(
                    [
                        pa.array(run.view(np.int64)),
                        pa.array(at[start].astype(np.int32)),
                        pa.array(upto[end - 1].astype(np.int32)),
                        pa.array((total[end] - total[start]).astype(np.int32)),
                    ],
                    names=["run", "start", "end", "words"],
                )
                cuts = pa.array(np.append(new, len(low)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)),
                        pa.array(size[doc].astype(np.int32)),
                        pa.array(hashes[low[new]].view(np.int64)),
                        pa.ListArray.from_arrays(cuts, held),
                    ],
                    names=["doc_id", "words", "fingerprint", "runs"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL").mapInArrow(select, FINGERPRINTS)


def repeated_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Each run of lines that occurred earlier, in order of doc_id and place.

    Columns: doc_id, start, end (bytes), words, size (words of the document), and the
    document of the first occurrence with its size.  A repeat that overlaps its own first
    occurrence doesn't count.
    """
    marks = materialize(fingerprints(docs, least), "fingerprints")
    often = marks.groupBy("fingerprint").agg(F.count("*").alias("_n"), F.sum(F.size("runs")).alias("_r"))
    # Written out, so that the join reads two plain shuffles and can split a frequent fingerprint.
    often = materialize(often.filter("_n > 1 OR _r > 1").select("fingerprint"), "frequent")
    again = marks.join(often, "fingerprint")
    runs = materialize(again.select("doc_id", F.col("words").alias("size"), F.inline("runs")), "runs")
    discard(marks, often)
    place = F.struct("doc_id", "start", "end", "size")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    first = materialize(first, "first-runs")
    later = (F.col("doc_id") > F.col("first.doc_id")) | (
        (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") >= F.col("first.end"))
    )
    repeats = runs.join(first, "run").filter(later).select(
        "doc_id", "start", "end", "words", "size", F.col("first.doc_id").alias("source_doc"), F.col("first.size").alias("source_size")
    )
    repeats = materialize(repeats, "repeats")
    discard(runs, first)
    return repeats


def copies(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs doc_id and source_doc that are near duplicates once all other repeats are cut.

    Cutting a passage from both texts of a pair makes them less alike, so pairs are compared
    as they will be left, and again whenever one of their texts has lost more.
    """
    pair = ["doc_id", "source_doc"]
    small, large = F.least("size", "source_size"), F.greatest("size", "source_size")
    alike = small - SHINGLE_WORDS + 1 >= SIMILARITY * (large - SHINGLE_WORDS + 1)
    kept = materialize(runs.filter("doc_id <> source_doc").filter(alike).select(pair).distinct(), "copies")
    waiting = kept
    while not waiting.isEmpty():
        ends = waiting.select(F.explode(F.array(*pair)).alias("doc_id")).distinct()
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(ends, "doc_id", "left_semi")
        others = runs.join(kept, pair, "left_anti").join(ends, "doc_id", "left_semi")
        left = materialize(cut_runs(texts, others, shingle_batches, SHINGLE_SETS), "copy-shingles")
        near = similar_pairs(waiting.toDF("a", "b"), left).toDF(*pair)
        lost = materialize(waiting.join(near, pair, "left_anti"), "no-copies")
        discard(left)
        kept = materialize(kept.join(lost, pair, "left_anti"), "copies")
        shorter = lost.select("doc_id").distinct()
        waiting = kept.join(shorter, "doc_id", "left_semi").unionByName(
            kept.join(shorter.toDF("source_doc"), "source_doc", "left_semi")
        )
        waiting = materialize(waiting.distinct(), "changed-copies")
    return kept


def drop_repeated_runs(docs: DataFrame, keep_copies: bool = False, least: int = MIN_WORDS) -> DataFrame:
    """Cut later repeats out of ``text``; add ``removed_runs`` and ``removed_chars``.

    With ``keep_copies`` a near duplicate of an earlier document keeps what both have in
    common, to be judged whole by a near-duplicate search.  Runs repeated from elsewhere
    are cut from both.  Null and empty texts and rows without a doc_id stay as they are;
    rows that share a doc_id are cut alike.
    """
    runs = repeated_runs(docs, least)
    if keep_copies:
        runs = runs.join(copies(docs, runs), ["doc_id", "source_doc"], "left_anti")
    return cut_runs(docs, runs)


def cut_runs(docs: DataFrame, runs: DataFrame, then: Callable[[Batches], Batches] | None = None, schema: str = "") -> DataFrame:
    """Cut the given runs out of ``text``; add ``removed_runs`` and ``removed_chars``.

    ``then`` turns the cut batches into rows of ``schema`` in the same Python worker.  As a step
    of its own it would keep a second worker, and the texts once more, beside the first.
    """
    spans = runs.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    columns = [c for c in docs.columns if c not in ("removed_runs", "removed_chars")]
    joined = docs.select(columns).join(spans, "doc_id", "left")
    place = columns.index("text")

    def cut(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts, runs_cut, chars = batch.column("text").to_pylist(), [], []
            for k, spans in enumerate(batch.column("_spans").to_pylist()):
                text, count, gone = texts[k], 0, 0
                if text is not None and spans:
                    raw, kept, upto = text.encode(), [], 0
                    for span in spans:
                        if span["start"] > upto or not count:
                            count += 1
                            kept.append(raw[upto : span["start"]])
                        upto = max(upto, _after(raw, span["end"]))
                    texts[k] = b"".join([*kept, raw[upto:]]).decode()
                    gone = len(text) - len(texts[k])
                runs_cut.append(count)
                chars.append(gone)
            arrays = [batch.column(c) for c in columns]
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(runs_cut, pa.int32()), pa.array(chars, pa.int32())],
                names=[*columns, "removed_runs", "removed_chars"],
            )

    if then is not None:
        return joined.mapInArrow(lambda batches: then(cut(batches)), schema)
    schema = docs.select(columns).withColumns({"removed_runs": F.lit(0), "removed_chars": F.lit(0)}).schema
    return joined.mapInArrow(cut, schema)


def _one_of(categories: tuple[str, ...]) -> bytes:
    """A pattern for the UTF-8 bytes of one non-ASCII character of these Unicode categories."""
    found = [chr(c).encode() for c in range(128, 0x20000) if unicodedata.category(chr(c)) in categories]
    return b"|".join(
        re.escape(lead) + b"[" + b"".join(re.escape(c[-1:]) for c in group) + b"]"
        for lead, group in groupby(found, lambda c: c[:-1])
    )


#: Opening brackets and quotes belong to what follows.
_TAIL = re.compile(
    rb"(?:[^\w\s\x80-\xff]|" + _one_of(("Pc", "Pd", "Pe", "Pf", "Po")) + rb")*(?:\s|" + _one_of(("Zs", "Zl", "Zp")) + rb")*"
)


def _after(raw: bytes, end: int) -> int:
    """Where the next line begins: past the punctuation and white space that follow a run."""
    return _TAIL.match(raw, end).end()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents, or its own start, already hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_runs(docs)

"""Find near-duplicate documents: weighted MinHash by darts, banded joins and an exact check.

A text is the multiset of its five-word shingles; two texts are near duplicates if
the weighted Jaccard similarity of these is 0.8 or more.  A document's class is the
least ``doc_id`` among the documents it is linked to, directly or through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.words import mix, occurrence_cells, shingle_hashes, slices, word_hashes
from tablesync.session import discard, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share no band with probability (1 - 0.8 ** 6) ** 32, about 6 in 100,000.
BANDS, ROWS = 32, 6
#: Texts in a block, and shingles compared at once, where texts of a bucket are compared all with all.
BLOCK, COLUMNS = 256, 4096

SHINGLE_SETS = "doc_id long, cells array<int>"


def dart_signatures(cells: np.ndarray, doc: np.ndarray, docs: int, coordinates: int) -> np.ndarray:
    """A weighted MinHash signature for each document by throwing darts at its elements.

    Every unit cell of an element's weight is hit by the same random darts in all
    documents: their ranks are the arrivals of a unit-rate Poisson process, their
    coordinates are uniform.  The earliest dart of each coordinate is kept.  A document
    of total weight w needs ranks up to about (k ln k + 2k) / w only, so the work per
    document is its weight plus the number of darts.  Rows of documents without cells
    are all ones.
    """
    weight = np.bincount(doc, minlength=docs)
    reach = coordinates * (np.log(coordinates) + 2) / np.maximum(weight, 1)
    best = np.full(docs * coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    while len(cells):
        live, owner, rank, throw = cells, doc, np.zeros(len(cells), dtype=np.float32), 1
        while len(live):
            dart = mix(live + np.uint64(throw * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            rank = rank - np.log(((dart >> np.uint64(40)).astype(np.float32) + 0.5) * np.float32(2.0**-24))
            hit = rank <= reach[owner]
            live, owner, rank, dart = live[hit], owner[hit], rank[hit], dart[hit]
            at = owner * coordinates + ((dart & np.uint64(0xFFFFFF)) % np.uint64(coordinates)).astype(np.int64)
            name = mix(dart) & np.uint64(0xFFFFFFFF)
            np.minimum.at(best, at, (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | name)
            throw += 1
        open_docs = (best.reshape(docs, coordinates) == np.iinfo(np.uint64).max).any(axis=1)
        again = open_docs[doc]
        cells, doc = cells[again], doc[again]
        reach = reach * 2
    return best.reshape(docs, coordinates)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each signature; equal bands at different places differ."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return occurrence_cells(*shingle_hashes(*word_hashes(texts), SHINGLE_WORDS))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, a 128-bit key of the words, and the band keys (none for a text without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                cells, doc = _cells(part.column("text"))
                keys = band_keys(dart_signatures(cells, doc, n, BANDS * ROWS), BANDS)
                worded = np.bincount(doc, minlength=n) > 0
                bands = _lists(keys[worded].ravel(), np.where(worded, BANDS, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), bands], names=["doc_id", "text_key", "bands"]
                )

    keyed = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("text_key"), "text")
    return keyed.mapInArrow(sketch, "doc_id long, text_key binary, bands array<long>")


def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``SHINGLE_SETS`` from batches with doc_id and text."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, doc = _cells(part.column("text"))
            sets = _lists((found >> np.uint64(32)).astype(np.uint32).view(np.int32), np.bincount(doc, minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "cells"])


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the document's shingles as 32-bit cells, one for each occurrence."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shingle_batches, SHINGLE_SETS)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle multisets have the similarity asked for."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("cells").alias("_x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("cells").alias("_y"))
    shared = F.size(F.array_intersect("_x", "_y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .filter(shared >= SIMILARITY * (F.size("_x") + F.size("_y") - shared))
        .select("a", "b")
    )


def _links_across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts of one bucket that are in different classes so far.

    ``members`` has band, node and root.  A bucket is cut into blocks of bounded size and
    every pair of blocks is compared in one go, in a task of its own.  Of the links found
    there, only as many are returned as connect what they connect.
    """
    buckets = members.groupBy("band").agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.count("*").alias("_n"))
    buckets = buckets.filter("_low < _high").select("band", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks"))
    rows = members.join(buckets, "band").withColumn("_own", F.pmod(F.hash("node"), "_blocks"))
    rows = rows.join(sets.withColumnRenamed("doc_id", "node"), "node")
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = [F.least("_own", "_other").alias("one"), F.greatest("_own", "_other").alias("two")]
    rows = rows.select("band", *pair, "node", "root", "cells")

    def compare(table: pa.Table) -> pa.Table:
        node, root = np.asarray(table["node"]), np.asarray(table["root"])
        linked = similar_sets(table["cells"].combine_chunks()) & (root[:, None] != root)
        label, before = np.arange(len(node)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label, len(node)).min(axis=1, initial=len(node)))
        moved = label != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[label[moved]]})

    return rows.groupBy("band", "one", "two").applyInArrow(compare, "a long, b long").distinct()


def similar_sets(cells: pa.ListArray) -> np.ndarray:
    """Which pairs of the given sets have the similarity asked for, as a square table."""
    size = np.diff(np.asarray(cells.offsets))
    owner = np.repeat(np.arange(len(size)), size)
    _, column, times = np.unique(np.asarray(cells.flatten()), return_inverse=True, return_counts=True)
    often = np.flatnonzero(times[column] > 1)  # a cell that one set alone has is never shared
    often = often[np.argsort(column[often], kind="stable")]
    column = np.cumsum(np.diff(column[often], prepend=-1) > 0) - 1
    shared = np.zeros((len(size), len(size)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(size), COLUMNS), dtype=np.float32)
        held[owner[often[here]], column[here] - low] = 1
        shared += held @ held.T
    return shared >= SIMILARITY * (size[:, None] + size - shared)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its near duplicates.

    Equal texts are one node of the search and are never paired with each other.  In each
    band bucket every text is first checked against the bucket's least text only; texts of
    a bucket that remain in different classes after that are then compared block by block.
    A text without words is like its equals only, a null text like none.  Rows that share
    a doc_id count as one document; rows without a doc_id take the class of an equal text
    or null.
    """
    sketched = materialize(sketches(docs), "sketches")
    texts = (
        sketched.filter("text_key IS NOT NULL")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
        .filter("node IS NOT NULL")
    )
    members = materialize(texts.select("node", F.explode("bands").alias("band")), "bands")
    buckets = members.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("_most"))
    buckets = buckets.filter("least < _most").select("band", "least")
    shared = materialize(members.join(buckets, "band"), "buckets")
    discard(members)
    pairs = shared.filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    nodes = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(shingle_sets(docs.select("doc_id", "text").join(nodes, "doc_id", "left_semi")), "shingles")
    links = materialize(similar_pairs(pairs, sets), "near-links")
    roots = components(links)

    placed = shared.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    more = materialize(_links_across(placed, sets), "cross-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))
    discard(shared, sets, links, more)

    classes = texts.select("text_key", "node").join(roots, "node", "left")
    classes = classes.select("text_key", F.coalesce("root", "node").alias("class_id"))
    return sketched.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class, the one with the least doc_id; rows without a doc_id stay."""
    kept = near_duplicate_classes(docs).filter("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter("doc_id IS NULL")).select(docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))

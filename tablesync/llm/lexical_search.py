"""Rank all documents for many queries at once, adding up what the queries share only once.

A document's score for a query is the sum of its terms' contributions.  Queries have many
terms in common, so sets of terms that several queries hold are found first; their sums are
nodes of a graph in which every node adds two others.  For each batch of documents, all nodes
are summed once, and a query's score is the sum of the few nodes that are left of it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.words import slices, span_hashes, spread, text_buffer
from tablesync.session import materialize

#: Queries are answered in blocks of about so many bytes of text.
BLOCK_BYTES = 1_000_000
#: Sums held at once for a batch of documents.
CELLS = 4_000_000
#: How far apart two terms may stand in a query, commonest first, to be tried as a shared pair.
REACH = 16

_TERM_BYTE = np.zeros(256, dtype=bool)
_TERM_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term in order, and each text's first term (n + 1).

    A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
    """
    data, bounds = text_buffer(texts)
    inside = _TERM_BYTE[data[:-8]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return span_hashes(_LOWER[data], starts, np.flatnonzero(closes) + 1), np.searchsorted(starts, bounds)


@dataclass
class SharedSums:
    """How to add up the scores of some queries.

    The first nodes are leaves: a term's contribution times its count in a query.  Each step
    then makes new nodes, each the sum of two earlier ones; ``left`` has each query's last nodes.
    """

    terms: np.ndarray
    times: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    left: list[np.ndarray]

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(a) for a, _ in self.steps)

    def scores(self, contributions: np.ndarray) -> np.ndarray:
        """From contributions by term and document, the scores by query and document."""
        sums = np.empty((self.nodes, contributions.shape[1]), dtype=np.int64)
        at = len(self.terms)
        np.multiply(contributions[self.terms], self.times[:, None], out=sums[:at])
        for a, b in self.steps:
            np.add(sums[a], sums[b], out=sums[at : at + len(a)])
            at += len(a)
        return np.stack([sums[last].sum(axis=0) for last in self.left])


def share_sums(queries: list[Counter]) -> SharedSums:
    """Find term sets that several queries (counts by term number) hold, pair by pair, commonest first."""
    leaves: dict[tuple[int, int], int] = {}
    held = [{leaves.setdefault(leaf, len(leaves)) for leaf in sorted(q.items())} for q in queries]
    holders: dict[int, set[int]] = defaultdict(set)
    for k, nodes in enumerate(held):
        for node in nodes:
            holders[node].add(k)
    steps, count = [], len(leaves)
    while True:
        pairs: Counter = Counter()
        for nodes in held:
            order = sorted(nodes, key=lambda x: (-len(holders[x]), x))
            for i, a in enumerate(order):
                pairs.update((a, b) for b in order[i + 1 : i + 1 + REACH] if len(holders[b]) > 1)
        made = []
        for (a, b), times in pairs.most_common():
            if times < 2:
                break
            both = holders[a] & holders[b]
            if len(both) < 2:
                continue
            for k in both:
                held[k] = held[k] - {a, b} | {count}
            holders[a] -= both
            holders[b] -= both
            holders[count] = both
            made.append((a, b))
            count += 1
        if not made:
            break
        steps.append(tuple(np.array(made).T))
    terms, times = np.array(list(leaves), dtype=np.int64).reshape(-1, 2).T
    return SharedSums(terms, times, steps, [np.array(sorted(nodes), dtype=np.int64) for nodes in held])


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For documents with a term at all: doc_id, length in terms, and which of ``terms`` (sorted) it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = term_hashes(part.column("text"))
                place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[place] == found
                doc, _ = spread(np.diff(first))
                pair, times = np.unique(doc[known] * len(terms) + place[known], return_counts=True)
                held = np.bincount(pair // len(terms), minlength=part.num_rows)
                offsets = pa.array(np.concatenate([[0], np.cumsum(held)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pair % len(terms), times)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), *lists], names=["doc_id", "length", "terms", "times"]
                )

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>").filter("length > 0")


class Ranking:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.least = np.ones(queries, dtype=np.int64)
        self.query, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        query, place = np.nonzero(scores >= self.least[:, None])
        query, score = np.append(self.query, query), np.append(self.score, scores[query, place])
        doc = np.append(self.doc, docs[place])
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.top
        self.query, self.score, self.doc = query[best], score[best], doc[best]
        full = rank == self.top - 1
        self.least[query[full]] = score[full]


def rank_block(docs: DataFrame, items: list[Row], top: int) -> DataFrame | None:
    """The ``top`` best documents for each of a bounded number of queries; None if they have no terms."""
    texts: dict[int | None, list[str]] = {}
    for row in sorted({(r["item_id"] is None, r["item_id"], r["text"]) for r in items if r["text"] is not None}, key=str):
        texts.setdefault(row[1], []).append(row[2])
    hashes, first = term_hashes(pa.array([" ".join(t) for t in texts.values()], pa.string()))
    if not len(hashes):
        return None
    terms, number = np.unique(hashes, return_inverse=True)
    plan = share_sums([Counter(number[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)])

    found = materialize(postings(docs, terms), "postings")
    size = found.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    held = np.zeros(len(terms), dtype=np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * n + 1))) for n in held.tolist()])
    ids = pa.array(list(texts), pa.int64())

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Ranking(len(ids), top)
        rows = max(CELLS // plan.nodes, 1)
        parts = (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))
        for part in parts:
            m = 75 + 25 * np.asarray(part.column("length")) * size["documents"] // size["terms"]
            doc, _ = spread(np.diff(np.asarray(part.column("terms").offsets)))
            term, times = (np.asarray(part.column(c).flatten(), dtype=np.int64) for c in ("terms", "times"))
            contributions = np.zeros((len(terms), part.num_rows), dtype=np.int64)
            contributions[term, doc] = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * m[doc]))
            best.add(plan.scores(contributions), np.asarray(part.column("doc_id")))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])

    return found.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Columns: item_id, rank from 1, doc_id and score; equal scores rank by doc_id, and scores of
    0 aren't listed.  A term of an item weighs the more the fewer documents hold it, and counts
    less the longer the document is against the mean.  Repeated terms of an item count each.
    Texts that share an item_id are one item; repeated rows of an item count once.  Rows of
    ``docs`` that share a doc_id are ranked each; those without one count in the statistics
    only.  Null texts have no terms.  An empty table on either side gives an empty table.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select("item_id", "text").collect()
        ranked = rank_block(docs, block, top)
        best = best if ranked is None else best.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item by their words."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

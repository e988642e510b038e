"""Cluster vectors around centroids with a vector approximation file.

Beside its components every vector has a short code: for each dimension the number of the
cell that the component lies in.  For one set of centroids, a table gives the least and the
greatest distance that a cell allows in its dimension; their sums over the codes bound every
vector's distance to every centroid.  Only where the bounds of several centroids overlap are
the components themselves compared, and only with those centroids.

Distances are squared and leave out the vector's own squared length, which is the same for
all centroids: x * x - 2 * x * c + c * c is bounded far more tightly without its first term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import materialize

CELL_BITS = 6
#: The shares of vectors, at either end of a dimension, that one cell each holds.
TAIL = 0.005
#: Components count in steps of 1 / SCALE; those of more than LIMIT steps count as LIMIT.
SCALE, LIMIT = 64, 2**27
#: Vectors worked on at once.
ROWS = 2048


def whole_components(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the components in whole steps, of vectors with that many finite components."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform(value, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(LIMIT)), F.lit(-LIMIT))).cast("int"))
    return vectors.filter((F.size(value) == dimensions) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), steps.alias("steps")
    )


def cell_edges(vectors: DataFrame) -> np.ndarray:
    """For each dimension the borders of its cells: equally wide ones between two for the tails.

    Cell k holds the components from border k up to, but not including, border k + 1.
    """
    found = vectors.select(F.posexplode("steps").alias("axis", "x")).groupBy("axis")
    rows = found.agg(F.percentile_approx("x", [TAIL, 1 - TAIL], 1000).alias("tails"), F.min("x").alias("low"), F.max("x").alias("high"))
    low, first, last, high = np.array([[r["low"], *r["tails"], r["high"] + 1] for r in rows.orderBy("axis").collect()], dtype=np.int64).T
    inner = np.ceil(np.linspace(first, last, 2**CELL_BITS - 1, axis=1)).astype(np.int64)
    return np.concatenate([low[:, None], inner, high[:, None]], axis=1)


def _components(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(-1, dimensions)


def with_cells(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """Add each vector's code: CELL_BITS bits for each dimension."""
    places = np.arange(CELL_BITS)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _components(batch.column("steps"), len(edges))
            cells = np.stack([np.searchsorted(e[1:-1], x, "right") for e, x in zip(edges, steps.T, strict=True)], axis=1)
            packed = np.packbits((cells[:, :, None] >> places & 1).reshape(len(cells), -1).astype(np.uint8), axis=1)
            codes = pa.array([row.tobytes() for row in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=["vec_id", "steps", "code"])

    return vectors.mapInArrow(code, "vec_id long, steps array<int>, code binary")


class Nearest:
    """Finds the nearest of some centroids through the codes, and through components where these don't decide."""

    def __init__(self, centroids: np.ndarray, edges: np.ndarray):
        self.centroids = centroids
        c = centroids.T[:, None]
        at_low, at_high = c * c - 2 * c * edges[:, :-1, None], c * c - 2 * c * (edges[:, 1:, None] - 1)
        #: By dimension and cell: the least, then the greatest distance to each centroid.
        self.table = np.concatenate([np.minimum(at_low, at_high), np.maximum(at_low, at_high)], axis=2)

    def candidates(self, codes: pa.Array) -> np.ndarray:
        """For each vector, which centroids can be the nearest as far as its code tells."""
        dimensions = len(self.table)
        data = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), -1)
        bits = np.unpackbits(data, axis=1)[:, : dimensions * CELL_BITS].reshape(len(codes), dimensions, CELL_BITS)
        cells = bits @ (1 << np.arange(CELL_BITS))
        bounds = np.zeros((len(codes), self.table.shape[2]), dtype=np.int64)
        for axis, table in enumerate(self.table):
            bounds += table[cells[:, axis]]
        least, greatest = np.split(bounds, 2, axis=1)
        return least <= greatest.min(axis=1, keepdims=True)

    def clusters(self, codes: pa.Array, steps: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector; of equally near ones the first."""
        possible = self.candidates(codes)
        cluster = possible.argmax(axis=1)
        unsure = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[unsure])
        distance = np.full((len(unsure), len(self.centroids)), np.iinfo(np.int64).max)
        distance[row, centroid] = ((steps[unsure[row]] - self.centroids[centroid]) ** 2).sum(axis=1)
        cluster[unsure] = distance.argmin(axis=1)
        return cluster


def _assigned(batches: Iterator[pa.RecordBatch], nearest: Nearest):
    """Each slice of the vectors with its components and clusters."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            steps = _components(part.column("steps"), nearest.centroids.shape[1])
            yield part, steps, nearest.clusters(part.column("code"), steps)


def moved(coded: DataFrame, nearest: Nearest) -> np.ndarray:
    """The centroids after one round: the floor of their vectors' mean; those without vectors stay."""
    clusters, dimensions = nearest.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, dimensions + 1), dtype=np.int64)
        for _, steps, cluster in _assigned(batches, nearest):
            for k in np.unique(cluster):
                own = steps[cluster == k]
                total[k] += [*own.sum(axis=0), len(own)]
        cluster, axis = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(axis), pa.array(total.ravel())], names=["cluster", "axis", "total"])

    sums = coded.mapInArrow(add_up, "cluster long, axis long, total long").groupBy("cluster", "axis")
    total = {(r["cluster"], r["axis"]): int(r["total"]) for r in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    after = nearest.centroids.copy()
    for k in range(clusters):
        if count := total.get((k, dimensions), 0):
            after[k] = [total[k, axis] // count for axis in range(dimensions)]
    return after


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) around ``clusters`` centroids in some rounds.

    One row per vector with ``dimensions`` components, all finite; others are left out.  The
    first centroids are the vectors with the least SHA-256 of ``<seed>:<vec_id>``; there are
    fewer if there are fewer vectors.  All arithmetic is on whole steps, so results are exact
    and repeatable.  Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), and centroid_sha256, the digest of the
    final centroid's components joined by commas.  Repeated rows count each; an empty table
    gives an empty table.
    """
    spark = vectors.sparkSession
    whole = whole_components(vectors, dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter("vec_id IS NOT NULL").orderBy(draw, "steps").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    edges = cell_edges(whole)
    coded = materialize(with_cells(whole, edges), "coded-vectors")
    nearest = Nearest(np.array([r["steps"] for r in first], dtype=np.int64), edges)
    for _ in range(rounds):
        nearest = Nearest(moved(coded, nearest), edges)
    last = nearest

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, steps, cluster in _assigned(batches, last):
            distance = ((steps - last.centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    found = materialize(coded.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(last.centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("_own"))
    whole_sum = found.agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("_all"))
    # One row for each centroid.
    totals = named.join(sums, "cluster").crossJoin(whole_sum).select(
        "cluster", F.col("_own").try_cast("long").alias("cluster_inertia"), F.col("_all").try_cast("long").alias("inertia"), "centroid_sha256"
    )
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

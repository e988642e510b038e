"""Equal texts, clusters and ranked search against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablesync.llm import centroids, exact_duplicates, lexical_search

DOCS = "doc_id long, text string, keep_id string, size int, rank int"


def docs_of(spark, texts):
    """Documents with ids from 1 and extra columns named like some that the operators use."""
    return spark.createDataFrame([(k, t, "x", 1, None) for k, t in enumerate(texts, 1)], DOCS)


def equal_by_hand(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    return [
        (k, plain.index(t) + 1, plain.count(t), plain.index(t) + 1 == k, hashlib.sha256(t.encode()).hexdigest())
        for k, t in enumerate(plain, 1)
    ]


def test_equal_texts_match_brute_force(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abc \n", k=200_000))
    texts = [None, "", " ", "\t\r\n", "a b", "a\x0b\x0cb", "a b", "é", "é", long, long + "x", long[:-1] + "?", long, "y" + long[1:]]
    stem = "the same beginning of more than thirty-two bytes "
    texts += [stem + "".join(rng.choices("ab", k=rng.randint(0, 4))) for _ in range(300)] + ["copy  of a text"] * 400
    found = exact_duplicates.equal_texts(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == equal_by_hand(texts)


def test_rows_without_or_with_repeated_ids_are_kept_apart(spark):
    stem = "x" * 40
    rows = [(None, "a"), (None, "a"), (None, "b"), (2, "b"), (3, stem + "p"), (3, stem + "q"), (5, stem + "p"), (6, stem + "q"), (6, stem + "q")]
    found = exact_duplicates.equal_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()) == Counter(
        [(None, None, 2, True)] * 2 + [(None, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (3, 3, 3, True), (5, 3, 2, False)] + [(6, 3, 3, False)] * 2
    )
    kept = exact_duplicates.drop_equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(map(tuple, rows[:6]))
    assert exact_duplicates.equal_texts(docs_of(spark, ["a"]).limit(0)).count() == 0


def clusters_by_hand(vectors, clusters, rounds):
    kept = {k: [math.floor(64 * x) for x in v] for k, v in vectors.items()}
    center = [kept[k] for k in sorted(kept, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(center))

    for _ in range(rounds):
        own = {k: nearest(v)[1] for k, v in kept.items()}
        groups = [[kept[k] for k in kept if own[k] == c] for c in range(len(center))]
        center = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, center, strict=True)]
    return {k: nearest(v)[::-1] for k, v in kept.items()}, center


@pytest.mark.parametrize("vectors, spread", [(400, 0.1), (10, 1.0), (300, 0.0)])
def test_clusters_match_brute_force(spark, vectors, spread):
    rng = np.random.default_rng(3)
    middle = rng.standard_normal((5, 6))
    rows = [(k, (middle[k % 5] + spread * rng.standard_normal(6)).astype(np.float32).tolist(), 0) for k in range(vectors)]
    odd = [(900, None, 0), (901, [1.0] * 5, 0), (902, [1.0] * 5 + [None], 0), (903, [1.0] * 5 + [math.nan], 0), (904, [math.inf] * 6, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(table, dimensions=6).collect()
    want, center = clusters_by_hand({k: v for k, v, _ in rows}, 16, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == want
    inertia = Counter()
    for cluster, distance in want.values():
        inertia[cluster] += distance
    for r in found:
        digest = hashlib.sha256(",".join(map(str, center[r["cluster"]])).encode()).hexdigest()
        assert (r["cluster_inertia"], r["inertia"], r["centroid_sha256"]) == (inertia[r["cluster"]], inertia.total(), digest)


def test_clusters_of_huge_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [3e38, -3e38]), (1, [3e38, -3e38]), (None, [0.0, 1.0])], schema)
    assert {(r["vec_id"], r["cluster"]) for r in centroids.cluster_vectors(table, dimensions=2).collect()} == {(1, 1), (None, 0)}
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0


def test_codes_decide_for_well_separated_vectors():
    rng = np.random.default_rng(0)
    steps = np.repeat(np.array([[0] * 8, [500] * 8]), 100, axis=0) + rng.integers(-5, 6, (200, 8))
    cuts = rng.choice(steps, 2**centroids.CELL_BITS - 1).T
    edges = np.sort(np.concatenate([steps.min(axis=0)[:, None], cuts, steps.max(axis=0)[:, None] + 1], axis=1), axis=1)
    nearest = centroids.Nearest(np.array([[0] * 8, [500] * 8]), edges)
    cells = np.stack([np.searchsorted(e[1:-1], x, "right") for e, x in zip(edges, steps.T, strict=True)], axis=1)
    bits = np.packbits((cells[:, :, None] >> np.arange(centroids.CELL_BITS) & 1).reshape(200, -1).astype(np.uint8), axis=1)
    assert (nearest.candidates(pa.array([b.tobytes() for b in bits])).sum(axis=1) == 1).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranks_by_hand(texts, items, top):
    docs = {k: Counter(terms_of(t)) for k, t in enumerate(texts, 1)}
    n, length = sum(map(bool, docs.values())), sum(d.total() for d in docs.values())
    held = Counter(t for d in docs.values() for t in d)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in held.items()}
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in docs.items():
            m = 75 + 25 * counts.total() * n // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms_of(text) if counts[t])
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score]
    return rows


def test_ranked_documents_match_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉß中", k=rng.randint(1, 9))) for _ in range(150)] + ["The", "a-b", "long" * 9]

    def prose(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights=range(len(words)), k=n))

    texts = [prose(rng.randint(0, 60)) for _ in range(400)] + [None, "", "...", prose(30_000), *["THE the copy"] * 40]
    items = [(k, prose(rng.randint(1, 40))) for k in range(30)] + [(40, None), (41, "unheardof"), (42, "the the the")]
    found = lexical_search.rank_documents(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranks_by_hand(texts, items, 20))


def test_blocks_of_items_give_the_same_ranks(spark, monkeypatch):
    docs = docs_of(spark, [f"word{k % 7} word{k % 5} common" for k in range(60)])
    items = spark.createDataFrame([(k, f"word{k} common word{k + 1}") for k in range(9)], "item_id long, text string")
    whole = sorted(lexical_search.rank_documents(docs, items, 5).collect())
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)
    assert sorted(lexical_search.rank_documents(docs, items, 5).collect()) == whole
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    named = items.withColumn("item_id", F.when(F.col("item_id") < 2, 1))
    assert {r["item_id"] for r in lexical_search.rank_documents(docs, named.unionByName(named)).collect()} == {None, 1}


def test_shared_sums_are_added_once():
    queries = [Counter([1, 2, 3, 4, 4, k]) for k in range(10, 30)]
    plan = lexical_search.share_sums(queries)
    assert plan.nodes - len(plan.terms) == 3 and all(len(left) == 2 for left in plan.left)
    values = np.random.default_rng(0).integers(0, 99, (30, 4))
    assert (plan.scores(values) == [sum(values[t] * n for t, n in q.items()) for q in queries]).all()

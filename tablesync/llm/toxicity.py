"""Score whole texts for toxicity with a recurrent network that reads words and their characters.

Each word enters as a learned vector of its own plus the mean of the learned vectors of its
character runs, so a word that was altered to hide it still resembles the original.  A
bidirectional recurrent layer reads these in overlapping windows, attention pools its states
into a window's probability, and a document scores as its most toxic window.  All of it is
trained together by backpropagation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.language import held_out
from tablesync.llm.recurrent import Adam, BidirectionalGRU, logistic
from tablesync.llm.words import mix, slices, span_hashes, spread, unused, word_spans

HIDDEN = 8
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Length of the vectors of words and character runs.
VECTOR = 8
RUN_BYTES = 4
TABLE_BITS = 17
#: Share of words that are read by their characters alone while learning.
UNNAMED = 0.8
#: Labelled documents to learn from at most; no more are taken once they have so many characters together.
TRAINING_DOCUMENTS = 5000
TRAINING_CHARS = 50_000_000
#: Words of few documents are drawn towards no evidence, as if this many more had been seen.
DOUBT = 4.0
#: Share of a word's leaning towards toxic documents that its vector starts with.
START = 0.5
#: Step size of the vectors, and the squared gradient that each is taken to have seen: enough for
#: evidence that recurs to outweigh words that stand beside it by chance.
RATE, STILL = 3.0, 3e-3
#: Windows worked on at once, so that their states fit in the processor's cache.
LANES = 1024
THRESHOLD = 0.3


@dataclass
class Words:
    """The distinct words of some texts and where they stand.

    ``names`` has a table place for each distinct word, ``runs`` those of its character runs from
    ``first_run`` on.  ``order`` names the distinct word at each place of the texts; ``first`` has
    each text's first place.  Both ``first`` and ``first_run`` end with the total.
    """

    names: np.ndarray
    runs: np.ndarray
    first_run: np.ndarray
    order: np.ndarray
    first: np.ndarray

    def __add__(self, other: Words) -> Words:
        """The texts of both, in order; words that both have stand twice."""
        return Words(
            np.concatenate([self.names, other.names]),
            np.concatenate([self.runs, other.runs]),
            np.concatenate([self.first_run[:-1], other.first_run + len(self.runs)]),
            np.concatenate([self.order, other.order + len(self.names)]),
            np.concatenate([self.first[:-1], other.first + len(self.order)]),
        )


def read_words(texts: pa.Array) -> Words:
    """Find the words; a run of RUN_BYTES bytes begins at each byte of a word and one before it."""
    data, starts, ends, first = word_spans(pc.utf8_lower(texts))
    hashes, at, order = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, size = starts[at], (ends - starts)[at]
    word, place = spread(size + 1)
    run = np.zeros(len(word), dtype=np.uint64)
    for k in range(RUN_BYTES):
        step = place + k - 1
        inside = (step >= 0) & (step < size[word])
        run |= np.where(inside, data[starts[word] + np.where(inside, step, 0)], 0).astype(np.uint64) << np.uint64(8 * k)
    return Words(
        (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32),
        (mix(run) >> np.uint64(64 - TABLE_BITS)).astype(np.int32),
        np.concatenate([[0], np.cumsum(size + 1)]),
        order.astype(np.int32),
        first,
    )


def window_words(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each window (window, place) and its text; places after the end hold the word count.

    Windows overlap by half or more and cover every word; the last one ends with the text, so
    that only short texts have windows that aren't full.  A text without words has
    one empty window.
    """
    size = np.diff(first)
    doc, number = spread(1 + -(-np.maximum(size - WINDOW, 0) // STRIDE))
    start = np.minimum(number * STRIDE, np.maximum(size - WINDOW, 0)[doc])
    word = (first[doc] + start)[:, None] + np.arange(WINDOW)
    return np.where(word < first[doc + 1][:, None], word, first[-1]), doc


def leaning(place: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each table place, how much likelier than usual a document that holds it is toxic, in log-odds.

    ``place`` has the places of all texts in a row and ``first`` each text's first one.
    """
    held = np.unique(np.repeat(np.arange(len(toxic), dtype=np.int64) << TABLE_BITS, np.diff(first)) | place)
    place, owner = held & ((1 << TABLE_BITS) - 1), held >> TABLE_BITS
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    n = np.bincount(place, minlength=1 << TABLE_BITS)
    p = (np.bincount(place, toxic[owner], minlength=1 << TABLE_BITS) + DOUBT * share) / (n + DOUBT)
    return np.log(p / (1 - p)) - np.log(share / (1 - share))


class Table:
    """Learned vectors by table place, each moved less the more it has moved already."""

    def __init__(self) -> None:
        self.vectors = np.zeros((1 << TABLE_BITS, VECTOR), dtype=np.float32)
        self.moved = np.full((1 << TABLE_BITS, VECTOR), STILL, dtype=np.float32)

    def step(self, at: np.ndarray, gradients: np.ndarray) -> None:
        places, which = np.unique(at, return_inverse=True)
        total = np.stack([np.bincount(which, g, minlength=len(places)) for g in gradients.T], axis=1)
        self.moved[places] += total**2
        self.vectors[places] -= RATE * total / np.sqrt(self.moved[places])


class ToxicityModel:
    """Vectors of words and character runs, a bidirectional recurrent layer and attention pooling."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.layer = BidirectionalGRU(HIDDEN, rng)
        self.names, self.runs = Table(), Table()
        self.inputs = (0.5 * rng.standard_normal((2, 3 * HIDDEN, VECTOR))).astype(np.float32)
        self.attention = np.zeros(2 * HIDDEN, dtype=np.float32)
        self.out = (0.3 * rng.standard_normal(2 * HIDDEN)).astype(np.float32)
        self.bias = np.array([-1.0], dtype=np.float32)

    def word_vectors(self, names: np.ndarray, runs: np.ndarray, first_run: np.ndarray, named: np.ndarray | float = 1.0) -> np.ndarray:
        """A vector for each word, as (vector, words), and zeros for the place after the last."""
        vectors = np.zeros((VECTOR, len(names) + 1), dtype=np.float32)
        if len(names):
            spelt = np.add.reduceat(self.runs.vectors[runs], first_run[:-1]).T / np.diff(first_run)
            vectors[:, :-1] = self.names.vectors[names].T * named + spelt
        return vectors

    def window_scores(self, values: np.ndarray, empty: np.ndarray, keep: bool = False) -> np.ndarray:
        """Probabilities of windows from vectors (time, vector, window); ``empty`` places get no attention."""
        both = np.stack([values, values[::-1]])
        states = self.layer.forward(self.inputs[:, None] @ both, keep)
        joined = np.concatenate([states[0], states[1][::-1]], axis=1)
        weight = np.einsum("h,thb->tb", self.attention, joined) - 1e4 * empty
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", weight, joined)
        if keep:
            self.kept = both, joined, weight, pooled
        return logistic(self.out @ pooled + self.bias)

    def _gradients(self, wrong: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the network's parameters, and of the vectors it read (time, vector, window)."""
        both, joined, weight, pooled = self.kept
        by_pooled = self.out[:, None] * wrong
        by_weight = np.einsum("hb,thb->tb", by_pooled, joined)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        by_joined = weight[:, None] * by_pooled + by_score[:, None] * self.attention[:, None]
        by_states = np.stack([by_joined[:, :HIDDEN], by_joined[::-1, HIDDEN:]])
        by_input, by_weights = self.layer.backward(by_states)
        by_both = self.inputs.transpose(0, 2, 1)[:, None] @ by_input
        network = [
            by_weights,
            (by_input @ both.transpose(0, 1, 3, 2)).sum(axis=1),
            np.einsum("tb,thb->h", by_score, joined),
            pooled @ wrong,
            wrong.sum(keepdims=True),
        ]
        return network, by_both[0] + by_both[1][::-1]

    def fit(self, texts: list[str], toxic: np.ndarray, rounds: int = 8, steps: int = 50, seed: int = 3) -> None:
        """Learn from document labels: each document is taught by the window that scores highest now.

        Every other time, a document that isn't toxic is taught by any of its windows.  The first round takes the window whose words lean most towards toxic documents.
        """
        rng = np.random.default_rng(seed)
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        words = reduce(add, (read_words(part.column("text")) for part in slices(batch, "text")))
        places, doc = window_words(words.first)
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        lean = leaning(words.names[words.order], words.first, toxic)
        self.names.vectors[:, 0] = START * lean
        score = np.append(lean[words.names[words.order]], 0)[places].max(axis=1)
        windows = np.append(words.order, len(words.names))[places]

        optimiser = Adam([self.layer.weights, self.inputs, self.attention, self.out, self.bias], 0.01)
        groups = [g for g in (np.flatnonzero(toxic), np.flatnonzero(~toxic)) if len(g)]
        for _ in range(rounds):
            order = np.lexsort((score, doc))
            top = order[bounds[1:] - 1]
            for _ in range(steps):
                picked = np.concatenate([rng.choice(g, n) for g, n in zip(groups, (64, 128), strict=False)])
                other = bounds[picked] + (rng.random(len(picked)) * np.diff(bounds)[picked]).astype(np.int64)
                shown = np.where(toxic[picked] | (rng.random(len(picked)) < 0.5), top[picked], other)
                self._teach(words, windows[shown], toxic[picked], optimiser, rng)
            score = self._all(self.word_vectors(words.names, words.runs, words.first_run), windows)
        self.layer.kept, self.kept = [], ()

    def _teach(self, words: Words, windows: np.ndarray, toxic: np.ndarray, optimiser: Adam, rng: np.random.Generator) -> None:
        """One step on some windows, given as distinct words, with their labels."""
        read, which = np.unique(windows, return_inverse=True)
        real = read[read < len(words.names)]
        which = which.reshape(windows.shape)
        named = rng.random(len(real)) >= UNNAMED
        size = (words.first_run[real + 1] - words.first_run[real]).astype(np.int64)
        owner, step = spread(size)
        names, runs = words.names[real], words.runs[words.first_run[real][owner] + step]
        values = self.word_vectors(names, runs, np.concatenate([[0], np.cumsum(size)]), named)
        wrong = self.window_scores(*_batch(values, which), keep=True) - toxic
        network, by_value = self._gradients((wrong / len(toxic)).astype(np.float32))
        by_word = np.stack([np.bincount(which.T.ravel(), g.ravel(), minlength=len(real) + 1)[: len(real)] for g in by_value.transpose(1, 0, 2)], axis=1)
        optimiser.step(network)
        self.names.step(names[named], by_word[named])
        self.runs.step(runs, (by_word / size[:, None])[owner])

    def _all(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        parts = [self.window_scores(*_batch(vectors, windows[k : k + LANES])) for k in range(0, len(windows), LANES)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest window probability of each text; 0 for a text without words."""
        words = read_words(texts)
        places, doc = window_words(words.first)
        windows = np.append(words.order, len(words.names))[places]
        best = np.zeros(len(texts), dtype=np.float64)
        np.maximum.at(best, doc, self._all(self.word_vectors(words.names, words.runs, words.first_run), windows))
        best[np.diff(words.first) == 0] = 0
        return best


def _batch(vectors: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of windows as (time, vector, window), and which places are past the end."""
    return vectors[:, windows.T].transpose(1, 0, 2), windows.T == vectors.shape[1] - 1


def train(labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on at most ``limit`` rows with ``text`` and ``toxic`` (0 or 1), whole texts of any length.

    Without any such row the model gives every text the same low score.
    """
    usable = labelled.filter("toxic IS NOT NULL AND text <> ''")
    drawn = usable.select("text", (F.col("toxic") == 1).alias("toxic"), F.xxhash64("text", F.lit(7)).alias("draw"))
    # The window sees no more than ``limit`` rows.
    earlier = Window.orderBy("draw", "text", "toxic").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.orderBy("draw").limit(limit).withColumn("before", F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0)))
    rows = drawn.filter(F.col("before") < TRAINING_CHARS).collect()
    model = ToxicityModel()
    if rows:
        model.fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``score``, 0 to 1.

    A null text is read as empty.  Every row is scored on its own text, so equal texts score
    alike and repeated rows stay; an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its vectors have a fixed size
    columns = [*dict.fromkeys(keep)]
    text = unused("text_read", columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(shared.value.scores(part.column(text)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), found], names=[*columns, "score"])

    schema = docs.select(columns).withColumn("score", F.lit(0.0)).schema
    return docs.select(*columns, F.col("text").alias(text)).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out(4, 2))
    drawn = labels.orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS)
    model = train(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

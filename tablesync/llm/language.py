"""Identify the language of whole texts with a bidirectional recurrent network over bytes.

The network labels every byte with language probabilities; a document's probabilities
are their mean over all its bytes.  Texts are read in stretches of ``STRETCH`` bytes
side by side, each from both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.recurrent import Adam, BidirectionalGRU
from tablesync.llm.words import slices, text_buffer, unused

UNKNOWN = "und"
#: A text for which no language is as probable as this is in none of them.
LEAST_SCORE = 0.3
STRETCH = 64
HIDDEN = 8
#: The network learns from about this many different texts of each language, and of each from a stretch of
#: so many characters, anywhere in it.
TRAINING_TEXTS, TRAINING_CHARS = 1000, 1000
TRAINING_STEPS = 500
#: Stretches worked on at once, so that their states fit in the processor's cache.
LANES = 2048


class LanguageModel:
    """Byte inputs, a bidirectional recurrent layer and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layer = BidirectionalGRU(HIDDEN, rng)
        self.bytes = (0.3 * rng.standard_normal((2, 3 * HIDDEN, 256))).astype(np.float32)
        self.out = (0.3 * rng.standard_normal((2, len(languages), HIDDEN))).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), dtype=np.float32)

    def labels(self, stretches: np.ndarray, keep: bool = False) -> np.ndarray:
        """Language probabilities at every byte of the stretches (time, batch): (time, languages, batch)."""
        inputs = np.empty((2, len(stretches), 3 * HIDDEN, stretches.shape[1]), dtype=np.float32)
        for t, now in enumerate(stretches):
            np.take(self.bytes[0], now, axis=1, out=inputs[0, t], mode="clip")
            np.take(self.bytes[1], now, axis=1, out=inputs[1, -1 - t], mode="clip")
        self.states = self.layer.forward(inputs, keep)
        score = self.out[0] @ self.states[0] + (self.out[1] @ self.states[1])[::-1] + self.bias
        score -= score.max(axis=1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def fit(self, texts: list[str], langs: list[str], steps: int = TRAINING_STEPS, seed: int = 5) -> None:
        """Learn from random stretches of the texts, every byte labelled with its text's language."""
        rng = np.random.default_rng(seed)
        raw = [np.frombuffer(t.encode() * (STRETCH // max(len(t.encode()), 1) + 1), dtype=np.uint8) for t in texts]
        target = np.array([self.languages.index(x) for x in langs])
        groups = [np.flatnonzero(target == k) for k in range(len(self.languages))]
        parameters = [self.layer.weights, self.bytes, self.out, self.bias]
        optimiser = Adam(parameters, 0.01)
        for _ in range(steps):
            picked = np.array([rng.choice(groups[k]) for k in rng.integers(len(groups), size=128)])
            start = [rng.integers(len(raw[k]) - STRETCH + 1) for k in picked]
            batch = np.stack([raw[k][s : s + STRETCH] for k, s in zip(picked, start, strict=True)], axis=1)
            wrong = self.labels(batch, keep=True)
            wrong[:, target[picked], np.arange(len(picked))] -= 1
            wrong /= batch.size
            both = np.stack([wrong, wrong[::-1]])
            by_out = (both @ self.states.transpose(0, 1, 3, 2)).sum(axis=1)
            by_input, by_weights = self.layer.backward(self.out.transpose(0, 2, 1)[:, None] @ both)
            by_bytes = np.stack([_by_byte(batch, by_input[0]), _by_byte(batch[::-1], by_input[1])])
            optimiser.step([by_weights, by_bytes, by_out, wrong.sum(axis=(0, 2))[:, None]])
        self.layer.kept, self.states = [], None

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; equal ones for an empty text."""
        size = np.diff(bounds)
        total = np.zeros((len(size), len(self.languages)))
        padded = np.concatenate([data, np.zeros(STRETCH, dtype=np.uint8)])
        doc = np.repeat(np.arange(len(size)), -(-size // STRETCH))
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        start = bounds[doc] + place * STRETCH
        inside = np.minimum(bounds[doc + 1] - start, STRETCH)
        steps = np.arange(STRETCH)[:, None]
        for k in range(0, len(doc), LANES):
            s, n = start[k : k + LANES], inside[k : k + LANES]
            stretch = np.where(steps < n, padded[s + steps], 0)
            label = self.labels(stretch)
            label *= (steps < n)[:, None]
            np.add.at(total, doc[k : k + LANES], label.sum(axis=0).T)
        total[size == 0] = 1
        return total / total.sum(axis=1, keepdims=True)


def _by_byte(stretches: np.ndarray, by_input: np.ndarray) -> np.ndarray:
    """Sum the gradients of the inputs of each byte value."""
    rows = np.zeros((256, by_input.shape[1]), dtype=np.float32)
    np.add.at(rows, stretches.ravel(), by_input.transpose(0, 2, 1).reshape(stretches.size, -1))
    return rows.T


def draw_texts(labelled: DataFrame, limit: int) -> list[Row]:
    """About ``limit`` different texts of each language, or all if it has fewer.

    Texts are drawn by their hash, at a share that follows from how many different ones the
    language has.  Copies count once, and what reaches the driver doesn't grow with the rows.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.select("lang", "text", F.xxhash64("text", F.lit(11)).alias("draw"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    drawn = usable.join(F.broadcast(sizes), "lang").filter(F.col("draw") / 2.0**64 + 0.5 <= limit / F.col("texts"))
    places = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text", F.lit(13)), places) + 1).cast("int")
    stretch = F.substring("text", start, F.lit(TRAINING_CHARS)).alias("text")
    return sorted(drawn.select("lang", stretch).distinct().collect())


def train(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit a model on rows with ``text`` and ``lang``, about ``limit`` texts a language; None if there are none."""
    rows = draw_texts(labelled, limit)
    if not rows:
        return None
    model = LanguageModel(sorted({r["lang"] for r in rows}))
    model.fit([r["text"] for r in rows], [r["lang"] for r in rows])
    return model


def name_languages(model: LanguageModel | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its probability."""
    langs, scores = [], [np.zeros(0)]
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        some = part.column("text")
        known = np.array([model is not None and _has_letter(t) for t in some.to_pylist()])
        best, score = np.zeros(len(known), dtype=int), np.zeros(len(known))
        if known.any():
            found = model.probabilities(*text_buffer(some.filter(pa.array(known))))
            best[known], score[known] = found.argmax(axis=1), found.max(axis=1)
        langs += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        scores.append(score)
    return langs, np.concatenate(scores)


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the probability of that language.

    A null text, a text without letters and any text without a model are ``und`` with score 0.
    Of equally probable languages the first in the alphabet is given.  Every row is judged on
    its own text, so repeated rows get equal answers; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a few kilobytes
    columns = [*dict.fromkeys(keep)]
    text = unused("text_read", columns)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = name_languages(shared.value, batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(langs, pa.string()), pa.array(scores)],
                names=[*columns, "lang_pred", "score"],
            )

    out = docs.select(columns).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*columns, F.col("text").alias(text)).mapInArrow(label, out)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the part set aside for measuring accuracy, by its key's checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Keep the documents whose text is in a language that ``lang`` names somewhere; the columns stay.

    Texts without a letter go, and those for which the network finds no language probable.  If
    ``lang`` names none, every text with a letter stays.
    """
    model = train(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes

    # Only texts go to the Python workers, and only the answers come back.
    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        langs, scores = name_languages(shared.value, texts)
        return pa.array((np.array(langs) != UNKNOWN) & (scores >= LEAST_SCORE))

    return docs.filter(identified("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.filter(~held_out(5, 0)))
    found = identify(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")

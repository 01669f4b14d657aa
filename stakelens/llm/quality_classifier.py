"""A quality classifier on averaged vectors of words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.tables import map_texts
from stakelens.llm.words import byte_sums, range_hashes, split_words

BUCKETS = 1 << 17
GRAMS = (3, 4)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words and each n-gram length: hashed features, and where those of each text begin and end."""
    words = split_words(texts)
    sums = byte_sums(words)
    yield (range_hashes(sums, words.starts, words.ends) % np.uint64(BUCKETS)).astype(np.int32), words.first
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)
    ends = np.append(begins[1:], len(words.data))[: len(begins)]
    word = np.searchsorted(words.starts, begins, side="right")
    solid = words.solid[begins]
    begins, ends, word = begins[solid], ends[solid], word[solid]
    for length in GRAMS:
        whole = np.flatnonzero(word[length - 1 :] == word[: max(len(word) - length + 1, 0)])
        starts = begins[whole]
        grams = range_hashes(sums, starts, ends[whole + length - 1])
        yield (grams % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(starts, words.bounds)


def feature_counts(texts: pa.Array) -> dict[str, list]:
    kinds = list(text_features(texts))
    made: dict[str, list] = {"features": [], "counts": []}
    for row in range(len(texts)):
        features, counts = np.unique(np.concatenate([x[b[row] : b[row + 1]] for x, b in kinds]), return_counts=True)
        made["features"].append(features.astype(np.int32))
        made["counts"].append(counts.astype(np.int32))
    return made


@dataclass
class Classifier:
    """What each feature adds to the log odds of good quality, and the odds of a text without any."""

    margins: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        total, number = np.zeros(len(texts)), np.zeros(len(texts))
        for features, bounds in text_features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.margins[features], dtype=np.float64)])
            total += sums[bounds[1:]] - sums[bounds[:-1]]
            number += np.diff(bounds)
        return {"score": 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -30, 30)))}


def train(features: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 1) -> Classifier:
    """Stochastic gradient descent on one averaged vector a text and a softmax over both labels.

    The softmax is linear in the average, so the trained vectors and output
    weights fold into one number for each feature.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output, bias = np.zeros((2, size)), np.zeros(2)
    steps = epochs * len(labels)
    for step, row in enumerate(np.concatenate([random.permutation(len(labels)) for _ in range(epochs)]) if len(labels) else []):
        if not len(features[row]):
            continue
        weights = counts[row] / counts[row].sum()
        average = weights @ vectors[features[row]]
        odds = np.exp(output @ average + bias - (output @ average + bias).max())
        error = odds / odds.sum()
        error[labels[row]] -= 1
        pace = rate * (1 - step / steps)
        change = error @ output
        output -= pace * np.outer(error, average)
        bias -= pace * 0.1 * error
        # Features are many and rare: their step is scaled up to the order of the average's.
        vectors[features[row]] -= pace * np.outer(np.sqrt(weights), change)
    return Classifier((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> Classifier:
    """Train on at most ``sample`` labelled documents that are not held out, chosen by a hash of the id.

    Tasks reduce each text to feature counts; only those of the sample reach
    the driver. Labels other than 0 and 1 and rows without an id are left out.
    Without any labelled text every score is 0.5.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = map_texts(texts, feature_counts, "features array<int>, counts array<int>").toArrow().sort_by("doc_id")

    def unpack(name: str) -> list[np.ndarray]:
        return [np.asarray(x.values) for x in rows.column(name)]

    return train(unpack("features"), unpack("counts"), rows.column("label").to_numpy())


def quality_scores(documents: DataFrame, classifier: Classifier, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of good quality, ``predicted`` 1 from
    ``threshold`` on. A null or empty text gets the score of a text without
    features. doc_ids may repeat or be null; other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string").alias("text"))
    return map_texts(texts, classifier.scores, "score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on ``labels`` and score the whole ``documents`` table."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return quality_scores(documents, fit(documents, spark.read.parquet(f"{source_dir}/labels.parquet")))

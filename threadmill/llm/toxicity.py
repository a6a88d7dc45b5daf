"""Toxicity scores by logistic regression on hashed word n-grams, trained with FTRL-proximal.

A text's features are the words, word pairs and pairs with one word left out that it holds,
hashed into a fixed number of buckets.  FTRL-proximal gives each weight a rate of its own and
sets weights of little evidence to zero, so the model is small whatever the vocabulary.
Training goes through its rows one by one, in one task; ``TRAINING_DOCUMENTS`` bounds them.

Results: a null or empty text has no features and gets the score of the intercept alone; a
label that is null is not learned from; repeated rows count as often as they occur.  With no
labelled rows every score is 0.5.  Texts of any length are read whole; extra columns pass
through ``score`` untouched, and a column of the output's name is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmill.llm.words import mix, text_words

BUCKET_BITS = 22
INTERCEPT = 0
# Documents that training reads at most.  Their ids are sent to every task, and one task holds
# their features (some 10 KB for a text of average length).
TRAINING_DOCUMENTS = 40_000


def text_features(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a block and the text that each belongs to."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    grams, texts = [words], [text]
    for gap, salt in ((1, 3), (2, 5)):
        if len(words) > gap:
            inside = text[gap:] == text[:-gap]
            grams.append(mix(words[:-gap] * np.uint64(salt) + words[gap:])[inside])
            texts.append(text[gap:][inside])
    return (np.concatenate(grams) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(texts)


class Ftrl:
    """Logistic regression over binary features with per-coordinate rates and L1 sparsity."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 16.0, l2: float = 0.1, positive: float = 5.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.positive = positive  # how many rows a row with label 1 counts as
        self.z = np.zeros(1 << BUCKET_BITS, np.float32)
        self.n = np.zeros(1 << BUCKET_BITS, np.float32)

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        g *= self.positive if label else 1.0
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def labelled_rows(labels: DataFrame, key: str, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The keys and labels to learn from: all, or an even sample by hash of about ``limit``."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("_label"))
    share = min(1.0, 0.95 * limit / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)).limit(limit)


def train(df: DataFrame, text: str, label: str, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Learn from rows with a text and a 0/1 label; return the buckets with a weight, and the weights.

    There are at most 2**22 buckets, which bounds what the driver receives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for row, words, ends in text_words(batch.column(0)):
                buckets, texts = text_features(words, ends)
                order = np.argsort(texts, kind="stable")
                parts = np.split(buckets[order], np.cumsum(np.bincount(texts, minlength=len(ends) - 1))[:-1])
                rows += [(np.unique(np.append(p, INTERCEPT)).astype(np.int32), labels[row + i]) for i, p in enumerate(parts)]
        model = Ftrl()
        shuffle = np.random.default_rng(1)
        for _ in range(passes):
            for i in shuffle.permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"bucket": used, "weight": weights[used].astype(np.float64)})

    rows = df.select(text, F.col(label).cast("int")).repartition(1).sortWithinPartitions(F.xxhash64(text))
    model = rows.mapInArrow(run, "bucket long, weight double").toPandas()
    return model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(np.float32)


def score(df: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    at = [c.lower() for c in df.columns].index(text.lower())
    places = [i for i, c in enumerate(df.columns) if c.lower() != name.lower()]
    schema = T.StructType([*[df.schema.fields[i] for i in places], T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[shared.value[0]] = shared.value[1]
        for batch in batches:
            scores = np.full(batch.num_rows, weights[INTERCEPT], np.float64)
            for row, words, ends in text_words(batch.column(at)):
                buckets, texts = text_features(words, ends)
                held = np.flatnonzero((weights[buckets] != 0) & (buckets != INTERCEPT))
                pairs = np.unique((texts[held] << BUCKET_BITS) | buckets[held])
                sums = np.bincount(
                    pairs >> BUCKET_BITS, weights[pairs & ((1 << BUCKET_BITS) - 1)], minlength=len(ends) - 1
                )
                scores[row : row + len(ends) - 1] += sums
            scores = 1 / (1 + np.exp(-np.clip(scores, -35, 35)))
            columns = [*[batch.column(i) for i in places], pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)

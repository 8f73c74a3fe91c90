"""Quality classifier: hashed word n-gram logistic regression.

Every text becomes a sparse vector of hashed 1- and 2-grams over its words and
over its runs of symbols, scaled to unit length. Training follows the
regularised leader (FTRL-Proximal, McMahan et al., "Ad Click Prediction", 2013),
which leaves most weights at exactly zero. The shards of the training rows are
fitted side by side and their weights averaged; scoring is one sparse dot
product per text.

A null text counts as empty. An empty text has only the constant feature, so it
gets the score of the average training row. Without any training row all scores
are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.text import ALPHANUMERIC, SPACED, Words, blocks, mix, words

BITS = 18
MAX_TRAINING_ROWS = 40_000
SHARDS = 12
EPOCHS = 6
KEEP_FROM = 0.3

_SYMBOLS = SPACED & ~ALPHANUMERIC


def _pairs(singles: Words) -> Words:
    """2-grams hashed by the difference of their words, so that a word said
    twice is the same feature for every word."""
    owner = singles.owner()
    inner = owner[:-1] == owner[1:]
    counts = np.maximum(singles.counts - 1, 0)
    return Words(mix(singles.hashes[:-1] - singles.hashes[1:])[inner],
                 np.concatenate([[0], counts.cumsum()]))


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, then the owner row, slot and
    value of every feature, ordered by row and slot."""
    for start, end in blocks(texts):
        part = texts.slice(start, end - start)
        singles = [words(part, ALPHANUMERIC, lower=False), words(part, _SYMBOLS)]
        grams = singles + [_pairs(s) for s in singles]
        owner = np.concatenate([np.arange(len(part))] + [g.owner() for g in grams])
        slots = np.concatenate([np.zeros(len(part), np.int64)] + [
            (g.hashes >> np.uint64(64 - BITS)).astype(np.int64) | 1 for g in grams])
        key, count = np.unique(owner << BITS | slots, return_counts=True)
        owner = key >> BITS
        length = np.sqrt(np.bincount(owner, count.astype(float) ** 2, len(part)))
        yield start, owner, key & ((1 << BITS) - 1), count / length[owner]


class Leader:
    """State of FTRL-Proximal for logistic loss."""

    def __init__(self, rate: float = 4.0, l1: float = 0.02, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: float) -> None:
        w, n = self.weights(at), self.n[at]
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        self.n[at] = n + slope ** 2
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(n)) / self.rate * w


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("order")
    labels = rows["label"].to_numpy(float)
    examples = []
    for start, owner, slots, values in _features(pa.array(rows["text"], pa.string())):
        cuts = np.flatnonzero(np.diff(owner)) + 1
        examples += zip(np.split(slots, cuts), np.split(values, cuts), labels[start:])
    leader = Leader()
    for _ in range(EPOCHS):
        for at, x, label in examples:
            leader.learn(at, x, label)
    return pd.DataFrame({"weights": [leader.weights().astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
          label: str = "label", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from the rows of ``labels`` (``key``, ``label`` of 0 or
    1) and the texts of ``docs`` with the same key.

    At most ``max_rows`` labelled rows are used, picked by a hash of their
    key. This keeps the labels small enough to broadcast, so that the join
    does not move the texts that have none. Rows with a null key or label are
    left out; of a repeated key the highest label counts.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("k")).agg(F.max(label).cast("double").alias("label"))
              .withColumn("order", F.xxhash64("k")).orderBy("order", "k").limit(max_rows))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "k")
            .withColumn("shard", F.pmod("order", F.lit(SHARDS))))
    fitted = [np.frombuffer(r.weights, np.float32) for r in
              rows.groupBy("shard").applyInPandas(_fit, "weights binary").collect()]
    return np.mean(fitted, axis=0) if fitted else np.zeros(1 << BITS, np.float32)


def score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Probability from 0 to 1 that a text has label 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for start, owner, slots, values in _features(texts):
            sums = np.bincount(owner, shared.value[slots] * values)
            out[start:start + len(sums)] = sums
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return scores(text)


def in_fold(key: Column, folds: int) -> Column:
    """Whether a key belongs to the held-out one of so many folds."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def reject_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_FROM) -> DataFrame:
    """The documents that score ``threshold`` or more, their columns as they were."""
    weights = train(docs, labels)
    return docs.where(score(docs.sparkSession, weights, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet")
              .select("doc_id", F.col("quality").alias("label"))
              .where(~in_fold(F.col("doc_id"), 5)))
    weights = train(docs, labels)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"),
                        score(spark, weights, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))

"""Quality classifier: supervised subword embeddings.

Every word is the mean of learned vectors: its own and those of its
character n-grams, all found by hashing. A document is the mean of its
words, and a softmax over that mean gives the chance of each class. The
vectors and the output layer are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled documents; scoring covers
every word of every document.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.words import WORD, Memo, held_out, keep_for_tasks, read_corpus, schema_with, texts, unused_name

#: A document whose chance of being good is lower than this is rejected.
KEEP_FROM = 0.3

#: Stands for "the same word again": one word pair that all repetitions share. No real word holds a line feed.
AGAIN = "\n"


def subwords(word: str, buckets: int) -> list[int]:
    """Vector numbers of a word: one for itself and one per character 3- and 4-gram."""
    marked = f"<{word}>".encode()
    found = [zlib.crc32(marked, 1) % buckets]
    for size in (3, 4):
        found += [zlib.crc32(marked[i:i + size]) % buckets for i in range(len(marked) - size + 1)]
    return found


def words_of(text: str) -> list[str]:
    """The words of a text, with ``AGAIN`` for each that repeats the one before it."""
    found = WORD.findall(text)
    return found + [AGAIN] * sum(map(eq, found, found[1:]))


def train_quality(
    samples: list[tuple[str, int]], buckets: int = 1 << 17, size: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Fit the classifier to (text, 0 or 1) samples.

    Returns what scoring needs of the model: for every vector its share in
    the log-odds of class 1, and the bias. Both follow from the vectors and
    the output layer, since a document is a plain mean. Without samples of
    both classes every document scores the share of class 1 (0.5 without any).
    """
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in samples])
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return np.zeros(buckets), math.log(share / (1 - share))
    known = Memo(lambda word: np.array(subwords(word, buckets)), limit=1_000_000)
    documents = []
    for text, _ in samples:
        words = Counter(words_of(text))
        parts = [known[word] for word in words]
        ids = np.concatenate(parts) if parts else np.zeros(0, int)
        each = np.repeat([n / len(p) for n, p in zip(words.values(), parts)], [len(p) for p in parts])
        ids, where = np.unique(ids, return_inverse=True)
        weights = np.bincount(where, each, len(ids)) / max(1, sum(words.values()))
        documents.append((ids, weights))
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size))
    output = np.zeros((size, 2))
    bias = np.log([1 - share, share])
    steps = epochs * len(documents)
    step = 0
    for _ in range(epochs):
        for k in rng.permutation(len(documents)):
            ids, weights = documents[k]
            pace = rate * (1 - step / steps)
            step += 1
            mean = weights @ vectors[ids]
            odds = np.exp(mean @ output + bias)
            error = odds / odds.sum()
            error[labels[k]] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= pace * 0.1 * error
            # Weights of a long document are tiny; scale the step to their norm so all documents teach alike.
            vectors[ids] -= (pace / max(weights @ weights, 1e-3) ** 0.5) * weights[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> list[tuple[str, int]]:
    """At most ``limit`` labelled texts outside the held-out fifth, picked by a hash of the id."""
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    rows = texts(docs).join(F.broadcast(known), "doc_id").select("doc_id", "text", "_label").collect()
    return [(text, label) for _, text, label in sorted(rows)]


def word_weights(vectors: bytes) -> Memo:
    """A word's share in the log-odds of its document, for a trained model's numbers."""
    weights = np.frombuffer(vectors, np.float32).tolist()

    def weight(word: str) -> float:
        found = subwords(word, len(weights))
        return sum(map(weights.__getitem__, found)) / len(found)

    return Memo(weight)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "score") -> DataFrame:
    """Score every document with a trained model: its columns and the score, 0 to 1, as ``name``.

    The model has a fixed size (one number per vector). Null and empty texts
    score what the model says of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32).tobytes(), model[1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, bias = shared.value
        known = keep_for_tasks(word_weights, vectors)
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = words_of(text.as_py() or "")
                odds = bias + sum(map(known.__getitem__, found)) / max(1, len(found))
                scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, name])

    return docs.mapInArrow(score, schema_with(docs, **{name: "double"}))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame, limit: int = 2000) -> tuple[np.ndarray, float]:
    """Train on at most ``limit`` of the quality labels of a data folder."""
    return train_quality(labelled_sample(docs, read_corpus(spark, data_dir, "labels"), "quality", limit))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a score under 0.3 marks a document to leave out.

    Labels teach only from outside the held-out fifth, whose rows measure
    accuracy honestly.
    """
    docs = texts(read_corpus(spark, data_dir))
    scored = score_quality(docs, quality_model(spark, data_dir, docs))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, with their columns."""
    name = unused_name(docs, "quality_score")
    return score_quality(docs, quality_model(spark, data_dir, docs), name).where(F.col(name) >= KEEP_FROM).drop(name)

"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors: one for each word, one for each
character n-gram of its words, and one wherever a word repeats the word before
it. Words and n-grams share a fixed number of hashed vectors. A softmax layer
turns the average into a probability. Vectors and layer are trained together
by stochastic gradient descent on labelled documents.

The average and the layer are linear up to the softmax, so a trained model is
folded into one number per hashed feature. Scoring then adds up those numbers
over the whole text, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import fold, labelled_sample, read, with_columns
from quire.llm.text_arrays import LOWER, SPACE, Chunk, SpanHasher, chunks, per_document

BITS = 17
NGRAMS = (3, 4)
REPEATED = 0
TRAIN_ROWS = 4000
HELD_OUT = (4, 2)
KEEP_FROM = 0.7


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> hashes.dtype.type(hashes.dtype.itemsize * 8 - BITS)).astype(np.int64)


def features(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each feature, bounds of the documents in these) for words, repeats and each n-gram length.

    An n-gram lies inside one word, though its first or last byte may be the white space around it.
    """
    data, edges = LOWER[chunk.data], chunk.starts
    starts, ends, bounds = chunk.words()
    words = SpanHasher(data)(starts, ends)
    yield _buckets(words), bounds
    same = np.flatnonzero(words[1:] == words[:-1]) + 1
    same = same[~np.isin(same, bounds)]
    yield np.full(len(same), REPEATED), np.searchsorted(same, bounds)
    space = SPACE[data]
    for n in NGRAMS:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        packed, usable = np.zeros(count, np.uint32), np.ones(count, bool)
        for k in range(n):
            packed |= data[k : k + count].astype(np.uint32) << np.uint32(8 * k)
            if 0 < k < n - 1:
                usable &= ~space[k : k + count]
        for k in range(1, n):  # windows that reach into the next document
            inner = edges[1:-1] - k
            usable[inner[(inner >= 0) & (inner < count)]] = False
        at = np.flatnonzero(usable)
        packed = packed[at] * np.uint32(2654435761) ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)
        packed ^= packed >> np.uint32(15)
        yield _buckets(packed * np.uint32(2246822519)), np.searchsorted(at, edges)


def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per document its distinct features and the share of each in all its features."""
    for chunk in chunks(texts):
        found = list(features(chunk))
        for i in range(len(chunk)):
            own = np.concatenate([ids[b[i] : b[i + 1]] for ids, b in found])
            ids, counts = np.unique(own, return_counts=True)
            yield ids.astype(np.int32), (counts / max(1, len(own))).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8,
          epochs: int = 5, rate: float = 8.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; return one number per feature and the bias, both as log odds of label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, size)).astype(np.float32)
    layer = rng.normal(0, 0.1, (size, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32)
    steps = epochs * len(examples)
    for step, i in enumerate(i for _ in range(epochs) for i in rng.permutation(len(examples))):
        ids, share = examples[i]
        document = share @ vectors[ids]
        odds = np.exp((z := document @ layer + bias) - z.max())
        error = odds / odds.sum()
        error[labels[i]] -= 1
        error *= rate * (1 - step / steps)
        back = layer @ error
        layer -= 0.1 * np.outer(document, error)
        bias -= 0.01 * error
        # A feature's share is small in a long text: its vector moves by the root of it.
        vectors[ids] -= np.sqrt(share)[:, None] * back
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; an empty text gets the model's prior."""
    out = np.empty(len(texts))
    for chunk in chunks(texts):
        total, count = np.zeros(len(chunk)), np.zeros(len(chunk))
        for ids, bounds in features(chunk):
            total += per_document(weights[ids], bounds)
            count += np.diff(bounds)
        out[chunk.first : chunk.last] = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -50, 50)))
    return out


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Train on a bounded table of (text, label 0 or 1); without both labels every text gets the same score."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(bags(batch["text"]))
            yield pa.RecordBatch.from_pydict({
                "label": batch["label"], "ids": pa.array([i.tobytes() for i, _ in found], pa.binary()),
                "share": pa.array([s.tobytes() for _, s in found], pa.binary())})

    rows = labelled.select("text", "label").mapInArrow(extract, "label int, ids binary, share binary").toArrow()
    rows = rows.combine_chunks()
    # The order of the input files plays no part.
    order = pc.sort_indices(rows, [("ids", "ascending"), ("label", "ascending")]).to_numpy()
    labels = rows["label"].to_numpy().astype(np.int64)[order]
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << BITS, np.float32), 50.0 * float(np.sign(labels.sum() - 0.5)) if len(labels) else 0.0
    # Views of the table: the driver holds the features once, and returns their memory after the training.
    examples = [(np.frombuffer(rows["ids"][i].as_buffer(), np.int32), np.frombuffer(rows["share"][i].as_buffer(), np.float32))
                for i in order.tolist()]
    model = train(examples, labels)
    del examples, rows
    pa.default_memory_pool().release_unused()
    return model


def score_documents(docs: DataFrame, labelled: DataFrame, output: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of label 1 for each text in the column ``output``.

    ``labelled`` is a bounded table of (text, label). A null text counts as empty and gets the score of an average
    document; rows with equal texts get equal scores; a column already named ``output`` is replaced.
    """
    weights, bias = fit(labelled)
    return with_columns(docs, {output: "double"}, lambda texts: {output: scores(texts, weights, bias)})


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model trained on the labelled documents outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    folds, held_out = HELD_OUT
    outside = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    sample = labelled_sample(docs, labels.where(~outside), "quality", TRAIN_ROWS)
    return (score_documents(docs.select("doc_id", "text"), sample, "score")
            .select("doc_id", outside.alias("held_out"), "score",
                    (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))

"""Toxicity scores by weak supervision.

Many simple voters look at a document: lexicon voters for whole words and
pattern voters for word beginnings. A generative label model estimates how
often each voter speaks up in toxic and in clean documents, and how far voters
repeat each other, from their votes alone. Its posterior labels then train a
linear classifier, which scores every document.

The terms that the voters look for are found in a bounded sample of labelled
documents; the label model sees votes, not labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import fold, labelled_sample, read, with_columns
from quire.llm.text_arrays import LOWER, SpanHasher, chunks

TRAIN_ROWS = 6000
HELD_OUT = (3, 1)
TOXIC_FROM = 0.7
MOST_VOTERS = 96
BEGINNINGS = range(3, 9)

#: Voters look at runs of ASCII letters, digits and bytes of other scripts.
OUTSIDE = np.ones(256, dtype=bool)
OUTSIDE[128:] = OUTSIDE[48:58] = OUTSIDE[65:91] = OUTSIDE[97:123] = False


@dataclass
class Voters:
    """Hashes of the terms, in ascending order for each length; length 0 stands for whole words."""
    terms: dict[int, tuple[np.ndarray, np.ndarray]]
    count: int


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and the accented letters of Latin-1 in UTF-8 bytes."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[accented] += 0x20
    return data


def _words(text: str | None) -> set[bytes]:
    data = lower(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    return set(np.where(OUTSIDE[data], 32, data).astype(np.uint8).tobytes().split())


def _terms(word: bytes) -> list[tuple[int, bytes]]:
    starts = word.decode("utf-8", "replace")
    return [(0, word)] + [(len(b), b) for n in BEGINNINGS if len(starts) >= n and (b := starts[:n].encode())]


def find_terms(texts: list[str | None], labels: np.ndarray) -> list[tuple[int, bytes]]:
    """Words and word beginnings that mark label 1: they pass a likelihood-ratio test that allows for their number.

    Of nested terms only the strongest stays, the longest of equals. A term far weaker than the strongest one stays only
    if it marks documents that no stronger term marks: others merely come with copies of a few documents.
    """
    prior = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 0.5)
    with_term, without = Counter(), Counter()
    marked = [{term for word in _words(text) for term in _terms(word)} for text, y in zip(texts, labels) if y]
    for terms in marked:
        with_term.update(terms)
    tested = max(1, len(with_term))
    with_term = {t: n for t, n in with_term.items() if n >= 3}
    for text in (t for t, y in zip(texts, labels) if not y):
        without.update({term for word in _words(text) for term in _terms(word) if term in with_term})
    found = []
    for term, n in with_term.items():
        m = without[term]
        share = n / (n + m)
        gain = n * np.log(share / prior) + (m * np.log((1 - share) / (1 - prior)) if m else 0)
        if share > 0.5 and gain > np.log(20 * tested):
            found.append((gain, len(term[1]) + (term[0] == 0), term))
    chosen: list[tuple[int, bytes]] = []
    strongest = max(found, default=(0,))[0]
    for gain, _, (length, term) in sorted(found, reverse=True):
        if len(chosen) == MOST_VOTERS or any(term.startswith(t) or (t.startswith(term) and length) for _, t in chosen):
            continue
        left = [terms for terms in marked if (length, term) not in terms]
        if gain >= strongest / 5 or len(marked) - len(left) >= 3:
            chosen.append((length, term))
            marked = left
    return chosen


def make_voters(terms: list[tuple[int, bytes]]) -> Voters:
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in sorted({n for n, _ in terms}):
        own = [(t, i) for i, (n, t) in enumerate(terms) if n == length]
        data = np.frombuffer(b"".join(t for t, _ in own), np.uint8)
        ends = np.cumsum([len(t) for t, _ in own])
        hashes = SpanHasher(data)(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        by_length[length] = hashes[order], np.array([i for _, i in own])[order]
    return Voters(by_length, len(terms))


def votes(texts: pa.Array, voters: Voters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, voter) of every hit in the texts, and the number of words of each text."""
    rows, who, words = [], [], np.zeros(len(texts), np.int64)
    for chunk in chunks(texts):
        data = lower(chunk.data)
        starts, ends, bounds = chunk.words(OUTSIDE)
        words[chunk.first : chunk.last] = np.diff(bounds)
        hasher = SpanHasher(data)
        for length, (hashes, ids) in voters.terms.items():
            at = np.flatnonzero(ends - starts >= length) if length else np.arange(len(starts))
            own = hasher(starts[at], starts[at] + length if length else ends)
            place = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            hit = np.flatnonzero(hashes[place] == own)
            rows.append(chunk.first + np.searchsorted(bounds, at[hit], "right") - 1)
            who.append(ids[place[hit]])
    join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return join(rows), join(who), words


def label_model(fired: np.ndarray, balance: float, rounds: int = 25) -> np.ndarray:
    """Posterior probability of label 1 for each row of the vote matrix, by expectation maximisation.

    ``balance`` is the known share of label 1; the posteriors keep it.
    Each voter has a rate of firing under either label. Voters that fire together more than the labels explain
    share their weight: in each document a voter's log odds are divided by its summed correlation with the voters that
    fire there. Silence of all voters counts as one more vote.
    """
    fired = fired.astype(np.float64)
    silent = 1.0 - fired.max(axis=1, initial=0)
    posterior = np.where(silent > 0, 1e-3, 0.99)
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        total = weight.sum(axis=1, keepdims=True)
        rate = (weight @ fired + 0.02) / (total + 1)
        quiet = (weight @ silent + 1e-3) / (total[:, 0] + 1)
        rest = fired - (posterior[:, None] * rate[1] + (1 - posterior[:, None]) * rate[0])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        overlap = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(overlap, 0)
        evidence = (fired / (1 + fired @ overlap)) @ np.log(rate[1] / rate[0]) + silent * np.log(quiet[1] / quiet[0])
        low, high = -30.0, 30.0
        while high - low > 1e-3:  # the level at which the posteriors have the known balance
            level = (low + high) / 2
            posterior = 1 / (1 + np.exp(-np.clip(evidence + level, -30, 30)))
            low, high = (low, level) if posterior.mean() > balance else (level, high)
    return posterior


def describe(rows: np.ndarray, who: np.ndarray, words: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Sparse features of each document: distinct (row, voter) pairs, and three dense columns about all its hits."""
    pairs = np.unique(rows * max(1, count) + who)
    row, voter = pairs // max(1, count), pairs % max(1, count)
    hits = np.bincount(rows, minlength=len(words))
    distinct = np.bincount(row, minlength=len(words))
    return row, voter, np.stack([hits > 0, np.log1p(distinct), np.log1p(100 * hits / np.maximum(1, words))], axis=1)


def train_linear(fired: np.ndarray, dense: np.ndarray, target: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression on soft labels by damped Newton steps; the last weight is the bias."""
    x = np.column_stack([fired, dense, np.ones(len(dense))])
    ridge = np.full(x.shape[1], 0.3)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


class ToxicityModel:
    """Voters and the linear classifier, fitted on a bounded list of labelled texts."""

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        self.voters = make_voters(find_terms(texts, labels))
        row, voter, dense = self._features(pa.array(texts, pa.string()))
        fired = np.zeros((len(texts), self.voters.count))
        fired[row, voter] = 1
        balance = labels.mean() if len(labels) else 0.0
        target = label_model(fired, balance) if self.voters.count else np.full(len(texts), balance)
        self.weights = train_linear(fired, dense, target)

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        return describe(*votes(texts, self.voters), self.voters.count)

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, voter, dense = self._features(texts)
        logit = dense @ self.weights[-4:-1] + self.weights[-1]
        logit += np.bincount(row, self.weights[voter], minlength=len(logit))
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def score_documents(docs: DataFrame, labelled: DataFrame, output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic in the column ``output``.

    ``labelled`` is a bounded table of (text, label). A null text counts as empty, and an empty text gets the score of
    a text without any vote; a column already named ``output`` is replaced.
    """
    rows = labelled.select("text", "label").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["text"] or "", r["label"]))
    model = ToxicityModel([r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=np.int64))
    return with_columns(docs, {output: "double"}, lambda texts: {output: model.scores(texts)})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on labelled documents outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    folds, held_out = HELD_OUT
    outside = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    sample = labelled_sample(docs, labels.where(~outside), "toxic", TRAIN_ROWS)
    return (score_documents(docs.select("doc_id", "text"), sample, "score")
            .select("doc_id", outside.alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))

"""Rule-based quality verdicts from counts and distribution divergence.

A document first has to pass plain limits on length and repetition. It is then
compared with references for the languages of the collection: its histogram of
character classes and its histogram of common words must each lie within a
Jensen-Shannon distance of some reference. Short texts have noisy histograms:
they may lie further off, and under a minimum length no text is compared.

References cover all documents that pass the plain limits. Every language with
enough text for steady histograms has one, however small its share. For
documents in other languages only the plain limits count: compared with foreign
references, all of them would fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import read, with_columns
from quire.llm.text_arrays import LOWER, Chunk, SpanHasher, chunks, mix, per_document

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
COMMON_WORDS = 64
LEAST_TEXT = 5000  # words of a language, for a reference
CLASS_DISTANCE = 0.2
WORD_DISTANCE = 0.55
NOISE = 2.0  # what a histogram of n items may lie further off: this, divided by the root of n

SYMBOLS = b"#*$%&|<>"
CLASSES = np.full(256, 6, dtype=np.int64)  # 6: other ASCII signs
CLASSES[[9, 10, 11, 12, 13, 32]] = 0
CLASSES[97:123] = 1
CLASSES[65:91] = 2
CLASSES[48:58] = 3
CLASSES[128:] = 4
CLASSES[list(SYMBOLS)] = 5
N_CLASSES = 7

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _owner(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document, how many words lie in a three-word window that its text holds twice or more."""
    owner = _owner(bounds)
    if len(words) < 3:
        return np.zeros(len(bounds) - 1, np.int64)
    at = np.flatnonzero(owner[2:] == owner[:-2])
    keys = mix(mix(mix(words[at] + owner[at].astype(np.uint64)) + words[at + 1]) + words[at + 2])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return per_document(covered, bounds)


def _repeated_lines(chunk: Chunk, hasher: SpanHasher, word_starts: np.ndarray) -> np.ndarray:
    """Per document, how many lines with a word equal an earlier line."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.concatenate([chunk.starts[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(chunk)), np.searchsorted(chunk.starts, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.minimum(np.append(starts[1:] - 1, len(chunk.data)), chunk.starts[owner + 1])
    ends = np.maximum(starts, np.where(np.append(owner[1:], -1) == owner, ends, chunk.starts[owner + 1]))
    at = np.flatnonzero(np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts))
    again = _seen_before(mix(hasher(starts[at], ends[at]) + owner[at].astype(np.uint64)))
    return np.bincount(owner[at][again], minlength=len(chunk))


def measure(chunk: Chunk) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and character-class histogram of each document of a chunk, the hashes of all words, and their bounds."""
    starts, ends, bounds = chunk.words()
    hasher = SpanHasher(chunk.data)
    n = len(chunk)
    classes = np.bincount(_owner(chunk.starts) * N_CLASSES + CLASSES[chunk.data],
                          minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    points = per_document((chunk.data & 0xC0) != 0x80, chunk.starts)
    words = hasher(starts, ends)
    lowered = SpanHasher(LOWER[chunk.data])(starts, ends)
    counts = {
        "n_words": np.diff(bounds), "word_chars": points - classes[:, 0], "n_symbols": classes[:, 5],
        "n_dup_lines": _repeated_lines(chunk, hasher, starts), "n_repeat_words": _repeated_words(words, bounds),
    }
    return counts, classes, lowered, bounds


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return ((counts["n_words"] < LEAST_WORDS)
            | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"]))


def _language_sums(docs: DataFrame) -> DataFrame:
    """(lang, kind, key, n): per language the words (0), the character classes (1) and the count of every word (2).

    A key has one row for each chunk of text that it occurs in; a task holds the counts of one chunk at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for chunk in chunks(batch["text"]):
                counts, classes, words, bounds = measure(chunk)
                good, own = ~base_failed(counts), langs[chunk.first : chunk.last]
                for lang in set(own[good].tolist()) - {None}:
                    rows = good & (own == lang)
                    found, n = np.unique(words[rows[_owner(bounds)]], return_counts=True)
                    kinds = np.repeat(np.arange(3, dtype=np.int32), [1, N_CLASSES, len(found)])
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(pa.scalar(lang, pa.string()), len(kinds)), pa.array(kinds),
                        pa.array(np.concatenate([[0], np.arange(N_CLASSES), found.view(np.int64)])),
                        pa.array(np.concatenate([[n.sum()], classes[rows].sum(axis=0), n]))],
                        names=["lang", "kind", "key", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, kind int, key long, n long")


class References(NamedTuple):
    """Histograms of the languages ``langs``; the words of all languages are one list, sorted by hash."""

    langs: list[str]
    classes: np.ndarray  # one row for each language
    words: np.ndarray
    owners: np.ndarray  # the language that each word belongs to
    shares: np.ndarray  # of each word in the common words of its language


def references(docs: DataFrame) -> References:
    """The references of all languages with enough text."""
    sums = _language_sums(docs).groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    ranked = sums.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))).where(F.col("place") <= COMMON_WORDS)
    rows = (ranked.groupBy("lang").agg(F.max(F.when(F.col("kind") == 0, F.col("n"))).alias("text"),
                                       F.collect_list(F.struct("kind", "key", "n")).alias("sums"))
            .where(F.col("text") >= LEAST_TEXT).orderBy("lang").collect())
    classes = np.zeros((len(rows), N_CLASSES))
    words, owners, shares = [], [], []
    for i, r in enumerate(rows):
        total = sum(n for kind, _, n in r.sums if kind == 2)
        for kind, key, n in r.sums:
            if kind == 1:
                classes[i, key] = n
            elif kind == 2:
                words.append(key)
                owners.append(i)
                shares.append(n / total)
    hashes = np.array(words, np.int64).view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    return References([r.lang for r in rows], classes, hashes[order], np.array(owners, np.int64)[order],
                      np.array(shares, np.float64)[order])


def nearest(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) from each histogram to the nearest reference; 1 for an empty histogram."""
    best = np.ones(len(histograms))
    p = histograms / np.maximum(1, histograms.sum(axis=1, keepdims=True))
    entropy = lambda x: -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)
    for reference in references:
        q = reference / max(1, reference.sum())
        gap = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
        best = np.minimum(best, np.where(histograms.sum(axis=1) > 0, np.sqrt(np.clip(gap, 0, 1)), 1))
    return best


def nearest_words(words: np.ndarray, bounds: np.ndarray, refs: References) -> np.ndarray:
    """Jensen-Shannon distance from the common words of each document to the nearest reference; 1 without such words.

    Words that only one of two histograms holds add half their share to the divergence, so only shared words are
    looked at: the work does not grow with the number of languages that have nothing in common with a document.
    """
    best = np.ones(len(bounds) - 1)
    common = np.unique(refs.words)
    if not len(common):
        return best
    place = np.minimum(np.searchsorted(common, words), len(common) - 1)
    hit = np.flatnonzero(common[place] == words)
    pairs, n = np.unique(_owner(bounds)[hit] * len(common) + place[hit], return_counts=True)
    doc, word = pairs // len(common), common[pairs % len(common)]
    own = n / np.bincount(doc, n, len(best))[doc]
    first = np.searchsorted(refs.words, word)
    times = np.searchsorted(refs.words, word, "right") - first
    at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    p, q = np.repeat(own, times), refs.shares[at]
    shared = (p * np.log2(1 + q / p) + q * np.log2(1 + p / q)) / 2
    pairs, group = np.unique(np.repeat(doc, times) * len(refs.langs) + refs.owners[at], return_inverse=True)
    gap = 1 - np.bincount(group, shared, len(pairs))
    np.minimum.at(best, pairs // len(refs.langs), np.sqrt(np.clip(gap, 0, 1)))
    return best


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts, both distances, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Documents without ``lang`` are judged against the nearest reference,
    like those whose language has one; for documents in other languages, or without any reference, only the plain limits
    count. Columns of the same names are replaced.
    """
    source = docs.withColumnRenamed(text, "text") if text != "text" else docs
    refs = references(source)

    def run(texts: pa.Array, langs: pa.Array) -> dict[str, np.ndarray]:
        known = pc.or_(pc.is_null(langs), pc.is_in(langs, pa.array(refs.langs, langs.type))).to_numpy(zero_copy_only=False)
        parts: dict[str, list[np.ndarray]] = {}
        for chunk in chunks(texts):
            counts, own_classes, words, bounds = measure(chunk)
            failed = base_failed(counts)
            by_class, by_word = nearest(own_classes, refs.classes), nearest_words(words, bounds, refs)
            far = ((by_class > CLASS_DISTANCE + NOISE / np.sqrt(np.maximum(1, own_classes.sum(axis=1))))
                   | (by_word > WORD_DISTANCE + NOISE / np.sqrt(np.maximum(1, counts["n_words"]))))
            made = counts | {"class_distance": by_class, "word_distance": by_word, "base_failed": failed,
                             "kept": ~failed & ~(far & known[chunk.first : chunk.last] & bool(refs.langs))}
            for name, values in made.items():
                parts.setdefault(name, []).append(values)
        return {n: np.concatenate(parts[n]) if parts else np.zeros(0) for n in types}

    types = dict.fromkeys(COUNTS, "long") | {"class_distance": "double", "word_distance": "double",
                                             "base_failed": "boolean", "kept": "boolean"}
    judged = with_columns(source, types, run, also=("lang",))
    return judged.withColumnRenamed("text", text) if text != "text" else judged


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text", "lang")

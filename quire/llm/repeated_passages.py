"""Removing passages that occur more than once in a collection.

A byte goes if some string of LENGTH bytes that covers it also starts anywhere
else, in another document or the same one. This is what a sorted suffix array of
the collection shows; it is built here block by block, with bounded memory.

1. A cover sample: in every stretch of LENGTH bytes the window with the smallest
   fingerprint is sampled, so equal strings are sampled at equal places. Samples
   are dealt into buckets by fingerprint and each bucket is sorted by itself,
   which shows the samples that occur more than once.
2. Only suffixes whose sample occurs more than once can tie over LENGTH bytes.
   Their first LENGTH bytes are fingerprinted, dealt into buckets, and sorted one
   bucket at a time in the same way.
3. Suffixes that tie mark the bytes to remove.

Texts that stand more than once as a whole go entirely. One block names the
suffixes of such a text on behalf of all its copies.

Texts travel in blocks of bounded size. A block names each fingerprint once,
however often it holds it, so a passage in very many documents stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read
from quire.llm.fingerprints import (BUCKET_BYTES, DEALT, DEALT_TYPES, NOWHERE, by_block, by_bucket, contained,
                                    joined_prints, repeated_prints, table)
from quire.llm.text_arrays import Chunk, SpanHasher, chunks, mix, per_document

LENGTH = 400
WINDOW = LENGTH // 2
BLOCK_BYTES = 16 << 20

# Samples are the smallest fingerprints of their stretch. Multiplied by an odd number they fill all buckets evenly.
SPREAD = 0xD6E8FEB86659FD93
GATHER = pow(SPREAD, -1, 1 << 64)

FOUND = "doc_id {}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values[-1], values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:count], ahead[width - 1 : width - 1 + count])


class Suffixes:
    """The suffixes of a chunk that are at least LENGTH bytes long inside their document."""

    def __init__(self, chunk: Chunk):
        self.hasher, count = SpanHasher(chunk.data), max(0, len(chunk.data) - LENGTH + 1)
        self.starts = chunk.starts
        edge = np.zeros(count + 1, np.int8)
        for sign, at in ((1, chunk.starts[:-1]), (-1, np.maximum(chunk.starts[:-1], chunk.starts[1:] - LENGTH + 1))):
            np.add.at(edge, np.minimum(at, count), sign)
        self.inside = np.cumsum(edge[:-1], dtype=np.int8) > 0

    def _samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all windows, and the smallest of their upper halves that each suffix begins with."""
        starts = np.arange(len(self.inside) + LENGTH - WINDOW)
        windows = self.hasher(starts, starts + WINDOW)
        return windows, _slide((windows >> np.uint64(32)).astype(np.uint32), LENGTH - WINDOW + 1, np.minimum)

    def samples(self) -> np.ndarray:
        """The fingerprint of each sampled window times SPREAD, as often as it is sampled."""
        if not self.inside.any():
            return np.zeros(0, np.uint64)
        windows, smallest = self._samples()
        width = LENGTH - WINDOW
        known = np.zeros(len(windows) + width, np.uint32)
        known[width : width + len(smallest)] = np.where(self.inside, smallest, 0)
        chosen = _slide(known, width + 1, np.maximum)
        return windows[(chosen == (windows >> np.uint64(32)).astype(np.uint32)) & (chosen > 0)] * np.uint64(SPREAD)

    def candidates(self, repeated: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """Fingerprints of the first LENGTH bytes of the suffixes whose sample is among the ``repeated`` ones.

        Documents that ``skipped`` marks are left out.
        """
        if not self.inside.any() or not len(repeated):
            return np.zeros(0, np.uint64)
        _, smallest = self._samples()
        change = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        wanted = np.isin(smallest[change], (repeated * np.uint64(GATHER) >> np.uint64(32)).astype(np.uint32))
        at = np.flatnonzero(np.repeat(wanted, np.diff(np.append(change, len(smallest)))) & self.inside)
        if skipped.any():
            at = at[~np.repeat(skipped, np.diff(self.starts))[at]]
        return self.hasher(at, at + LENGTH)

    def whole(self) -> np.ndarray:
        """A fingerprint of each whole text, other than those of its windows; 0 for texts shorter than LENGTH."""
        prints = mix(self.hasher(self.starts[:-1], self.starts[1:]) + np.uint64(1))
        return np.where(np.diff(self.starts) >= LENGTH, prints, 0)

    def all_of(self, documents: np.ndarray) -> np.ndarray:
        """Fingerprints of the first LENGTH bytes of every suffix of some documents."""
        at = [np.arange(self.starts[i], self.starts[i + 1] - LENGTH + 1) for i in documents]
        at = np.concatenate(at or [np.zeros(0, np.int64)])
        return self.hasher(at, at + LENGTH)

    def tied(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the suffixes whose first LENGTH bytes are among the ``repeated`` fingerprints (sorted)."""
        at = np.flatnonzero(self.inside)
        if not len(at) or not len(repeated):
            return at[:0]
        prints = self.hasher(at, at + LENGTH)
        seen = np.zeros(1 << 22, bool)  # most suffixes are ruled out without a search
        seen[repeated >> np.uint64(42)] = True
        likely = np.flatnonzero(seen[prints >> np.uint64(42)])
        return at[likely[contained(prints[likely], repeated)]]


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row: the byte spans removed from its text, and the bytes left.

    Null and empty texts have no bytes. Rows that repeat count as different places, so their long texts go entirely.
    Bytes are judged on the input as it is, and a cut may split a character. Other columns are not carried along.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = math.ceil((size + 1) / BLOCK_BYTES), math.ceil((size + 1) / BUCKET_BYTES)
    texts = docs.select("doc_id", F.col(text).alias("text"),
                        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"))
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in by_block(batch):
                prints = []
                for own in map(Suffixes, chunks(texts)):
                    prints += [own.samples(), (whole := own.whole())[whole > 0]]
                yield from table(by_bucket(prints, block, buckets), DEALT).to_batches()

    def compare(held: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(held):
            return table([], DEALT)
        wanted, ours = joined_prints(repeated), joined_prints(repeated, "first")
        prints, copied, named = [], [], np.zeros(0, np.uint64)
        for own in map(Suffixes, chunks(held["text"])):
            whole = own.whole()
            copy = contained(whole, wanted) & (whole > 0)
            prints += [own.candidates(wanted, copy), whole[whole > 0]]
            texts, first = np.unique(whole, return_index=True)
            new = contained(texts, ours) & (texts > 0) & ~np.isin(texts, named)
            copied.append(own.all_of(first[new]))
            named = np.concatenate([named, texts[new]])
        return table([*by_bucket(prints, held["block"][0].as_py(), buckets), *by_bucket(copied, NOWHERE, buckets, 1)],
                     DEALT)

    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(held: pa.Table, repeated: pa.Table) -> pa.Table:
        wanted, sizes, spans, kept = joined_prints(repeated), [], [], []
        for chunk in chunks(held["text"]):
            edge = np.zeros(len(chunk.data) + 1, np.int64)
            own = Suffixes(chunk)
            at = own.tied(wanted)
            edge[at] += 1
            edge[at + LENGTH] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            whole = own.whole()
            gone |= np.repeat(contained(whole, wanted) & (whole > 0), np.diff(chunk.starts))
            stop = np.zeros(len(gone) + 1, bool)
            stop[chunk.starts] = True
            before = np.concatenate([[False], gone, [False]])
            starts = np.flatnonzero(gone & (stop[:-1] | ~before[:-2]))
            ends = np.flatnonzero(gone & (stop[1:] | ~before[2:])) + 1
            bounds = np.searchsorted(starts, chunk.starts)
            left = per_document(~gone, chunk.starts)
            rest = chunk.data[~gone].tobytes()
            offsets = np.concatenate([[0], np.cumsum(left)])
            for i in range(len(chunk)):
                first = chunk.starts[i]
                sizes.append(int(chunk.starts[i + 1] - first))
                spans.append([{"start": int(a - first), "end": int(b - first)}
                              for a, b in zip(starts[bounds[i] : bounds[i + 1]], ends[bounds[i] : bounds[i + 1]])])
                kept.append(rest[offsets[i] : offsets[i + 1]])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": held["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                         "removed": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    samples = repeated_prints(texts.select("block", "text").mapInArrow(sample, DEALT_TYPES))
    ties = repeated_prints(texts.groupBy("block").cogroup(samples.groupBy("block")).applyInArrow(compare, DEALT_TYPES)).select("block", "prints")
    return texts.groupBy("block").cogroup(ties.groupBy("block")).applyInArrow(cut, FOUND.format(kind))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once its repeated passages are gone."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Finding fingerprints that occur more than once, across blocks of documents.

Each block names its distinct 64-bit fingerprints once. They are dealt into
buckets by value; a task sorts one bucket at a time and answers every block with
those of its fingerprints that occur more than once anywhere. A fingerprint in
very many documents costs a few bytes for each block, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKET_BYTES = 32 << 20  # of text, for each bucket
NOWHERE = -1
DEALT_TYPES = "bucket int, block long, prints binary, often binary"


def by_block(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """The texts of each block in a batch."""
    order = np.argsort(own := batch["block"].to_numpy(), kind="stable")
    bounds = np.flatnonzero(np.diff(own[order], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(own[order[a]]), batch["text"].take(pa.array(order[a:b]))


def contained(prints: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each fingerprint is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(prints), bool)
    return among[np.minimum(np.searchsorted(among, prints), len(among) - 1)] == prints


def by_bucket(prints: list[np.ndarray], block: int, buckets: int,
              least: int = 2) -> Iterator[tuple[int, int, bytes, bytes]]:
    """The distinct fingerprints of a block in order, cut into buckets, and whether the block holds each ``least`` times."""
    distinct, counts = np.unique(np.concatenate(prints or [np.zeros(0, np.uint64)]), return_counts=True)
    limits = np.array([b * ((1 << 64) // buckets) for b in range(1, buckets)], np.uint64)
    bounds = np.searchsorted(distinct, limits)
    for bucket, (own, n) in enumerate(zip(np.split(distinct, bounds), np.split(counts, bounds))):
        if len(own):
            yield bucket, block, own.tobytes(), np.packbits(n >= least).tobytes()


DEALT = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("prints", pa.binary()), ("often", pa.binary())])


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repeated_prints(dealt: DataFrame) -> DataFrame:
    """Sort each bucket and tell every block which of its fingerprints occur more than once anywhere.

    Of these, ``first`` holds the ones that no block with a smaller number has. Block NOWHERE gets no answer.
    """
    schema = pa.schema([("block", pa.int64()), ("prints", pa.binary()), ("first", pa.binary())])

    def run(bucket: pa.Table) -> pa.Table:
        blocks = bucket["block"].to_pylist()
        prints = [np.frombuffer(x, np.uint64) for x in bucket["prints"].to_pylist()]
        often = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)).astype(bool)
                 for x, p in zip(bucket["often"].to_pylist(), prints)]
        ordered = np.sort(np.concatenate([*prints, *(p[o] for p, o in zip(prints, often))]))
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        seen, found = np.zeros(len(twice), bool), []
        for block, own in sorted(zip(blocks, prints), key=lambda x: x[0]):
            if block != NOWHERE and len(own := own[contained(own, twice)]):
                place = np.searchsorted(twice, own)
                found.append((block, own.tobytes(), own[~seen[place]].tobytes()))
                seen[place] = True
        return table(found, schema)

    return dealt.groupBy("bucket").applyInArrow(run, "block long, prints binary, first binary")


def joined_prints(table: pa.Table, column: str = "prints") -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(table[column].to_pylist()), np.uint64))

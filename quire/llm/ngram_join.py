"""Documents whose word n-grams overlap by a Jaccard similarity of 0.8 or more.

The join is a sparse matrix product: rows are documents, columns are distinct
five-word shingles, and the product of the matrix with itself counts the
shingles that two documents share. Bounds that follow from the sizes discard
almost everything before and during the product:

1. A document with a partner shares all but a fifth of its shingles. In a fixed
   part of all shingles, those found in no other document may thus not exceed a
   fifth of its size. Documents beyond this bound have no partner.
2. Documents with equal sets form a class, and one of them stands for it.
3. Each set is cut into short runs of shingles at fixed places. Linked sets differ in
   so few shingles that some run is the same in both, and it is among the first of
   each, longest runs first. Every run there names the smallest document that has it
   as a centre; linked documents have a centre in common.
4. The documents around a centre are multiplied in blocks, first with their smallest
   centre only. A block looks for connected groups: once a document is linked, it
   drops out of the rows still to be compared, so a large group of near copies costs
   about one pass, not one comparison for each pair.
5. Only centres with documents outside their own group are looked at again, and only
   those documents are compared with all others there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read, stored, unused
from quire.llm.fingerprints import (BUCKET_BYTES, DEALT, DEALT_TYPES, by_block, by_bucket, contained, joined_prints,
                                    repeated_prints, table)
from quire.llm.text_arrays import LOWER, SpanHasher, chunks, mix
from quire.plans.catalog_jobs import connected_components

WORDS = 5
PERCENT = 80
ZONE = 0.35  # part of all shingles, by hash, in which unshared ones are counted
BLOCK_BYTES = 8 << 20
PRODUCT_ROWS = 2000
# Set sizes at which a step begins; linked sets are at most one step apart.
STEPS = np.unique(np.ceil((100 / PERCENT) ** np.arange(160)).astype(np.int64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a text with fewer words has one shingle, an empty one none."""
    for chunk in chunks(texts):
        starts, ends, bounds = chunk.words()
        words = SpanHasher(LOWER[chunk.data])(starts, ends)
        joined = words.copy()
        for k in range(1, WORDS):
            joined = mix(joined[: len(words) - k] + np.uint64(k)) + words[k:] if len(words) > k else joined[:0]
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WORDS:
                yield np.unique(joined[a : b - WORDS + 1])
            elif b > a:
                yield np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield words[:0]


def linked(shared: np.ndarray, one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * (one + other - shared)


def most_unshared(size: int) -> int:
    """How many shingles of a set of this size a partner may lack."""
    return size * (100 - PERCENT) // 100


def groups(sets: list[np.ndarray]) -> np.ndarray:
    """The number of the first member of each set's connected group.

    A set is compared with all sets not yet reached whose size allows a link; those linked are reached and take their
    turn later.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    own = lambda i: columns[bounds[i] : bounds[i + 1]]
    group, left = np.full(len(sets), -1), order
    flat, ends = np.concatenate([own(i) for i in left]), np.cumsum(sizes[left])
    has = np.zeros(columns.max(initial=0) + 1, bool)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            one = queue.pop()
            if (group[left] >= 0).mean() > 0.3:
                left = left[group[left] < 0]
                flat = np.concatenate([own(i) for i in left]) if len(left) else columns[:0]
                ends = np.cumsum(sizes[left])
            low = np.searchsorted(sizes[left], -(-sizes[one] * PERCENT // 100))
            high = np.searchsorted(sizes[left], sizes[one] * 100 // PERCENT, "right")
            if low >= high:
                continue
            has[own(one)] = True
            start = ends[low - 1] if low else 0
            shared = np.add.reduceat(has[flat[start : ends[high - 1]]], np.append(0, ends[low : high - 1] - start),
                                     dtype=np.int64)
            has[own(one)] = False
            near = left[low:high][linked(shared, sizes[one], sizes[left[low:high]])]
            near = near[group[near] < 0]
            group[near] = first
            queue += near.tolist()
    return group


def _sets(docs: DataFrame, text: str) -> DataFrame:
    """(doc_id, n_shingles, shingles): the set itself only for documents that may have a partner."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = math.ceil((size + 1) / BLOCK_BYTES), math.ceil((size + 1) / BUCKET_BYTES)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"))
    zone = np.uint64(int(ZONE * 2**64))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own in by_block(batch):
                prints = [s[: np.searchsorted(s, zone)] for s in shingle_sets(own)]
                # Spread over all buckets: the zone is only the lowest part of the values.
                yield from table(by_bucket([mix(np.concatenate(prints))], block, buckets), DEALT).to_batches()

    def judge(held: pa.Table, repeated: pa.Table) -> pa.Table:
        shared, sizes, sets = joined_prints(repeated), [], []
        for own in shingle_sets(held["text"]):
            prints = np.sort(mix(own[: np.searchsorted(own, zone)]))
            alone = len(prints) - int(contained(prints, shared).sum())
            sizes.append(len(own))
            sets.append(own.tobytes() if len(own) and alone <= most_unshared(len(own)) else None)
        return pa.table({"doc_id": held["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "shingles": pa.array(sets, pa.binary())})

    # Stored, so that the samples have left the disks before the texts are dealt into blocks.
    shared = stored(repeated_prints(texts.select("block", "text").mapInArrow(sample, DEALT_TYPES))
                    .select("block", "prints"), "shared-shingles")
    return texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        judge, "doc_id long, n_shingles long, shingles binary")


def cut_runs(own: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of a sorted set's runs between places that depend on ``size`` only, longest runs first."""
    places = (own >> np.uint64(32)) * np.uint64(max(size // 2, 1)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(places, prepend=np.uint64(1 << 32)))
    lengths = np.diff(starts, append=len(own))
    short = (255 - np.minimum(lengths, 255)).astype(np.uint64)
    return np.sort(short << np.uint64(56) | mix(np.add.reduceat(mix(own), starts)) >> np.uint64(8))


def first_runs(own: np.ndarray) -> np.ndarray:
    """Fingerprints of runs, one of which every linked set shares.

    Linked sets differ in at most a quarter of the shingles of either. Their sizes are in the same step or in adjacent
    ones, so each set is cut for its own step and for the one below. A set with too few runs for this also gives its
    first single shingles: it shares one of them with every linked set that has too few runs as well.
    """
    differ = len(own) * (100 - PERCENT) // PERCENT
    step = int(np.searchsorted(STEPS, len(own), "right")) - 1
    cuts = [cut_runs(own, int(size)) for size in STEPS[max(step - 1, 0) : step + 1]]
    if min(len(c) for c in cuts) <= differ:
        cuts.append(mix(own[: most_unshared(len(own)) + 1]))
    return np.unique(np.concatenate([c[: differ + 1] for c in cuts]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, blob in zip(batch["doc_id"].to_pylist(), batch["shingles"].to_pylist()):
            runs = first_runs(np.frombuffer(blob, np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc] * len(runs), pa.int64()), "run": runs})


def _products(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, key): links inside each block of documents around a centre, as documents and their group's first member."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        first = groups([np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()])
        return pa.table({"node": ids, "key": ids[first]}).filter(pa.array(ids[first] != ids))

    around = dealt.withColumnRenamed("doc_id", "_id").join(sets, F.col("_id") == F.col("doc_id"))
    return (around.select("centre", "part", "other", "doc_id", "shingles")
            .groupBy("centre", "part", "other").applyInArrow(run, "node long, key long"))


def _parts(n: Column) -> Column:
    return F.ceil(n / PRODUCT_ROWS).cast("long")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, key): links that connect all linked documents which have a centre in common.

    ``pairs`` holds (doc_id, centre), and each centre with itself.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    nearest = pairs.groupBy("doc_id").agg(F.min("centre").alias("nearest"))
    pairs = stored(pairs.join(nearest, "doc_id"), "shingle-centres")
    close = pairs.where("centre = nearest or centre = doc_id")
    close = close.join(close.groupBy("centre").agg(_parts(F.count("*")).alias("parts")), "centre")
    is_centre = F.col("doc_id") == F.col("centre")
    dealt = (close.where(~is_centre).select("doc_id", "centre", own.alias("part"))
             .unionByName(close.where(is_centre).select("doc_id", "centre", _every("parts").alias("part"))))
    links = stored(_products(dealt.withColumn("other", F.lit(0).cast("long")), sets), "shingle-links")

    # Documents of one group need no further comparison with each other.
    group = links.groupBy("node").agg(F.min("key").alias("group"))
    pairs = pairs.join(group, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "centre", "nearest", F.coalesce("group", "doc_id").alias("group"))
    home = pairs.where(is_centre).select("centre", F.col("group").alias("home")).distinct()
    pairs = pairs.join(home, "centre").withColumn("away", F.col("group") != F.col("home"))
    open_centres = (pairs.groupBy("centre").agg(
        _parts(F.count("*")).alias("parts"), _parts(F.count_if("away")).alias("away_parts"),
        F.bool_and(is_centre | (F.col("centre") == F.col("nearest"))).alias("_close"))
        .where("away_parts > 0 and not (_close and parts = 1)").drop("_close"))
    pairs = stored(pairs.join(open_centres, "centre"), "shingle-open-centres")
    away = F.pmod(F.xxhash64("doc_id"), F.col("away_parts"))
    dealt = (pairs.select("doc_id", "centre", own.alias("part"), _every("away_parts").alias("other"))
             .unionByName(pairs.where("away").select("doc_id", "centre", _every("parts").alias("part"),
                                                     away.alias("other"))).distinct())
    return links.unionByName(_products(dealt, sets))


def similar_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``: the smallest doc_id it is linked with, step by step.

    Texts without words link with nothing. Rows that share a doc_id count as one document. Rows without a doc_id have no
    component and link nothing. Other columns are not carried along.
    """
    sets = stored(_sets(docs, text), "shingle-sets")
    near = sets.where("shingles is not null and doc_id is not null").withColumn("class", F.sha2("shingles", 256))
    classes = near.groupBy("class").agg(F.min("doc_id").alias("first"))
    members = near.select("doc_id", "class").distinct().join(classes, "class").select("doc_id", "first")
    alone = (near.join(classes.select(F.col("class").alias("_c"), "first"),
                       (F.col("class") == F.col("_c")) & (F.col("doc_id") == F.col("first")))
             .select("doc_id", "class", "shingles").dropDuplicates(["doc_id", "class"]))
    alone = stored(alone, "shingle-classes")
    postings = alone.select("doc_id", "shingles").mapInArrow(_runs, "doc_id long, run long")
    smallest = postings.groupBy("run").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("_last"))
    pairs = (postings.join(smallest.where("centre < _last").drop("_last"), "run")
             .select("doc_id", "centre").distinct())
    links = _links(stored(pairs, "shingle-pairs"), alone.select("doc_id", "shingles"))
    links = links.unionByName(members.where("doc_id <> first").select(
        F.col("doc_id").alias("node"), F.col("first").alias("key"))).distinct()
    links = stored(links, "document-links")
    both = links.unionByName(links.select(F.col("key").alias("node"), "key")).select(
        F.col("node").cast("string").alias("node"), F.col("key").cast("string").alias("key"))
    found = connected_components(both).select(F.col("node").cast("long").alias("_id"), "cluster")
    least = found.groupBy("cluster").agg(F.min("_id").alias("component_id"))
    found = found.join(least, "cluster").select("_id", "component_id")
    return (sets.join(found, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that have a linked document with a smaller id; rows without an id stay.

    Rows that repeat an id stay or go together.
    """
    name = unused("_gone", docs)
    gone = similar_groups(docs, text).where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col("doc_id") == F.col(name), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return similar_groups(read(spark, folder, "documents"))

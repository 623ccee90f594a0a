"""Approximate nearest neighbours: a layered small-world graph for every shard.

The vectors are dealt into shards by their id. A shard's task builds a
hierarchical navigable small-world graph: every layer holds a random fraction
of the vectors of the layer below it, and each vector is linked to a few near
ones that lie in different directions. A search starts at the top, moves towards
the query in every layer and keeps the nearest vectors seen in the last one.
Every shard answers all queries, and the answers are merged.

Links are flat arrays of row numbers, one row for each vector, so that many
searches advance together by array operations. Equal vectors are one node of
the graph, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import read

K = 10
LINKS = 16  # of a vector in an upper layer; twice as many in the lowest
BUILD_WIDTH = 64  # vectors that a search keeps while the graph grows
SEARCH_WIDTH = 320  # and while it answers queries
EXPANDED = 4  # vectors whose links one step of a search follows
TOGETHER = 512  # searches that advance together
SHARD_BYTES = 256 << 20
NOBODY = -1

FOUND = "query_id long, vec_id long, score double"


class Layer:
    """Links among the first ``size`` points; ``links`` has a row for each, filled up with NOBODY."""

    def __init__(self, points: np.ndarray, size: int, width: int):
        self._points, self._squares = points, np.einsum("nd,nd->n", points, points)
        self.links = np.full((size, width), NOBODY, np.int32)

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances less the square of the query; NOBODY is infinitely far."""
        found = self._squares[rows] - 2 * np.matmul(self._points[rows], queries[:, :, None])[:, :, 0]
        return np.where(rows == NOBODY, np.inf, found)

    def search(self, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest points that each query reaches from its entries, nearest first, and their distances."""
        count = len(queries)
        line = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.links) + 1), bool)  # the last place stands for NOBODY
        seen[:, NOBODY] = True
        seen[line, entries] = True
        near = np.full((count, width), NOBODY, np.int32)
        far = np.full((count, width), np.inf, self._points.dtype)
        near[:, : entries.shape[1]], far[:, : entries.shape[1]] = entries, self._distances(queries, entries)
        done = near == NOBODY
        asking = np.arange(count)
        while len(asking):
            open_far = np.where(done[asking], np.inf, far[asking])
            step = np.argpartition(open_far, EXPANDED - 1, axis=1)[:, :EXPANDED]
            fresh = np.isfinite(np.take_along_axis(open_far, step, 1))
            still = fresh.any(axis=1)
            asking, step, fresh = asking[still], step[still], fresh[still]
            if not len(asking):
                break
            own = asking[:, None]
            done[own, step] = True
            ahead = np.where(fresh[:, :, None], self.links[near[own, step]], NOBODY).reshape(len(asking), -1)
            ahead.sort(axis=1)
            ahead[:, 1:][ahead[:, 1:] == ahead[:, :-1]] = NOBODY
            ahead[seen[own, ahead]] = NOBODY
            seen[own, ahead] = True
            all_near = np.concatenate([near[asking], ahead], axis=1)
            all_far = np.concatenate([far[asking], self._distances(queries[asking], ahead)], axis=1)
            all_done = np.concatenate([done[asking], ahead == NOBODY], axis=1)
            best = np.argpartition(all_far, width - 1, axis=1)[:, :width]
            near[asking], far[asking] = np.take_along_axis(all_near, best, 1), np.take_along_axis(all_far, best, 1)
            done[asking] = np.take_along_axis(all_done, best, 1)
        order = np.argsort(far, axis=1)
        return np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)

    def _spread(self, centres: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of the points ``near`` each centre, those to link: near ones, each closer to the centre than to a chosen one.

        Places that are left go to the nearest of the others.
        """
        width = self.links.shape[1]
        far = self._distances(self._points[centres], near) + self._squares[centres][:, None]
        order = np.argsort(far, axis=1)
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        held = self._points[near]
        squares = self._squares[near]
        between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(held, held.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        blocked = near == NOBODY
        for place in range(near.shape[1]):
            new = ~blocked[:, place] & (chosen.sum(axis=1) < width)
            chosen[:, place] = new
            blocked |= new[:, None] & (between[:, place] <= far)
        rank = np.argsort(np.where(near == NOBODY, 2, ~chosen), axis=1, kind="stable")[:, :width]
        return np.take_along_axis(near, rank, 1)

    def add(self, rows: np.ndarray, near: np.ndarray) -> None:
        """Link new points to the points found near them, and those back to the new ones."""
        width = self.links.shape[1]
        self.links[rows, : near.shape[1]] = (chosen := self._spread(rows, near))
        back, new = chosen.ravel(), np.repeat(rows, chosen.shape[1])
        new, back = new[back != NOBODY], back[back != NOBODY]
        gaps = self._squares[new] - 2 * np.einsum("nd,nd->n", self._points[new], self._points[back])
        order = np.lexsort((gaps, back))
        new, back = new[order], back[order]
        centres, first, counts = np.unique(back, return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, counts)
        nearest = place < width
        offered = np.full((len(centres), width), NOBODY, np.int32)
        offered[np.repeat(np.arange(len(centres)), counts)[nearest], place[nearest]] = new[nearest]
        for start in range(0, len(centres), TOGETHER):
            some = slice(start, start + TOGETHER)
            own = centres[some]
            self.links[own] = self._spread(own, np.concatenate([self.links[own], offered[some]], axis=1))


class Graph:
    """All layers over distinct points that stand in random order, the topmost first."""

    def __init__(self, points: np.ndarray):
        self._layers: list[Layer] = []
        sizes = [len(points)]
        while sizes[-1] > LINKS:
            sizes.append(math.ceil(sizes[-1] / LINKS))
        for size in reversed(sizes):
            layer = Layer(points, size, 2 * LINKS if size == len(points) else LINKS)
            start = 1
            while start < size:  # the next points, at most a quarter of those that are linked
                rows = np.arange(start, min(size, start + max(1, min(TOGETHER, start // 4))))
                entries = self._descend(points[rows], start)
                near, _ = layer.search(points[rows], entries, BUILD_WIDTH)
                layer.add(rows, near)
                start = rows[-1] + 1
            self._layers.append(layer)

    def _descend(self, queries: np.ndarray, linked: int | None = None) -> np.ndarray:
        """A start for each query in the layer below all present ones, among its first ``linked`` points."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in self._layers:
            near, _ = layer.search(queries, entries, EXPANDED)
            entries = near[:, :1]
        return entries if linked is None else np.where(entries < linked, entries, 0)

    def nearest(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Rows of the points found near each query, filled up with NOBODY."""
        entries, last = np.zeros((len(queries), 1), np.int32), self._layers[-1]
        for layer in self._layers[:-1]:
            entries = layer.search(queries, entries, EXPANDED)[0][:, :1]
        return last.search(queries, entries, width)[0]


def _one_row_each(ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in ascending order of id; of rows with equal ids the one with the largest vector stays."""
    order = np.lexsort([*points.T[::-1], ids])
    last = np.append(ids[order][1:] != ids[order][:-1], True)
    return ids[order[last]], points[order[last]]


class Shard:
    """A graph over the distinct vectors of a shard, with the ids of all copies of each."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._ids, self._points = _one_row_each(ids, points)
        whole = np.ascontiguousarray(self._points).view(f"V{self._points.strides[0]}").ravel()
        _, first, node = np.unique(whole, return_index=True, return_inverse=True)
        mixed = np.random.default_rng(len(first)).permutation(len(first))
        place = np.empty_like(mixed)
        place[mixed] = np.arange(len(mixed))
        self._copies = np.argsort(place[node], kind="stable")  # by node, then by id
        self._bounds = np.searchsorted(place[node][self._copies], np.arange(len(first) + 1))
        self._graph = Graph(self._points[first[mixed]].astype(np.float32))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, distances) of up to k rows near each query, itself left out; distances in double precision."""
        nodes = self._graph.nearest(queries.astype(np.float32))
        for query_id, query, own in zip(query_ids, queries, nodes):
            own = own[own != NOBODY]
            # k + 1 copies of a node hold all of its answers, even when the query is one of them
            rows = np.concatenate([self._copies[a : min(b, a + k + 1)]
                                   for a, b in zip(self._bounds[own], self._bounds[own + 1])])
            rows = rows[self._ids[rows] != query_id]
            far = np.sqrt(((self._points[rows] - query) ** 2).sum(axis=1))
            best = np.lexsort((self._ids[rows], far))[:k]
            yield query_id, self._ids[rows[best]], far[best]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def n_shards(rows: int, dims: int) -> int:
    """Shards grow with the square root of the rows, so that copies of the queries grow slowly, until their bytes are many."""
    return max(1, round(math.sqrt(rows) / 40), math.ceil(8 * rows * dims / SHARD_BYTES))


def near_vectors(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """About the k nearest vectors, by Euclidean distance, of each vector that ``is_query`` selects, itself left out.

    Takes (vec_id, embedding) and returns (query_id, rank, vec_id, score), where score is the distance. Ties go to the
    smaller vec_id. Vectors without an id, without components, with only zeros, or with null or non-finite components
    take no part; of rows with equal vec_id the largest vector is used. Vectors only meet others of their length. Other
    columns are not carried along. An empty table gives an empty result.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = (vectors.where(F.col("vec_id").isNotNull() & usable & F.exists("embedding", lambda x: x != 0))
              .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"),
                      F.size("embedding").alias("dims")))
    rows, dims = points.agg(F.count("*"), F.max("dims")).first()
    shards = n_shards(rows, dims or 1)
    held = points.select("vec_id", "embedding", "dims", F.lit(False).alias("asks"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    asked = (points.where("asks").groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
             .select("vec_id", "embedding", F.size("embedding").alias("dims"), F.lit(True).alias("asks"),
                     F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    # A shard's vectors reach its task before the queries, which then pass through it batch by batch.
    dealt = held.unionByName(asked).repartition(2 * shards, "dims", "shard").sortWithinPartitions("dims", "shard", "asks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, points, shard = None, [], [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("dims", "shard", "asks")])
            bounds = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            for first, last in zip(bounds, np.append(bounds[1:], len(batch))):
                part = batch.slice(first, last - first)
                own_ids, own = part["vec_id"].to_numpy(), _matrix(part["embedding"])
                if (key := tuple(keys[:2, first])) != now:
                    now, ids, points, shard = key, [], [], None
                if not keys[2, first]:
                    ids.append(own_ids)
                    points.append(own)
                    continue
                if shard is None and ids:
                    shard = Shard(np.concatenate(ids), np.concatenate(points))
                    ids, points = [], []
                if shard is None:
                    continue
                for start in range(0, len(own), TOGETHER):
                    some = slice(start, start + TOGETHER)
                    found = list(shard.nearest(own_ids[some], own[some], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                         pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                         pa.array(np.concatenate([s for _, _, s in found]), pa.float64())],
                        names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (dealt.mapInArrow(answer, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100."""
    return near_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)

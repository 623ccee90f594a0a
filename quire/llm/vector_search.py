"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards of bounded size and queries into blocks. For each
block and shard a ball tree over the shard gives every ball an upper bound on
the inner products inside it. Balls are visited from the highest bound down, and
those that cannot beat a query's current k-th score are skipped. Each block
searches one shard first; the scores found there are shared with its searches
of all other shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import read, stored

K = 5
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
LEAF_ROWS = 256
SCALE = 256
FOUND = "query_id long, vec_id long, score long"


def ball_tree(points: np.ndarray, least: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf; a ball is split at the median between two points that lie far apart."""
    leaves, open_balls = [], [np.arange(len(points))]
    while open_balls:
        rows = open_balls.pop()
        if len(rows) <= least:
            leaves.append(rows)
            continue
        own = points[rows]
        first = own[np.argmax(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
        second = own[np.argmax(((own - first) ** 2).sum(axis=1))]
        order = np.argpartition(own @ (second - first), len(rows) // 2)
        open_balls += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def best_matches(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, floor: np.ndarray,
                 k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of up to k points for each query that score at least its ``floor``; unused places score -inf.

    Points are in ascending order of id, which settles ties. All values are whole numbers below 2 ** 53, so that sums
    in double precision are exact.
    """
    best, who = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    leaves = ball_tree(points)
    centres = np.stack([points[rows].mean(axis=0) for rows in leaves])
    radii = np.array([np.sqrt(((points[rows] - c) ** 2).sum(axis=1).max()) for rows, c in zip(leaves, centres)])
    lengths = np.sqrt((queries**2).sum(axis=1))
    bounds = (queries @ centres.T + lengths[:, None] * radii) * (1 + 1e-9) + 1e-3
    bounds += 1e-9 * np.abs(bounds)
    for leaf in np.argsort(-bounds.max(axis=0)):
        asking = np.flatnonzero(bounds[:, leaf] >= np.maximum(best[:, -1], floor))
        if not len(asking):
            continue
        rows = leaves[leaf]
        scores = queries[asking] @ points[rows].T
        scores[query_ids[asking][:, None] == ids[rows]] = -np.inf
        all_scores = np.concatenate([best[asking], scores], axis=1)
        all_ids = np.concatenate([who[asking], np.broadcast_to(ids[rows], scores.shape)], axis=1)
        if all_scores.shape[1] > 4 * k:  # keep what reaches the k-th score, ties included, then order those few
            least = np.partition(all_scores, -k, axis=1)[:, -k]
            width = int((all_scores >= least[:, None]).sum(axis=1).max())
            keep = np.argsort(all_scores < least[:, None], axis=1, kind="stable")[:, :width]
            all_scores, all_ids = np.take_along_axis(all_scores, keep, 1), np.take_along_axis(all_ids, keep, 1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[asking], who[asking] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    best[best < floor[:, None]] = -np.inf
    return who, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(column), -1)


def _search(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        held = held.sort_by("vec_id")
        ids = asked["vec_id"].to_numpy()
        who, best = best_matches(_matrix(asked["embedding"]), ids, _matrix(held["embedding"]),
                                 held["vec_id"].to_numpy(), asked["floor"].to_numpy(), k)
        row, place = np.nonzero(best > -np.inf)
        return pa.table({"query_id": ids[row], "vec_id": who[row, place], "score": best[row, place].astype(np.int64)})

    keys = "dims", "block", "shard"
    return queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(run, FOUND)


def top_matches(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """The k vectors with the highest inner product for each vector that ``is_query`` selects, itself left out.

    Takes (vec_id, embedding) and returns (query_id, rank, vec_id, score). Components count as floor(256 x). Ties go to
    the smaller vec_id. Vectors without an id, or with null or non-finite components, take no part; of rows with equal
    vec_id one is used. Vectors only meet others of their length. Other columns are not carried along.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0))
              .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
              .withColumn("dims", F.size("embedding")))
    points = stored(points, "vectors")
    counts = points.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, math.ceil(counts[0] / SHARD_ROWS)), max(1, math.ceil(counts[1] / BLOCK_ROWS))
    deal = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    asked = (points.where(is_query).withColumn("block", deal(blocks, 1))
             .select(*(F.col(c).alias(c) for c in ("vec_id", "embedding", "dims", "block"))))
    held = (points.withColumn("shard", deal(shards, 2))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    home = F.pmod("block", F.lit(shards))
    first = stored(_search(asked.withColumn("shard", home).withColumn("floor", F.lit(float("-inf"))),
                           held.where(F.col("shard") == home), k), "first-matches")
    floors = (first.groupBy(F.col("query_id").alias("_id"))
              .agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("_floor")))
    others = (asked.join(floors, F.col("vec_id") == F.col("_id"), "left")
              .withColumn("floor", F.coalesce("_floor", F.lit(float("-inf"))))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
              .drop("_id", "_floor"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(_search(others, held.where(F.col("shard") != home), k))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50."""
    return top_matches(read(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)

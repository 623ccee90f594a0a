"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source the keys put the
documents in a random but repeatable order; the mix takes whole passes over a
source, then the beginning of that order up to the source's exact budget.

The running sum of sizes in key order is distributed: keys fall into equal
ranges, sized so that each holds a bounded number of rows, and only the sums of
the ranges are added up in sequence. No task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.common import read, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
RANGE_ROWS = 20_000
SALTS = 16  # parts of a source that meet its row of the source table in separate tasks


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, ..., target) from one row per source.

    Sources in code-point order, null last, take the weights in turn. Together they get ``share`` times all sizes, each
    at most ``most`` times its own size; what is above goes to the others by weight. A source stays below its bound if
    the common level (target per weight) does, and adding sources in order of that bound finds the level.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    by_bound = Window.orderBy("_bound", F.col("source").asc_nulls_last())
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((total - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0)))
             / F.sum("_weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("_bound") <= F.col("_level")
    return (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
            .withColumn("_bound", F.col("source_size") * most / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_common", F.max(F.when(~full, F.col("_level"))).over(everything))
            .withColumn("target", F.when(full, (F.col("source_size") * most).cast("double"))
                        .otherwise(F.col("_weight") * F.col("_common")))
            .drop("_weight", "_bound", "_level", "_common"))


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "size")


def _with_source(rows: DataFrame, sources: DataFrame, key: Column) -> DataFrame:
    """Join ``rows`` with the row of their source; each source's rows are spread over SALTS join keys."""
    sources = (sources.withColumnRenamed("source", "_source")
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    return (rows.withColumn("_salt", F.pmod(key, F.lit(SALTS)).cast("int"))
            .join(sources, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_salt") == F.col("_part")))
            .drop("_source", "_part", "_salt"))


def cuts(sized: DataFrame, seed: int = 1, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per source: its size and target, the whole passes over it, and where the last pass ends.

    That pass takes the documents whose key is under ``cut_key``, and ``cut_words`` words of each one at that key. Keys
    are first added up by range; only the range that holds the cut is then looked at row by row.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = (targets(sizes).withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
               .withColumn("_rest", F.floor("target") - F.col("passes") * F.col("source_size")))
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    keyed = (_with_source(sized.withColumn("_key", _key(seed)), sources.select("source", "_rest", "_rows"), F.col("_key"))
             .withColumn("_range", F.floor((F.col("_key") / 2.0**64 + 0.5) * F.ceil(F.col("_rows") / range_rows))))
    before = lambda *keys: (Window.partitionBy("source").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1))
    ranges = (keyed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"), F.first("_rest").alias("_rest"))
              .withColumn("_offset", F.coalesce(F.sum("_sum").over(before("_range")), F.lit(0)))
              .where("_offset <= _rest and _rest < _offset + _sum")
              .select(F.col("source").alias("_s2"), F.col("_range").alias("_r2"), "_offset"))
    at_cut = (keyed.join(ranges, same("_s2") & (F.col("_range") == F.col("_r2")))
              .groupBy("source", "_key").agg(F.sum("size").alias("_sum"), F.count("*").alias("_ties"),
                                             F.first(F.col("_rest") - F.col("_offset")).alias("_left"))
              .withColumn("_left", F.col("_left") - F.coalesce(F.sum("_sum").over(before("_key")), F.lit(0)))
              .where("_left >= 0 and _left < _sum")
              .select(F.col("source").alias("_s3"), F.col("_key").alias("cut_key"),
                      F.floor(F.col("_left") / F.col("_ties")).alias("cut_words")))
    return sources.join(at_cut, same("_s3"), "left").drop("_s3", "_rest", "_rows")


def mix(docs: DataFrame, cuts: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (with source and size) with source_size, target and taken: the words the mix takes, repeats included.

    A document at the cut gives only its first words, so that the sum over a source is its target, rounded down. Equal
    rows are treated alike. Rows without a source form a source of their own.
    """
    last = (F.when(_key(seed) < F.col("cut_key"), F.col("size"))
            .when(_key(seed) == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return (_with_source(docs, cuts, _key(seed))
            .withColumn("taken", (F.col("passes") * F.col("size") + last).cast("long"))
            .drop("passes", "cut_key", "cut_words"))


def mix_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for each time that a document is taken.

    A document at the cut of a source keeps the words taken, joined by spaces. Null and empty texts have no words and
    are not taken.
    """
    sized = docs.select("doc_id", "source", n_words(F.col(text)).alias("size"))
    rows = docs.select("doc_id", "source", n_words(F.col(text)).alias("size"), F.struct(*docs.columns).alias("_row"))
    taken = (mix(rows, stored(cuts(stored(sized, "mixing-sizes")), "mixing-cuts")).where("taken > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))))
    part = F.least("size", F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    whole = F.col(f"_row.{text}")
    cut = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), 1, part), " ")
    return (taken.withColumn("_text", F.when(part < F.col("size"), cut).otherwise(whole))
            .select(*(F.col("_text" if c == text else f"_row.{c}").alias(c) for c in docs.columns)))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    docs = stored(docs, "mixing-sizes")
    return mix(docs, cuts(docs)).select("doc_id", "size", "source_size", "target", "taken")

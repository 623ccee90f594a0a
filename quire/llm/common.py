"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.session import setting, work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps and lost executors start from the files.

    Nothing needs the shuffled rows of the job then, so Spark removes them from the executors' disks at its end.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null ids fall in no fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their id.

    Ids with a null or a contradictory label are left out. The chosen ids are at most ``rows``, so they are broadcast.
    """
    ids = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
           .groupBy("doc_id").agg(F.min(label).alias("_low"), F.max(label).alias("_label"))
           .where("_low = _label").drop("_low")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    ids, docs = ids.withColumnRenamed("doc_id", "_id"), docs.select("doc_id", "text")
    return (docs.join(F.broadcast(ids), docs["doc_id"] == ids["_id"])
            .select(docs["text"].alias("text"), F.col("_label").cast("int").alias("label")))


def with_columns(docs: DataFrame, types: dict[str, str], compute: Callable[..., dict],
                 text: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``compute`` derives from each Arrow batch of texts; columns of these names are replaced.

    ``compute`` gets the columns ``also`` after the texts.
    """
    kept = docs.drop(*types, text).columns
    keep_text = text not in types and text in docs.columns
    texts = unused("_text", docs)
    sent = docs.select(*kept, F.col(text).alias(texts))
    back = StructType([docs.schema[c] for c in kept] + ([docs.schema[text]] if keep_text else []))
    for name, kind in types.items():
        back = back.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch[texts], *(batch[c] for c in also))
            columns = [batch[c] for c in kept] + ([batch[texts]] if keep_text else [])
            yield pa.RecordBatch.from_arrays(
                columns + [x if isinstance(x := made[c], pa.Array) else pa.array(x) for c in types],
                names=back.fieldNames())

    return sent.mapInArrow(run, back)

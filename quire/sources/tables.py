"""Explicit schemas for the stored tables, and a reader that applies them.

Reading with a declared schema (never inference) keeps column types stable
across runs and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()

HIT = T.StructType([
    T.StructField("qid", _S), T.StructField("label", _S), T.StructField("description", _S)])

# Knowledge-base statements as (item, property, value) edges.
_STATEMENTS = T.StructType([
    T.StructField("item", _S), T.StructField("property", _S), T.StructField("value", _S),
    T.StructField("value_type", _S), T.StructField("reference_url", _S)])

CATALOG_COLUMNS = [
    "qid", "label_en", "label_ml", "description_en", "description_ml", "instance_of",
    "author", "isbn13", "isbn10", "publisher", "language", "country", "pub_date", "pages",
    "genre", "edition", "format", "stated_in", "reference_url", "cover_url",
]

SCHEMAS: dict[str, T.StructType] = {
    # One row per stored fetch; rows sharing fetch_id are identical copies.
    "crawl_pages": T.StructType([
        T.StructField("fetch_id", _L), T.StructField("url", _S), T.StructField("seq", _L),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", _S)]),
    # The upload sheet of an earlier run: row_id then twenty string columns.
    "catalog_rows": T.StructType(
        [T.StructField("row_id", _L)] + [T.StructField(c, _S) for c in CATALOG_COLUMNS]),
    # The knowledge-base snapshot, and the items created since.
    "kb_statements": _STATEMENTS,
    "kb_new_items": _STATEMENTS,
    "name_searches": T.StructType([
        T.StructField("search_id", _L), T.StructField("name", _S),
        T.StructField("searched_at", T.TimestampType()), T.StructField("succeeded", T.BooleanType()),
        T.StructField("hits", T.ArrayType(HIT))]),
    "entity_docs": T.StructType([
        T.StructField("doc_id", _L), T.StructField("qid", _S),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("doc", _S)]),
    "link_cache": T.StructType([T.StructField("name", _S), T.StructField("qid", _S)]),
    "holdback_titles": T.StructType([T.StructField("title", _S), T.StructField("reason", _S)]),
    "edit_batches": T.StructType([
        T.StructField("batch_id", _L), T.StructField("file_name", _S), T.StructField("body", _S)]),
    "vocab": T.StructType([
        T.StructField("vocab_id", _L), T.StructField("source", _S), T.StructField("kind", _S),
        T.StructField("token", _S), T.StructField("qid", _S), T.StructField("native_text", _S),
        T.StructField("skip_genre", T.BooleanType()), T.StructField("skip_description", T.BooleanType())]),
    "isbn_ranges": T.StructType([
        T.StructField("range_id", _L), T.StructField("prefix", _S),
        T.StructField("registration_group", _S), T.StructField("range_lo", _L),
        T.StructField("range_hi", _L), T.StructField("registrant_length", T.IntegerType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy handles on the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

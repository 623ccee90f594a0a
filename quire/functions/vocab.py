"""Lookups through the vocabulary table (languages, formats, genres,
publishers, lexicon words and person keywords).

The vocabulary is a small dimension table of (source, kind, token) rows.
Every lookup reads one slice of it; a token listed twice keeps its last row
(highest vocab_id). Slices become size-checked map literals, so looking up
a token, or every token of a list, costs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import MAP_MAX_ENTRIES, bounded_rows, small_map


def vocab_slice(vocab: DataFrame, kind: str, source: str | None = None) -> DataFrame:
    """Rows of one kind (and source) in vocab_id order."""
    v = vocab.where(F.col("kind") == kind)
    if source is not None:
        v = v.where(F.col("source") == source)
    return v.orderBy("vocab_id")


def vocab_map(vocab: DataFrame, kind: str, source: str | None = None, value: str = "qid") -> Column:
    """Map literal token -> ``value`` for one slice (last row wins).

    Slices above the size bound are refused: the vocabulary is a fixed
    dimension table and must not be confused with data.
    """
    s = vocab_slice(vocab, kind, source)
    entries = s.select(F.col("token").alias("key"), F.col(value).cast("string").alias("value"))
    m = small_map(entries)
    if m is None:
        raise ValueError(f"vocabulary slice {kind}/{source} exceeds {MAP_MAX_ENTRIES} entries")
    return m


def vocab_flag_map(vocab: DataFrame, kind: str, source: str | None, flag: str) -> Column:
    """Map literal token -> 'true'/'false' of a boolean vocabulary column."""
    return vocab_map(vocab, kind, source, value=flag)


def vocab_tokens(vocab: DataFrame, kind: str, source: str | None = None) -> list[str]:
    """The distinct tokens of one slice, for small keyword lists."""
    rows = bounded_rows(vocab_slice(vocab, kind, source).select("token"), MAP_MAX_ENTRIES)
    if rows is None:
        raise ValueError(f"vocabulary slice {kind}/{source} exceeds {MAP_MAX_ENTRIES} entries")
    return list(dict.fromkeys(r[0] for r in rows if r[0] is not None))


def split_tokens(c: Column, pattern: str) -> Column:
    """Split on a regex; null input gives an empty list."""
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(F.split(c, pattern))

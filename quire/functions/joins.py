"""Size-checked lookups against small dimension tables.

A lookup table is turned into a map literal (no join at all, evaluated inside
generated code) or broadcast only after its size has been checked; beyond the
bound the caller falls back to an ordinary join that the planner shuffles.
The checks read the lookup table only, never the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables are broadcast only up to this many rows.
BROADCAST_MAX_ROWS = 200_000
# Lookup tables become map literals only up to this many entries.
MAP_MAX_ENTRIES = 20_000


def own_key(value: str, row_id: str = "row_id") -> Column:
    """``value`` as the key of a left join. A null or empty value becomes a key
    that only its row has: it matches nothing, and the many rows without a value
    are spread over all tasks."""
    c = F.col(value)
    return F.when(c != "", c).otherwise(F.concat(F.lit("\0"), F.col(row_id).cast("string")))


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows;
    otherwise unchanged, so the planner picks a shuffle join."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


_SMALL_ROWS: dict[tuple, list | None] = {}


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """The rows of a lookup table of at most ``max_rows`` rows, or None when
    it is larger. Read once per plan and session: lookups of one vocabulary
    slice in many expressions cost one small job."""
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    if key not in _SMALL_ROWS:
        rows = df.limit(max_rows + 1).collect()
        _SMALL_ROWS[key] = rows if len(rows) <= max_rows else None
    return _SMALL_ROWS[key]


def small_map(entries: DataFrame, key: str = "key", value: str = "value",
              max_entries: int = MAP_MAX_ENTRIES) -> Column | None:
    """A map literal from a (key, value) table of at most ``max_entries``
    rows, or None when the table is larger. Null keys are skipped; for a
    repeated key the last row in the table's order wins."""
    rows = bounded_rows(entries.select(key, value), max_entries)
    if rows is None:
        return None
    pairs: dict[str, object] = {}
    for k, v in rows:
        if k is not None:
            pairs[k] = v
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv]).cast("map<string,string>")

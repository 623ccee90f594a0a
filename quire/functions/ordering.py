"""Global row numbers without an unpartitioned window.

A window with no PARTITION BY pulls every row into one task. Instead the rows
are range-partitioned by the sort key, materialised once through a reliable
checkpoint (so both passes below see identical partitions, and a lost
executor recomputes from the checkpoint, not from the source), counted per
partition, and numbered as ``partition offset + position in partition``.
Only one small row per partition (its count) reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ord",
                 start: int = 1) -> DataFrame:
    """Add a dense 1-based (or ``start``-based) position in ``order``.

    ``order`` should be a total order (add a unique tiebreaker); rows with
    equal keys are otherwise numbered in an unspecified but stable order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").count().collect()
    sizes = {r["_pid"]: r["count"] for r in counts}
    n_parts = max(sizes) + 1 if sizes else 0
    per_part = [sizes.get(p, 0) for p in range(n_parts)]
    offsets = [0] + list(accumulate(per_part))[:-1]
    if not offsets:
        return sorted_df.withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*[x for p, o in enumerate(offsets) for x in (F.lit(p), F.lit(o))])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    out = tagged.withColumn(
        name, (F.element_at(offset_map, F.col("_pid")) + local + F.lit(start)).cast("long"))
    return out.drop("_pid", "_mid")


def median(df: DataFrame, column: str) -> int | None:
    """The value in the middle of ``column`` in ascending order, the lower of
    two, found by its position; None for an empty table."""
    ordered = with_ordinal(df.select(column).where(F.col(column).isNotNull()), [column], "_place")
    middle = (ordered.count() + 1) // 2
    row = ordered.where(F.col("_place") == middle).first()
    return row[0] if row else None

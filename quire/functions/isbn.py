"""ISBN expressions: digits, ISO 2108 checksums, ISBN-10 to ISBN-13, and
hyphenation against a registrant range table.

Checksums are plain column arithmetic (one product per digit position), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.joins import bounded_rows, small_side
from quire.functions.text import col_


def isbn_digits(c) -> Column:
    """The value with every character except 0-9, X and x removed."""
    return F.regexp_replace(col_(c), "[^0-9Xx]", "")


def _digit(d: Column, i: int) -> Column:
    return F.substring(d, i + 1, 1).try_cast("int")


def _sum13(d: Column, n: int = 12) -> Column:
    """Sum of the first ``n`` digits weighted 1, 3, 1, 3, ..."""
    return sum((_digit(d, i) * (1 if i % 2 == 0 else 3) for i in range(n)), F.lit(0))


def is_valid13(d) -> Column:
    d = col_(d)
    return F.coalesce(d.rlike("^97[89][0-9]{10}$") & (F.pmod(_sum13(d, 13), F.lit(10)) == 0),
                      F.lit(False))


def _value10(d: Column, i: int) -> Column:
    ch = F.substring(d, i + 1, 1)
    return F.when(F.upper(ch) == "X", F.lit(10)).otherwise(ch.try_cast("int"))


def is_valid10(d) -> Column:
    d = col_(d)
    total = sum((_value10(d, i) * (10 - i) for i in range(10)), F.lit(0))
    return F.coalesce(d.rlike("^[0-9]{9}[0-9Xx]$") & (F.pmod(total, F.lit(11)) == 0),
                      F.lit(False))


def is_valid(digits) -> Column:
    """Valid ISBN-13 (978/979, mod 10) or valid ISBN-10 (mod 11, X worth 10)."""
    d = col_(digits)
    return F.when(F.char_length(d) == 13, is_valid13(d)).otherwise(is_valid10(d))


def check13(first12: Column) -> Column:
    return F.pmod(F.lit(10) - F.pmod(_sum13(first12, 12), F.lit(10)), F.lit(10)).cast("string")


def check10(first9: Column) -> Column:
    total = sum((_digit(first9, i) * (10 - i) for i in range(9)), F.lit(0))
    v = F.pmod(F.lit(11) - F.pmod(total, F.lit(11)), F.lit(11))
    return F.when(v == 10, F.lit("X")).otherwise(v.cast("string"))


def to_isbn13(digits) -> Column:
    """Valid ISBN-13 digits as they are; valid ISBN-10s as 978 + nine digits +
    new check digit; everything else ''."""
    d = col_(digits)
    body = F.concat(F.lit("978"), F.substring(d, 1, 9))
    return (F.when((F.char_length(d) == 13) & is_valid13(d), d)
            .when((F.char_length(d) == 10) & is_valid10(d), F.concat(body, check13(body)))
            .otherwise(F.lit("")))


# Registration groups are one to five digits long.
_GROUP_LENGTHS = (1, 2, 3, 4, 5)


def hyphenate(df: DataFrame, isbn13_col: str, ranges: DataFrame) -> DataFrame:
    """Add ``isbn13_hyphenated`` and ``isbn10_hyphenated`` for a column of
    valid 13-digit ISBNs.

    Each ISBN proposes its five possible (prefix, group) keys, so the range
    lookup is an equi-join on both columns followed by the bounds test; no
    row meets more than five candidate ranges and hot prefixes do not skew
    the join. ISBNs outside every range get nulls.
    """
    d = F.col(isbn13_col)
    keyed = df.withColumn("_glen", F.explode(F.array(*[F.lit(n) for n in _GROUP_LENGTHS])))
    keyed = (keyed.withColumn("_prefix", F.substring(d, 1, 3))
             .withColumn("_group", F.expr(f"substring({isbn13_col}, 4, _glen)")))
    r = small_side(ranges.select(
        F.col("prefix").alias("_prefix"), F.col("registration_group").alias("_group"),
        "range_lo", "range_hi", "registrant_length", "range_id"))
    joined = keyed.join(r, ["_prefix", "_group"], "inner")
    # n: the digits after the group, excluding the check digit.
    rest = F.expr(f"substring({isbn13_col}, 4 + _glen, 9 - _glen)")
    joined = joined.withColumn("_n", rest.try_cast("long")).where(
        (F.col("_n") >= F.col("range_lo")) & (F.col("_n") <= F.col("range_hi"))
        & (F.col("registrant_length") <= 9 - F.col("_glen")))
    registrant = F.expr(f"substring({isbn13_col}, 4 + _glen, registrant_length)")
    publication = F.expr(
        f"substring({isbn13_col}, 4 + _glen + registrant_length, 9 - _glen - registrant_length)")
    check = F.substring(d, 13, 1)
    nine = F.substring(d, 4, 9)
    parts13 = [F.col("_prefix"), F.col("_group"), registrant, F.nullif(publication, F.lit("")), check]
    parts10 = [F.col("_group"), registrant, F.nullif(publication, F.lit("")), check10(nine)]
    hyph = joined.select(
        isbn13_col, "range_id",
        F.concat_ws("-", *parts13).alias("isbn13_hyphenated"),
        F.when(F.col("_prefix") == "978", F.concat_ws("-", *parts10)).alias("isbn10_hyphenated"))
    # Overlapping ranges: the lowest range_id wins.
    best = (hyph.groupBy(isbn13_col)
            .agg(F.min_by(F.struct("isbn13_hyphenated", "isbn10_hyphenated"), F.col("range_id")).alias("_h")))
    best = best.select(isbn13_col, "_h.isbn13_hyphenated", "_h.isbn10_hyphenated")
    return df.join(best, isbn13_col, "left")


# Map literals of registrant ranges are used up to this many ranges; larger
# range tables go through the join in ``hyphenate``.
RANGE_MAP_MAX = 20_000


def range_map(ranges: DataFrame, max_ranges: int = RANGE_MAP_MAX) -> Column | None:
    """'prefix|group' -> ranges (range_id, lo, hi, group length, registrant
    length) in range_id order, as a map literal; None for large tables."""
    rows = bounded_rows(ranges.select("range_id", "prefix", "registration_group", "range_lo", "range_hi",
                                      "registrant_length").orderBy("range_id"), max_ranges)
    if rows is None:
        return None
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(f"{r['prefix']}|{r['registration_group']}", []).append(r)
    if not by_key:
        return F.create_map().cast(
            "map<string,array<struct<range_id:bigint,lo:bigint,hi:bigint,glen:int,rlen:int>>>")
    entries = []
    for key, rs in by_key.items():
        entries.append(F.lit(key))
        entries.append(F.array(*[F.struct(
            F.lit(r["range_id"]).cast("bigint").alias("range_id"),
            F.lit(r["range_lo"]).cast("bigint").alias("lo"),
            F.lit(r["range_hi"]).cast("bigint").alias("hi"),
            F.lit(len(r["registration_group"])).cast("int").alias("glen"),
            F.lit(r["registrant_length"]).cast("int").alias("rlen")) for r in rs]))
    return F.create_map(*entries)


def hyphenated_forms(isbn13, rmap: Column) -> tuple[Column, Column]:
    """(ISBN-13, ISBN-10) hyphenated forms of valid 13-digit ISBNs, as column
    expressions over a ``range_map``. Each of the five possible group lengths
    proposes its range; the lowest matching range_id wins. Null outside every
    range, and the ISBN-10 form is null for 979 ISBNs."""
    d = col_(isbn13)
    cands = []
    for glen in _GROUP_LENGTHS:
        key = F.concat(F.substring(d, 1, 3), F.lit("|"), F.substring(d, 4, glen))
        n = F.substring(d, 4 + glen, 9 - glen).try_cast("long")
        found = F.coalesce(F.try_element_at(rmap, key), F.array())
        ok = F.filter(found, lambda r: (n >= r["lo"]) & (n <= r["hi"]) & (r["rlen"] <= 9 - glen))
        cands.append(F.try_element_at(ok, F.lit(1)))
    best = F.try_element_at(F.array_sort(F.filter(F.array(*cands), lambda x: x.isNotNull())), F.lit(1))
    glen, rlen = best["glen"], best["rlen"]
    group = F.substring(d, F.lit(4), glen)
    registrant = F.substring(d, 4 + glen, rlen)
    publication = F.nullif(F.substring(d, 4 + glen + rlen, 9 - glen - rlen), F.lit(""))
    check = F.substring(d, 13, 1)
    h13 = F.when(best.isNotNull() & (F.char_length(d) == 13),
                 F.concat_ws("-", F.substring(d, 1, 3), group, registrant, publication, check))
    h10 = F.when(best.isNotNull() & (F.char_length(d) == 13) & (F.substring(d, 1, 3) == "978"),
                 F.concat_ws("-", group, registrant, publication, check10(F.substring(d, 4, 9))))
    return h13, h10


def with_hyphenation(df: DataFrame, isbn13_col: str, ranges: DataFrame) -> DataFrame:
    """Add ``isbn13_hyphenated`` and ``isbn10_hyphenated`` for a column of
    valid 13-digit ISBNs: a column expression over a range map literal when
    the range table is small, else the range join."""
    rmap = range_map(ranges)
    if rmap is None:
        return hyphenate(df, isbn13_col, ranges)
    h13, h10 = hyphenated_forms(F.col(isbn13_col), rmap)
    return df.withColumn("isbn13_hyphenated", h13).withColumn("isbn10_hyphenated", h10)

"""Publication dates in the knowledge-base time format.

``+YYYY-MM-DDT00:00:00Z/11`` is day precision, ``+YYYY-00-00T00:00:00Z/9``
year precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import col_, ustrip

# Accepted layouts, tried in this order: (regex, group order). Day and month
# take one or two digits; the whole stripped value must match.
DATE_LAYOUTS = [
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", ("d", "m", "Y")),  # day-month-year
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$", ("d", "m", "y")),  # day-month-two-digit year
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", ("Y", "m", "d")),  # year-month-day
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", ("d", "m", "Y")),  # day/month/year
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", ("m", "d", "Y")),  # month-day-year
]

# Two-digit years at or above the pivot are 19xx, below it 20xx.
CENTURY_PIVOT = 69

NORMALISED_DATE = r"^\+[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00Z/(11|9)\z"


def _layout_date(s: Column, pattern: str, order: tuple[str, ...]) -> Column:
    parts = {key: F.regexp_extract(s, pattern, i + 1).try_cast("int") for i, key in enumerate(order)}
    if "y" in parts:
        yy = parts["y"]
        year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    else:
        year = parts["Y"]
    month, day = parts["m"], parts["d"]
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = s.rlike(pattern) & (year >= 1) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= 31)
    # try_to_date is null for days a month does not have.
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def normalize_date(c) -> Column:
    """The first layout that parses to a real date gives day precision; else the
    first four ASCII digits give year precision; else the value is unchanged.
    Null stays null."""
    raw = col_(c)
    s = ustrip(raw)
    parsed = F.coalesce(*[_layout_date(s, p, o) for p, o in DATE_LAYOUTS])
    year4 = F.regexp_extract(raw, "[0-9]{4}", 0)
    return (F.when(raw.isNull(), F.lit(None))
            .when(parsed.isNotNull(), F.concat(F.lit("+"), F.date_format(parsed, "yyyy-MM-dd"),
                                                 F.lit("T00:00:00Z/11")))
            .when(year4 != "", F.concat(F.lit("+"), year4, F.lit("-00-00T00:00:00Z/9")))
            .otherwise(raw))


def is_normalised_date(c) -> Column:
    return F.coalesce(col_(c).rlike(NORMALISED_DATE), F.lit(False))

"""Text expressions: Unicode-aware stripping and collapsing, HTML entity
decoding, visible page text and script-run detection.

Whitespace follows Python's ``str.isspace``: ASCII whitespace, the
information separators U+001C-U+001F, U+0085, U+00A0 and the Unicode space
separators. Spark's ``trim`` only removes ASCII spaces, so stripping is done
with a regular expression over that class.
"""

from __future__ import annotations

import html
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters inside a regex class that count as whitespace.
WS_CHARS = r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WS = f"[{WS_CHARS}]"

# The Malayalam block and the joiners that may sit inside a Malayalam word.
MALAYALAM = r"\u0d00-\u0d7f"
JOINERS = r"\u200c\u200d"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+\\z", "")


def collapse_ws(c) -> Column:
    """Replace every run of Unicode whitespace with one space."""
    return F.regexp_replace(col_(c), f"{WS}+", " ")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def null_to_blank(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


VALUES_AT_ONCE = 100


def mapped(values: pa.Array, one: Callable[[str | None], str | None]) -> pa.Array:
    """``one`` of each text. Only a few at a time become Python strings, which take several times the memory."""
    made = [pa.array([one(v) for v in values.slice(start, VALUES_AT_ONCE).to_pylist()], values.type)
            for start in range(0, len(values), VALUES_AT_ONCE)]
    return pa.concat_arrays(made) if made else values


def _unescape_series(values: pa.Array) -> pa.Array:
    return mapped(values, lambda v: html.unescape(v) if v is not None else None)


# Decodes named (the full HTML5 set) and numeric character references with the
# same rules browsers use. Runs on Arrow batches; values without '&' stay as they are.
html_unescape_udf = F.arrow_udf(_unescape_series, T.StringType())


def html_unescape(c) -> Column:
    """Decode entities. The UDF is applied to the value directly (values
    without '&' pass through it untouched): wrapping it in a condition would
    make Spark evaluate the argument again above the Python stage."""
    return html_unescape_udf(col_(c))


def clean(c) -> Column:
    """Collapse whitespace, decode entities, then strip, in that order.

    An inner ``&nbsp;`` therefore survives as U+00A0.
    """
    return ustrip(html_unescape(collapse_ws(c)))


# Script and style elements and comments, removed before tags become breaks.
_HIDDEN = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
_TAG = r"<[^>]*>"
_TITLE = r"(?is)<title\b[^>]*>(.*?)</title\s*>"


def markup(body) -> Column:
    """A page without its comments, scripts and styles, whose tags do not count."""
    return F.regexp_replace(col_(body), _HIDDEN, "")


def visible_text(body) -> Column:
    """Page text: hidden parts removed, each tag turned into a newline, then
    entities decoded. Other characters stay as they are."""
    return html_unescape(F.regexp_replace(markup(body), _TAG, "\n"))


def page_title(body) -> Column:
    """The decoded, stripped content of the first ``<title>``; null without one."""
    b = col_(body)
    raw = F.when(b.rlike(_TITLE), F.regexp_extract(b, _TITLE, 1))
    return ustrip(html_unescape(raw))


def has_script(c, lo: str = MALAYALAM) -> Column:
    """True when the text holds a code point of the script range; null is false."""
    return F.coalesce(col_(c).rlike(f"[{lo}]"), F.lit(False))


def script_runs(c, extra: str = "", block: str = MALAYALAM) -> Column:
    """Leftmost maximal runs that start with a character of ``block`` and go on
    with that block, whitespace, joiners, ``.,;!?`` and ``extra``."""
    pattern = f"[{block}][{block}{WS_CHARS}{JOINERS}.,;!?{extra}]+"
    return F.regexp_extract_all(col_(c), F.lit(pattern), 0)


def slen(c) -> Column:
    """Length in code points."""
    return F.char_length(col_(c))


def title_case(c) -> Column:
    """Each maximal run of letters with its first letter upper case and the
    rest lower case; digits and other characters unchanged."""
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(col_(c).isNotNull(), F.array_join(cased, ""))


def collapse_strip(c) -> Column:
    """Whitespace runs to one space, then stripped (no entity decoding)."""
    return ustrip(collapse_ws(c))


def normalise_title(c) -> Column:
    """Title comparison key: whitespace collapsed, stripped, lowercased."""
    return F.lower(collapse_strip(c))


# The whitespace class above, in the syntax of SQL engines with RE2-style
# regular expressions (used by the reference SQL of the queries).
SQL_WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"

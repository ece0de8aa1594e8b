"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE_CLASS = (
    r"[\x{09}\x{0A}\x{0B}\x{0C}\x{0D}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = f"^{UNICODE_WHITESPACE_CLASS}+|{UNICODE_WHITESPACE_CLASS}+$"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner characters stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def normalize_name(col: Column | str) -> Column:
    """Airport-name key: ends stripped of Unicode white space, then lower case."""
    return F.lower(strip_unicode(col))


def same_value_flag(a: Column | str, b: Column | str) -> Column:
    """1 when both values are equal (two equal fill markers count as equal), else 0."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.coalesce(ca == cb, F.lit(False)).cast("int")

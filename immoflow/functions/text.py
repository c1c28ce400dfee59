"""White space, line splitting and other text primitives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: the Unicode White_Space
# property (Java's (?U)\s) plus the four ASCII separators U+001C..U+001F.
WS_CHARS = r"\s\x1c-\x1f"
WS = f"[{WS_CHARS}]"

_STRIP = rf"(?U)^{WS}+|{WS}+\z"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def remove_all_white_space(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?U){WS}+", "")


def is_blank(c: Column) -> Column:
    """True for a non-empty value made only of Unicode white space."""
    return (c != "") & (remove_all_white_space(c) == "")


def lines(text: Column) -> Column:
    """Split on '\\n', strip each piece, drop empty pieces; NULL gives []."""
    pieces = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.filter(F.transform(pieces, strip), lambda line: line != "")


def first_or(arr: Column, default: str) -> Column:
    return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(default))


def last_or(arr: Column, default: str) -> Column:
    return F.coalesce(F.try_element_at(arr, F.lit(-1)), F.lit(default))


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(pairs) -> Column:
    """A constant map built from (key, value) pairs in one SQL expression."""
    items = []
    for key, value in pairs:
        items.append(sql_string(key))
        items.append(sql_string(value) if isinstance(value, str) else repr(value))
    return F.expr(f"map({', '.join(items)})")

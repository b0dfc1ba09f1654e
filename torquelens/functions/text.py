"""Column expressions for cleaning text and coercing it to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def to_number(c: Column | str) -> Column:
    """Text to double: stripped of white space and parsed as a decimal number, else null.

    Sentinels such as '?' and empty text become null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def truncate_text(c: Column | str, n: int) -> Column:
    """The first n characters, with '...' appended only when something was cut."""
    c = _col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)

"""Column expressions for ratings, exact percentages and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer feedback labels in ascending order; the label at position i scores i + 1.
FEEDBACK_LABELS = ("Very Bad", "Bad", "Okay", "Good", "Very Good")


def feedback_rating(col: Column | str) -> Column:
    """Score an exact feedback label 1..5; any other text or null gives null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.when(col == FEEDBACK_LABELS[0], F.lit(1))
    for score, label in enumerate(FEEDBACK_LABELS[1:], start=2):
        expr = expr.when(col == label, F.lit(score))
    return expr.cast("int")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of two non-negative integer columns."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def pct_half_up(count: Column, total: Column, digits: int = 2) -> Column:
    """100 * count / total rounded half away from zero, computed exactly.

    The rounding is done on integers, so a true tie such as 0.125 always rounds
    up and no binary floating-point error moves a value across a tie.
    """
    scale = 10 ** digits
    count, total = count.cast("long"), total.cast("long")
    scaled = floor_div(count * (200 * scale) + total, total * 2)
    return F.when(total > 0, scaled / F.lit(float(scale)))


def pct_change(value: Column, previous: Column) -> Column:
    """(value - previous) / previous * 100 as a double; null if previous is 0 or null."""
    prev = previous.cast("double")
    return F.when(prev != 0, (value.cast("double") - prev) / prev * 100.0)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(F.col(end) if isinstance(end, str) else end,
                      F.col(start) if isinstance(start, str) else start)

"""Percentages and totals for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, repeat, try_divide

PERCENT_PER_BLOCK = 5


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column, decimals: int) -> Column:
    """Return a count as a percentage, rounded half up in decimal arithmetic so that ties are exact."""
    return F.round(
        try_divide((part * 100).cast("decimal(18,0)"), total), decimals
    ).cast("double")


def percent_bar(part: Column, total: Column) -> Column:
    """Render a text bar with one block for every full five percent."""
    return repeat(lit("█"), floor(percent(part, total * PERCENT_PER_BLOCK)).cast("int"))


def grand_total(counts: DataFrame, column: str) -> Column:
    """Sum a column in a scalar subquery, avoiding the single-partition shuffle of an unpartitioned window."""
    return counts.agg(F.sum(column)).scalar()

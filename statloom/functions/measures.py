"""Missing-value handling. A measure is missing if it is null or NaN; zero is a valid value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions import rules


def is_present(column: str) -> Column:
    """Check that ``column`` is neither null nor NaN."""
    return F.expr(rules.is_present(rules.quote_identifier(column)))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in ``column``, preserving the column name."""
    return F.expr(rules.nan_to_null(rules.quote_identifier(column))).alias(column)


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)

"""Column expressions for dates, months and years.

Monthly series are keyed by a *month number*, the count of months since January of year 0. This
makes a twelve-month lag a subtraction, and months on either side of a gap never appear adjacent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions import rules

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def valid_date(column: str) -> Column:
    """Parse a ``YYYY-MM-DD`` column as a date, or null if invalid."""
    return F.expr(rules.parse_date(rules.quote_identifier(column)))


def parse_year(column: str) -> Column:
    """Parse a column as a four-digit year, or null if invalid."""
    return F.expr(rules.valid_year(rules.quote_identifier(column)))


def normalize_period(column: str) -> Column:
    """Normalize a period column from the ``2020M03`` format to ``2020-03``."""
    return F.expr(rules.normalize_period(rules.quote_identifier(column)))


def valid_month(column: str) -> Column:
    """Parse a ``YYYY-MM`` or ``YYYYMmm`` column as a month number, or null if invalid."""
    return F.expr(rules.parse_month(rules.quote_identifier(column)))


def first_month_of_year(year: int) -> int:
    """Return the month number of January of ``year``."""
    return year * 12


def month_of_date(date_col: str) -> Column:
    """Convert a date to its month number, aliased as ``month_no``."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1 AS month_no")


def year_of(month_no: str = "month_no") -> Column:
    """Extract the calendar year from a month number, aliased as ``year``."""
    return F.expr(f"{month_no} DIV 12 AS year")


def month_of(month_no: str = "month_no") -> Column:
    """Extract the calendar month (1 to 12) from a month number, aliased as ``month``."""
    return F.expr(f"{month_no} % 12 + 1L AS month")


def period_of(month_no: str = "month_no") -> Column:
    """Format a month number as ``YYYY-MM``, aliased as ``period``. Nulls are preserved."""
    year = f"string({month_no} DIV 12)"
    month = f"string({month_no} % 12 + 1)"
    return F.expr(f"concat(lpad({year}, 4, '0'), '-', lpad({month}, 2, '0')) AS period")


def date_parts(date_col: str) -> list[Column]:
    """Extract the ``year`` and ``month`` columns from a date."""
    return [F.expr(column) for column in rules.date_parts(date_col)]


def local_date(timestamp: Column | str, utc_offset_hours: int = 1) -> Column:
    """Return the date of ``timestamp`` at a fixed UTC offset, ignoring the session time zone."""
    seconds = F.unix_seconds(timestamp) + utc_offset_hours * _SECONDS_PER_HOUR
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))

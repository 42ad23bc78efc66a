"""Data cleaning rules as Spark SQL expression strings.

A view only refreshes its file listing on every read if it is defined in SQL, so the rules used by
the staging views are written as SQL strings. Each function takes a column name or any SQL
expression and returns a SQL expression. None of them raises on dirty input, and none depends on
the session time zone or ANSI mode.
"""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping any special characters."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\044") + "'"
    )


def is_one_of(text: str, codes: Iterable[str]) -> str:
    """Check whether ``text`` exactly matches one of ``codes``."""
    in_list = ", ".join(map(literal, codes))
    return f"{text} IN ({in_list})" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``. A trailing newline is not ignored."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def is_present(measure: str) -> str:
    """Check that ``measure`` is neither null nor NaN. Zero counts as present."""
    return f"({measure} IS NOT NULL AND NOT isnan({measure}))"


def nan_to_null(measure: str) -> str:
    """Replace NaN with null in ``measure``."""
    return f"nanvl({measure}, NULL)"


def parse_date(text: str) -> str:
    """Parse a ``YYYY-MM-DD`` date, or null if invalid. Year 0 is not a valid calendar year."""
    matches_format = matches(text, r"(?!0000)\d{4}-\d\d-\d\d")
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS DATE) END"


def valid_year(text: str) -> str:
    """Parse a year of exactly four digits, or null if invalid."""
    return _parse_number(text, r"\d{4}")


def parse_month(text: str) -> str:
    """Parse ``YYYY-MM`` or ``YYYYMmm`` as months since January of year 0, or null if invalid."""
    year, month = (
        f"try_cast(substr({text}, {substr_args}) AS INT)"
        for substr_args in ("1, 4", "6, 2")
    )
    matches_format = matches(text, r"\d{4}[-M](0[1-9]|1[0-2])")
    return f"CASE WHEN {matches_format} THEN {year} * 12 + {month} - 1 END"


def normalize_period(period: str) -> str:
    """Normalize ``period`` to the Eurostat format: ``2020M03`` becomes ``2020-03``."""
    return f"replace({period}, 'M', '-')"


def period_year(period: str) -> str:
    """Parse the first four characters of ``period`` as a number, or null unless all are digits."""
    return _parse_number(f"substr({period}, 1, 4)", r"\d+")


def period_month(period: str) -> str:
    """Parse the last two characters of ``period`` as a number, without checking the month range."""
    return _parse_number(f"right({period}, 2)", r"\d+")


def date_parts(date_col: str) -> tuple[str, str]:
    """Extract the ``year`` and ``month`` columns from a date, as longs."""
    return f"bigint(year({date_col})) AS year", f"bigint(month({date_col})) AS month"


def sunday_week(date_col: str) -> str:
    """Return the Sunday-based (non-ISO) week number, 0 to 53: the year-to-date count of Sundays."""
    return f"(dayofyear({date_col}) + 7 - dayofweek({date_col})) DIV 7"


def _parse_number(text: str, pattern: str) -> str:
    return f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS BIGINT) END"

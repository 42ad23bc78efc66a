"""Operators for monthly time series: tables with one row per key and ``month_no``.

A series has at most one row per month, so window partitions stay small however often the data was
reloaded. Window frames are range-based rather than row-based, so they handle missing months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statloom.functions.measures import is_present
from statloom.functions.periods import valid_month
from statloom.operators.revisions import keep_latest


def parse_monthly_rows(raw_df: DataFrame, value_col: str) -> DataFrame:
    """Parse ``period`` into ``month_no`` and keep rows with a country, valid month and value."""
    return (
        raw_df.withColumn("month_no", valid_month("period"))
        .filter(
            F.expr("country_code IS NOT NULL AND month_no IS NOT NULL")
            & is_present(value_col)
        )
        .drop("period")
    )


def current_figures(
    raw_df: DataFrame, value_col: str, keys: Sequence[str] = ("country_code",)
) -> DataFrame:
    """Return the latest ingested value per key and month, breaking ties by the greatest value."""
    parsed_df = parse_monthly_rows(raw_df, value_col).select(
        *keys, "month_no", "ingested_at", value_col
    )
    return keep_latest(parsed_df, [*keys, "month_no"], ["ingested_at", value_col]).drop(
        "ingested_at"
    )


def in_order(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_no")


def month_range_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a window over month offsets ``start`` to ``end``; negative offsets look back."""
    return in_order(keys).rangeBetween(start, end)


def calendar_month_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and calendar month, across all years."""
    return Window.partitionBy(*keys, F.expr("month_no % 12"))


def lag_months(value: Column | str, n: int, keys: Sequence[str]) -> Column:
    """Return ``value`` from exactly ``n`` months earlier, or null if that month is missing."""
    return F.max(value).over(month_range_window(keys, -n, -n))


def centred_moving_average(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the centred 2x12 moving average, ignoring months without a value.

    The window spans thirteen months, with half weight on the first and last to keep it centred.
    """
    outer = month_range_window(keys, -6, 6)
    inner = month_range_window(keys, -5, 5)
    total = F.sum(value).over(outer) + F.coalesce(F.sum(value).over(inner), F.lit(0))
    return F.try_divide(total, F.count(value).over(outer) + F.count(value).over(inner))

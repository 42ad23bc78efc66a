"""Operators to combine, rank and sort panel data: tables keyed by location and period.

None of these operators deduplicates rows, and null join keys never match.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.skew import is_large, lookup_join, many_to_many_join
from statloom.session import materialize


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), sources)


def find_unmatched_rows(
    candidates: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose key is not in ``reference`` (left anti join)."""
    return lookup_join(
        candidates, reference.select(*keys).distinct(), keys, "left_anti"
    )


def merge_by_priority(
    primary: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all primary rows, plus the fallback rows for keys missing from ``primary``."""
    return primary.unionByName(find_unmatched_rows(fallback, primary, keys))


def align_series(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, allowing duplicate keys on both sides."""
    return many_to_many_join(left, right, keys)


def expand_to_finer_grain(
    coarse: DataFrame, fine: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``coarse``, which has one row per key, to its matching rows in ``fine``.

    Spark can neither broadcast the preserved side of an outer join nor split skewed partitions on
    the other side. For large inputs, matched and unmatched rows are therefore computed separately.
    """
    if not is_large(fine):
        return coarse.join(fine, list(keys), "left")
    coarse = materialize(coarse, "coarse")
    unmatched = coarse.join(fine.select(*keys).distinct(), list(keys), "left_anti")
    return unmatched.unionByName(
        lookup_join(fine, coarse, keys, "inner"), allowMissingColumns=True
    )


def aggregate_to_period(
    df: DataFrame,
    keys: Sequence[str | Column],
    means: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
    count: str | None = None,
) -> DataFrame:
    """Aggregate to a coarser period. ``means`` and ``sums`` map output names to input columns.

    Nulls are ignored, and an all-null measure yields null. ``count`` names a row count column.
    """
    return df.groupBy(*keys).agg(
        *([F.count("*").alias(count)] if count else []),
        *(F.avg(measure).alias(name) for name, measure in means.items()),
        *(F.sum(measure).alias(name) for name, measure in (sums or {}).items()),
    )


def flag_latest(
    df: DataFrame, keys: Sequence[str], period_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, marking the rows in each key's latest period. Null keys form a group.

    Aggregates and joins back, because a window would put all rows of a key into a single task.
    """
    latest = df.groupBy(*keys).agg(F.max(period_col).alias("_latest"))
    joined = lookup_join(df, latest, keys, "left", nulls_match=True)
    return joined.select(
        *df.columns, (F.col(period_col) == F.col("_latest")).alias(flag_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so this is safe for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_n = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_n.withColumn(rank_col, F.col(rank_col).cast("long"))


def sort_panel(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, nulls first. A tie-breaker lets a hot key span multiple partitions."""
    return (
        df.withColumn("_tie", F.spark_partition_id())
        .orderBy(*keys, "_tie")
        .drop("_tie")
    )

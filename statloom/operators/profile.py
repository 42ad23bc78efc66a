"""Data profiling: row counts and value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.skew import lookup_join


def count_by_source(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the first and last ingestion time per key, plus an ``is_total`` row.

    The total is aggregated from the groups. Unlike with ``rollup``, it exists even for empty input.
    """
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.lit(False).alias("is_total"),
    )
    total = groups.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "min(first_ingested_at) AS first_ingested_at",
        "max(last_ingested_at) AS last_ingested_at",
        "true AS is_total",
    )
    return groups.unionByName(total, allowMissingColumns=True)


def profile_dimensions(
    df: DataFrame, group_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` per group, ``dimension`` and ``code``, with the group's ``total_rows``.

    Null counts as a distinct code. Dimensions that are not columns of ``df`` are skipped.
    """
    dimension_cols = [name for name in dimensions if name in df.columns]
    code_map = F.map_from_arrays(
        F.lit(dimension_cols),
        F.array(*(F.col(c).cast("string") for c in dimension_cols)),
    )
    counts = (
        df.select(
            group_col,
            F.explode(code_map.cast("map<string,string>")).alias("dimension", "code"),
        )
        .groupBy(group_col, "dimension", "code")
        .agg(F.count("*").alias("n_rows"))
    )
    totals = df.groupBy(group_col).agg(F.count("*").alias("total_rows"))
    return lookup_join(counts, totals, [group_col], "inner", nulls_match=True)

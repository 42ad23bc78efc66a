"""Deduplication and version history for records that are loaded more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.skew import find_hot_keys
from statloom.operators.timeline import Timeline, apply_over_timelines


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the greatest row by ``order_by``. Null keys form a group.

    Partial aggregation reduces the rows before the shuffle, so this is safe for skewed keys.
    The remaining columns break ties, which makes the result independent of row order.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def build_version_history(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and change of ``value_col``.

    Each row has a ``version``, ``valid_from`` and ``valid_to`` (null for the current version).
    Timestamp ties are resolved by taking the greatest value.
    """

    def build_versions(loads: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = loads.groupBy(*keys, "valid_from").agg(
            F.max(value_col).alias(value_col)
        )
        changes = (
            timeline.with_previous(deduplicated, value_col)
            .filter(
                F.col("previous").isNull()
                | ~F.col("previous")[value_col].eqNullSafe(F.col(value_col))
            )
            .selectExpr(
                *keys,
                "1L AS version",
                value_col,
                "valid_from",
                "valid_from AS valid_to"
            )
        )
        versioned = timeline.accumulate(changes, "version", F.sum)
        return timeline.accumulate(
            versioned, "valid_to", F.min, exclusive=True, backward=True
        )

    df = df.withColumnRenamed(time_col, "valid_from")
    return apply_over_timelines(
        df, keys, "valid_from", find_hot_keys(df, keys), build_versions
    )

"""Skew-resistant running aggregates and as-of joins over time-ordered rows.

The number of loads per key is unbounded, so a plain window can put arbitrarily many rows into one
task. Hot keys are therefore also partitioned by minute, and only one aggregate row per minute is
carried over between partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.operators.skew import find_hot_keys, equi_join


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by ``time``, which must not be null."""

    keys: Sequence[str]
    time: str
    by_minute: bool = False

    def accumulate(
        self,
        df: DataFrame,
        column: str,
        agg_func: Callable[[str], Column],
        exclusive: bool = False,
        backward: bool = False,
    ) -> DataFrame:
        """Replace ``column`` with its running ``agg_func``: ``F.sum``, ``F.min`` or ``F.max``.

        The frame covers the key's rows up to the current timestamp, or from it on if ``backward``.
        ``exclusive`` excludes the current row and requires unique timestamps within each key.
        """
        sort_order = F.desc_nulls_first if backward else F.asc_nulls_first

        def running_agg(
            partition_cols: Sequence[str], order_col: str, exclude_current: bool
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
            if exclude_current:
                window = window.rowsBetween(Window.unboundedPreceding, -1)
            return agg_func(column).over(window)

        if not self.by_minute:
            return df.withColumn(column, running_agg(self.keys, self.time, exclusive))

        df = df.withColumn("_minute", F.floor(F.unix_seconds(self.time) / 60))
        carryover = (
            df.groupBy(*self.keys, "_minute")
            .agg(agg_func(column).alias(column))
            .withColumn(column, running_agg(self.keys, "_minute", exclude_current=True))
        )
        # A carryover row has a null timestamp, so it sorts first and seeds its minute's aggregate.
        return (
            df.unionByName(carryover, allowMissingColumns=True)
            .withColumn(
                column, running_agg([*self.keys, "_minute"], self.time, exclusive)
            )
            .dropna(subset=[self.time])
            .drop("_minute")
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the time and ``columns`` of the key's prior row, if any."""
        with_struct = df.withColumn("previous", F.struct(self.time, *columns))
        return self.accumulate(with_struct, "previous", F.max, exclusive=True)


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    hot_keys: DataFrame | None,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with per-minute windows for ``hot_keys`` and plain windows otherwise."""
    if hot_keys is None:
        return transform(df, Timeline(keys, time_col))
    regular_df = equi_join(df, hot_keys, keys, "left_anti", nulls_match=True)
    skewed_df = equi_join(df, hot_keys, keys, "left_semi", nulls_match=True)
    return transform(regular_df, Timeline(keys, time_col)).unionByName(
        transform(skewed_df, Timeline(keys, time_col, by_minute=True))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each left row the ``value_col`` of its key's latest right row at or before its time.

    Ties are broken by the greatest value, and unmatched rows get null. The two sides are unioned
    and sorted by time, which avoids the row explosion of a range join.
    """
    right = right.dropna(subset=list(keys))
    right_values = right.select(
        *keys, time_col, F.struct(time_col, value_col).alias("_fact")
    )
    hot_keys = find_hot_keys(right, keys)
    if hot_keys is not None:
        # Rows with the same timestamp can't be partitioned by time, so deduplicate them first.
        right_values = right_values.groupBy(*keys, time_col).agg(
            F.max("_fact").alias("_fact")
        )
    combined = left.withColumn("_asks", F.lit(True)).unionByName(
        right_values, allowMissingColumns=True
    )
    forward_filled = apply_over_timelines(
        combined,
        keys,
        time_col,
        hot_keys,
        lambda df, timeline: timeline.accumulate(df, "_fact", F.max),
    )
    return forward_filled.filter("_asks").select(
        *left.columns, F.col("_fact")[value_col].alias(value_col)
    )

"""Skew-resistant joins for data in which one key holds a large share of the rows.

The raw tables have low-cardinality keys (a few countries, one frequently reloaded city), so hot
keys are common. Adaptive query execution (AQE) is not enough: it doesn't split the nullable side
of an outer join, nor a join whose other side comes directly from an aggregation.

For large inputs, these functions trigger a Spark job to choose the join strategy. For small inputs
they trigger none and use a plain join. ``many_to_many_join`` always triggers one, because even a
small input can produce a very large output.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.session import (
    ROWS_PER_TASK,
    SKEW_MIN_BYTES,
    estimate_input_bytes,
    materialize,
    get_setting,
)

# Maximum Parquet size of a broadcast lookup table, which must also fit the per-task row limit.
MAX_BROADCAST_BYTES = 16 << 20

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]


def is_large(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra pass to detect hot keys."""
    return estimate_input_bytes(df) >= get_setting(df.sparkSession, SKEW_MIN_BYTES)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast byte and row limits."""
    max_rows = get_setting(materialized_df.sparkSession, ROWS_PER_TASK)
    return (
        estimate_input_bytes(materialized_df) <= MAX_BROADCAST_BYTES
        and materialized_df.count() <= max_rows
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame | None:
    """Return the keys over the per-task row limit with their salt counts (``slices``), or None.

    ``row_weight`` is the cost of one row relative to an ordinary row, e.g. for documents.
    """
    return _compute_hot_keys(df, keys, row_weight) if is_large(df) else None


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinKind,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named ``keys``, using null-safe equality if ``nulls_match`` is set."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
    return joined.select(*keys, *(name for name in joined.columns if name not in keys))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinKind,
    nulls_match: bool = False,
    row_weight: int = 1,
) -> DataFrame:
    """Join to a lookup table with one row per key, using ``size_aware_join`` if ``df`` is large."""
    if not is_large(df):
        return equi_join(df, lookup, keys, how, nulls_match)
    return size_aware_join(
        df, materialize(lookup, "lookup"), keys, how, nulls_match, row_weight
    )


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinKind,
    nulls_match: bool = False,
    row_weight: int = 1,
) -> DataFrame:
    """Join to a materialized lookup table that has at most a few rows per key.

    Spark can't estimate the size of an aggregate in advance, and would shuffle all of ``df`` for
    the join. A materialized ``lookup`` has a known size: it is broadcast if small, and otherwise
    the hot keys are salted.
    """
    if fits_broadcast(lookup):
        return equi_join(df, F.broadcast(lookup), keys, how, nulls_match)
    hot_keys = _compute_hot_keys(df, keys, row_weight)
    if hot_keys is None:
        return equi_join(df, lookup, keys, how, nulls_match)
    salted = _add_salt(df, hot_keys, keys, "_slice")
    replicated = _replicate_per_salt(lookup, hot_keys, keys, "_slice")
    return equi_join(salted, replicated, [*keys, "_slice"], how, nulls_match).drop(
        "_slice", "slices"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with duplicate keys on both sides, detecting hot keys by output row count.

    Each hot key is split over a 2D salt grid, kept as square as possible to minimize replication.
    Each side is salted along one axis of the grid and replicated along the other.

    The join uses all shuffle partitions. Sizing it by input bytes would give it only a few tasks,
    regardless of how many output rows they have to write.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on), on, "left"
        )

    right = right.dropna(subset=list(keys))
    salt_grids = _compute_salt_grids(left, right, keys)
    if salt_grids is None:
        return repartition_and_join(left, right, list(keys))

    left_salts, right_salts = (
        salt_grids.selectExpr(*keys, f"{axis} AS slices") for axis in ("down", "across")
    )
    left = _replicate_per_salt(
        _add_salt(left, left_salts, keys, "_down"), right_salts, keys, "_across"
    )
    right = _replicate_per_salt(
        _add_salt(right, right_salts, keys, "_across"), left_salts, keys, "_down"
    ).drop("slices")
    joined = repartition_and_join(
        left, right.withColumn("_found", F.lit(True)), [*keys, "_down", "_across"]
    )
    # A replicated left row always matches in some grid cell, so drop its unmatched replicas.
    return joined.filter("_found OR slices = 1").drop(
        "_found", "slices", "_down", "_across"
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    rows_per_task = get_setting(left.sparkSession, ROWS_PER_TASK)
    return _filter_hot_keys(
        left.groupBy(*keys)
        .agg(F.count("*").alias("n_left"))
        .join(
            right.groupBy(*keys).agg(F.count("*").alias("n_right")), list(keys), "left"
        )
        .fillna({"n_right": 1})
        .selectExpr("*", f"ceil(n_left / {rows_per_task} * n_right) AS slices")
        .selectExpr("*", "least(slices, ceil(sqrt(slices / n_right * n_left))) AS down")
        .selectExpr(*keys, "slices", "down", "ceil(slices / down) AS across")
    )


def _compute_hot_keys(
    df: DataFrame, keys: Sequence[str], row_weight: int
) -> DataFrame | None:
    rows_per_task = max(1, get_setting(df.sparkSession, ROWS_PER_TASK) // row_weight)
    return _filter_hot_keys(
        df.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_task).alias("slices"))
    )


def _filter_hot_keys(salt_counts: DataFrame) -> DataFrame | None:
    """Return the keys that need more than one salt value, or None. If there are too many to
    broadcast, they use a shuffle join, whose skewed partitions AQE can split."""
    hot_keys = materialize(salt_counts.filter("slices > 1"), "hot-keys")
    if hot_keys.isEmpty():
        return None
    return F.broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return equi_join(df, hot_keys, keys, "left", nulls_match=True).fillna({"slices": 1})


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, this one is
    # deterministic when a task is retried and reads its rows in a different order.
    scalar_cols = [column for column, dtype in df.dtypes if "<" not in dtype]
    salt = F.xxhash64(F.spark_partition_id(), *scalar_cols)
    return (
        _with_salt_counts(df, hot_keys, keys)
        .withColumn(salt_col, F.pmod(salt, "slices"))
        .drop("slices")
    )


def _replicate_per_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    salt_values = F.expr("explode(sequence(0, slices - 1))")
    return _with_salt_counts(df, hot_keys, keys).withColumn(salt_col, salt_values)

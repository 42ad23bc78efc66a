"""Test the table-agnostic operators with both their default and skew-handling plans."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from statloom import session
from statloom.operators import panel
from statloom.operators.profile import count_by_source, profile_dimensions
from statloom.operators.revisions import keep_latest, build_version_history
from statloom.operators.skew import (
    find_hot_keys,
    equi_join,
    lookup_join,
    many_to_many_join,
)
from statloom.operators.timeline import as_of_join
from tests.support import LOADED_AT, assert_rows, local_table, collect_rows

TIMED_VALUES_SCHEMA = "key string, at timestamp, value int"


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return partial(local_table, spark)


@pytest.fixture(params=["plain", "split"])
def either_plan(request):
    if request.param == "split":
        request.getfixturevalue("as_if_large")


def seconds_later(seconds):
    return LOADED_AT + timedelta(seconds=seconds)


@pytest.fixture
def left(table):
    keys = (
        ["both"] * 7
        + ["left"] * 9
        + ["right", "cold", "alone"]
        + ["lost"] * 5
        + [None] * 5
    )
    return table("key string, a int", [(key, n % 3) for n, key in enumerate(keys)])


@pytest.fixture
def right(table):
    keys = ["both"] * 8 + ["right"] * 9 + ["left", "cold", "extra"] + [None] * 6
    return table(
        "key string, b int", [(key, n % 2 or None) for n, key in enumerate(keys)]
    )


def assert_same_join(joined_df, expected_df):
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, collect_rows(expected_df))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(
    left, right, as_if_large, how, nulls_match
):
    lookup_df = right.groupBy("key").count()
    joined_df = lookup_join(left, lookup_df, ["key"], how, nulls_match)
    assert "_slice" in get_executed_plan(joined_df)
    assert_same_join(joined_df, equi_join(left, lookup_df, ["key"], how, nulls_match))


def test_small_lookup_avoids_shuffle(left, right, as_if_large, configure):
    configure({session.ROWS_PER_TASK: 6})
    lookup_df = right.groupBy("key").count()
    joined_df = lookup_join(left, lookup_df, ["key"], "left")
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    assert_same_join(joined_df, left.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("left_repeats", [False, True])
@pytest.mark.parametrize("right_repeats", [False, True])
def test_salting_either_side_matches_unsalted_join(
    left, right, as_if_large, left_repeats, right_repeats
):
    left = left if left_repeats else left.groupBy("key").agg(F.max("a").alias("a"))
    right = right if right_repeats else right.groupBy("key").agg(F.max("b").alias("b"))
    assert_same_join(
        many_to_many_join(left, right, ["key"]), left.join(right, "key", "left")
    )


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({session.ROWS_PER_TASK: 100, "spark.sql.adaptive.enabled": False})
    df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(df, df.distinct(), ["key"], "inner")
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 7_500


def test_key_skewed_only_by_join_fanout_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({session.ROWS_PER_TASK: 1000, "spark.sql.adaptive.enabled": False})
    left, right = (
        spark.range(300).selectExpr("id DIV 300 AS key", f"id AS {c}") for c in "ab"
    )
    joined_df = many_to_many_join(left, right, ["key"])
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 90_000
    assert max(partition_sizes) < 22_500


def test_join_fanout_of_small_input_is_spread_across_partitions_with_aqe(
    spark, configure
):
    configure({session.ROWS_PER_TASK: 1000})
    df = spark.range(0, 300, numPartitions=1)
    left, right = (df.selectExpr("id DIV 300 AS key", f"id AS {c}") for c in "ab")
    joined_df = many_to_many_join(left, right, ["key"])
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 90_000
    assert max(partition_sizes) < 22_500


def test_priority_merge_keeps_duplicates_and_null_key_fallback_rows(table):
    schema = "key string, value int"
    primary_df = table(schema, [("a", 1), ("a", 1), (None, 2)])
    fallback_df = table(schema, [("a", 3), ("b", 4), ("b", 4), (None, 5)])
    merged_df = panel.merge_by_priority(primary_df, fallback_df, ["key"])
    assert_rows(
        merged_df, [("a", 1), ("a", 1), (None, 2), ("b", 4), ("b", 4), (None, 5)]
    )


def test_flag_latest_flags_all_rows_of_latest_period(table):
    rows = [
        ("a", 1, False),
        ("a", 2, True),
        ("a", 2, True),
        ("a", None, None),
        (None, 1, True),
    ]
    unflagged_df = table("key string, year int", [row[:2] for row in rows])
    assert_rows(panel.flag_latest(unflagged_df, ["key"], "year", "is_latest"), rows)


def test_rollup_ignores_nulls_and_returns_null_for_all_null_measure(table):
    daily_df = table(
        "month int, temp double, snow double", [(1, t, None) for t in (2.0, None, 4.0)]
    )
    monthly_df = panel.aggregate_to_period(
        daily_df, ["month"], {"mean": "temp"}, {"total": "snow"}, count="n"
    )
    assert collect_rows(monthly_df) == [(1, 3, 3.0, None)]


def test_panels_sort_with_nulls_first(table):
    rows = [("a", None), ("a", 1), ("a", 1), ("b", 0)]
    unsorted_df = table("key string, month int", rows[::-1])
    assert collect_rows(panel.sort_panel(unsorted_df, ["key", "month"])) == rows


def test_keep_latest_returns_entire_row_including_nulls(table):
    df = table(
        "value int, key string, load int", [(1, "a", 1), (None, "a", 2), (3, None, 1)]
    )
    assert_rows(keep_latest(df, ["key"], ["load"]), [(None, "a", 2), (3, None, 1)])


def test_find_hot_keys_does_not_limit_number_of_keys(spark, as_if_large):
    df = spark.range(36_000).selectExpr("id % 12000 AS key")
    assert find_hot_keys(df, ["key"]).filter("slices = 2").count() == 12_000


def test_profile_skips_missing_dimensions(table):
    df = table("dataset string, unit string", [("a", "x"), ("a", None), ("a", None)])
    profile_df = profile_dimensions(df, "dataset", ["unit", "absent"])
    assert_rows(profile_df, [("a", "unit", "x", 1, 3), ("a", "unit", None, 2, 3)])
    assert profile_dimensions(df, "dataset", ["absent"]).isEmpty()


def test_count_by_source_returns_total_row_for_empty_table(table):
    counts_df = count_by_source(
        table("city string, ingested_at timestamp", []), ["city"]
    )
    assert collect_rows(counts_df) == [(None, 0, None, None, True)]


def test_version_history(table, either_plan):
    rng = random.Random(1)
    records = [
        (rng.choice("aaab"), rng.randrange(600), rng.randrange(3)) for _ in range(300)
    ]
    expected = []
    for key in "ab":
        max_by_second = {
            second: value
            for row_key, second, value in sorted(records)
            if row_key == key
        }
        changes = []
        for second, value in max_by_second.items():
            if not changes or changes[-1][0] != value:
                changes.append((value, seconds_later(second)))
        end_times = [start for _, start in changes[1:]] + [None]
        expected += [
            (key, n + 1, *change, end_times[n]) for n, change in enumerate(changes)
        ]

    df = table(
        TIMED_VALUES_SCHEMA,
        [(key, seconds_later(s), value) for key, s, value in records],
    )
    assert_rows(build_version_history(df, ["key"], "at", "value"), expected)


def test_as_of_join(table, either_plan):
    rng = random.Random(2)
    right_rows = [
        (rng.choice(["a", "b", None]), 10 * rng.randrange(5, 60), n) for n in range(60)
    ]
    left_rows = [
        (rng.choice(["a", "b", "c", None]), 10 * rng.randrange(90)) for _ in range(80)
    ]

    def get_value_as_of(key, second):
        candidates = [
            (s, value)
            for row_key, s, value in right_rows
            if key and row_key == key and s <= second
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        table(
            "key string, at timestamp",
            [(key, seconds_later(s)) for key, s in left_rows],
        ),
        table(
            TIMED_VALUES_SCHEMA,
            [(key, seconds_later(s), value) for key, s, value in right_rows],
        ),
        ["key"],
        "at",
        "value",
    )
    assert_rows(
        joined_df,
        [(key, seconds_later(s), get_value_as_of(key, s)) for key, s in left_rows],
    )

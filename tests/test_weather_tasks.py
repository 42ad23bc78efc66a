"""Test that weather deduplication and audit partitions stay small as the table grows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from statloom import session
from statloom.plans.audits import audit_weather_plausibility
from statloom.plans.figures import current_weather
from statloom.sources.tables import read_table
from tests.support import assert_rows, at, collect_rows

DAYS = [date(2020, 1, 1) + timedelta(n) for n in range(10)]


@pytest.fixture
def cities(spark):
    return [f"City {n}" for n in range(50 * spark.sparkContext.defaultParallelism)]


@pytest.fixture
def weather_dir(spark, tables, configure, cities):
    """Write daily weather whose precipitation is later revised to a negative value.

    Set the bytes-per-task target so that the input yields four tasks per core.
    """
    revisions = {at("2021-01-01"): 1.0, at("2021-02-01"): -1.0}
    data_dir = tables(
        weather_daily=[
            {
                "city": city,
                "date": str(day),
                "precipitation_sum": precipitation,
                "ingested_at": ingested_at,
            }
            for city in cities
            for day in DAYS
            for ingested_at, precipitation in revisions.items()
        ]
    )
    n_bytes = session.estimate_input_bytes(read_table(spark, data_dir, "weather_daily"))
    configure(
        {session.BYTES_PER_TASK: n_bytes // (4 * spark.sparkContext.defaultParallelism)}
    )
    return data_dir


def max_rows_per_partition(df):
    return max(n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count()))


def test_latest_weather_partition_count_scales_with_input_size(
    spark, weather_dir, cities
):
    latest_df = current_weather(
        read_table(spark, weather_dir, "weather_daily"), ["precipitation_sum"]
    )
    assert_rows(
        latest_df.drop("ingested_at"),
        [(city, day, -1.0) for city in cities for day in DAYS],
    )
    assert max_rows_per_partition(latest_df) < 250


def test_weather_audit_partition_count_scales_with_input_size(
    spark, weather_dir, cities
):
    problems_df = audit_weather_plausibility(spark, weather_dir).select(
        "city", "date", "problem"
    )
    assert_rows(
        problems_df, [(city, day, "negative_amount") for city in cities for day in DAYS]
    )
    assert max_rows_per_partition(problems_df) < 400

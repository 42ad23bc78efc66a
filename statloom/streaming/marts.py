"""Streaming jobs that incrementally update data marts as raw rows arrive."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.analysis.retail import select_index_columns
from statloom.functions.periods import date_parts
from statloom.operators.skew import fits_broadcast
from statloom.plans import figures, marts, staging
from statloom.plans.incremental import CITY_DAYS, CITY_MONTHS, MONTHLY_INPUTS
from statloom.session import materialize
from statloom.sources.merges import KeyedTable
from statloom.sources.tables import SCHEMAS
from statloom.sources.warehouse import Warehouse
from statloom.streaming.runner import StreamJob

RETAIL_INDEX = KeyedTable(
    "live_retail_index",
    keys=figures.COUNTRY_MONTH_KEYS,
    bucket_by="country_code",
    order=figures.RETAIL_PRECEDENCE,
)
WEATHER_DAYS = replace(CITY_DAYS, name="live_weather_monthly_days")
WEATHER_SUMS = replace(CITY_MONTHS, name="live_weather_monthly_sums")
WEATHER_MONTHS = "live_weather_monthly"
# A redelivered row keeps its original ingestion time, so deduplication only has to scan the bucket
# for that 30-day window.
SEARCH_MART = KeyedTable(
    "live_search_weekly",
    keys=tuple(SCHEMAS["search_weekly"]),
    bucket_by="coalesce(unix_seconds(ingested_at), 0) DIV (30 * 86400)",
)


def stream_retail_index(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the merged retail index for each geography from the national and Eurostat streams.

    National values take precedence over Eurostat values regardless of arrival order.
    """
    job = StreamJob("retail_index", spark, data_dir, warehouse_dir, files_per_batch)
    candidates_df = figures.build_reporting_candidates(
        job.read("national_retail"), job.read("retail_trade")
    )
    job.drain(
        candidates_df,
        lambda batch_df, _batch_id: RETAIL_INDEX.upsert(job.warehouse, batch_df),
    )
    return select_index_columns(job.warehouse.register(RETAIL_INDEX.name))


def stream_weather_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly weather per country, from 2014 onward, as daily rows and revisions arrive.

    A running sum can't retract a revised value, so the job stores the latest row for each city and
    date, along with monthly sums per city. Each batch recomputes the affected sums, which are then
    rolled up by country and month.
    """
    job = StreamJob("weather_monthly", spark, data_dir, warehouse_dir, files_per_batch)
    warehouse = job.warehouse

    def process_batch(daily_df: DataFrame, _batch_id: int) -> None:
        WEATHER_DAYS.upsert(warehouse, daily_df)
        WEATHER_SUMS.overwrite(
            warehouse, _aggregate_city_sums(_read_affected_days(warehouse, daily_df))
        )
        warehouse.replace(
            WEATHER_MONTHS, _aggregate_country_months(warehouse.read(WEATHER_SUMS.name))
        )

    reporting_df = figures.filter_reporting_days(job.read("weather_daily"))
    job.drain(
        figures.clean_weather(reporting_df, ["country_code", *MONTHLY_INPUTS]),
        process_batch,
    )
    return warehouse.register(WEATHER_MONTHS)


def stream_search_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append classified weekly search interest to its mart, deduplicating redelivered rows.

    Duplicates can arrive arbitrarily late. Batches are deduplicated against the target table,
    because streaming state would have to hold a second copy of every row indefinitely.
    """
    job = StreamJob("search_mart", spark, data_dir, warehouse_dir, files_per_batch)
    model = replace(
        staging.SEARCH_WEEKLY, columns=(*staging.SEARCH_WEEKLY.columns, "date")
    )

    def classify(raw_df: DataFrame) -> DataFrame:
        return marts.search_weekly(model.clean(raw_df), "ingested_at", "date")

    job.drain(
        job.read(model.source).filter(model.wanted),
        lambda batch_df, _batch_id: SEARCH_MART.append_new(
            job.warehouse, batch_df, classify
        ),
    )
    return job.warehouse.register(SEARCH_MART.name).drop("date")


def _read_affected_days(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Read the stored daily rows for each (city, month) pair in the batch."""
    month = F.trunc("date", "month")
    affected_df = materialize(
        batch_df.select("city", month.alias("first_day")).distinct(), "touched"
    )
    existing_df = WEATHER_DAYS.stored_beside(warehouse, affected_df)
    join_keys_df = (
        F.broadcast(affected_df) if fits_broadcast(affected_df) else affected_df
    ).toDF("own", "first_day")
    return existing_df.join(
        join_keys_df, [F.expr("city = own"), month == F.col("first_day")], "left_semi"
    )


def _aggregate_city_sums(daily_df: DataFrame) -> DataFrame:
    """Aggregate to one row per city and month, so a revision can also remove a day from a country."""
    sum_exprs = [f"sum({column}) AS {column}" for column in MONTHLY_INPUTS]
    count_exprs = [f"count({column}) AS n_{column}" for column in MONTHLY_INPUTS]
    by_country_df = daily_df.groupBy("city", *date_parts("date"), "country_code").agg(
        F.count("*").alias("n_days"), *map(F.expr, sum_exprs + count_exprs)
    )
    totals = F.struct(
        *(column for column in by_country_df.columns if column not in WEATHER_SUMS.keys)
    )
    return by_country_df.groupBy(*WEATHER_SUMS.keys).agg(
        F.collect_list(totals).alias("countries")
    )


def _aggregate_country_months(city_sums_df: DataFrame) -> DataFrame:
    def mean(column: str) -> Column:
        return F.try_divide(F.sum(column), F.sum(f"n_{column}"))

    return (
        city_sums_df.select("year", "month", F.inline("countries"))
        .groupBy("country_code", "year", "month")
        .agg(
            F.sum("n_days").alias("n_city_days"),
            mean("temperature_2m_mean").alias("avg_temp_c"),
            F.sum("precipitation_sum").alias("total_precipitation_mm"),
            F.sum("snowfall_sum").alias("total_snowfall_cm"),
            mean("wind_speed_10m_max").alias("avg_wind_speed"),
        )
    )

"""Audits of the landing and raw tables: profiling, data quality checks and change tracking."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.codes import MONTHLY_SURVEYS, RETAIL_DIMENSIONS, WEATHER_MEASURES
from statloom.functions import rules
from statloom.functions.labels import has_codes
from statloom.functions.measures import is_present
from statloom.functions.periods import period_of, valid_date, valid_month
from statloom.operators.panel import union_sources
from statloom.operators.profile import count_by_source, profile_dimensions
from statloom.operators.reshape import period_columns
from statloom.operators.revisions import build_version_history
from statloom.operators.series import parse_monthly_rows
from statloom.operators.skew import find_hot_keys, lookup_join
from statloom.operators.timeline import Timeline, apply_over_timelines
from statloom.plans import figures
from statloom.session import repartition_by_size, materialize
from statloom.sources.tables import BULK_DIMENSIONS, read_bulk_series, read_table

log = logging.getLogger(__name__)

# The column that identifies the source in each raw table.
_COUNT_KEY_BY_TABLE = {
    "weather_daily": "city",
    "national_retail": "source",
    "consumer_surveys": "survey",
    "search_weekly": "country_code",
}


def profile_bulk_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = RETAIL_DIMENSIONS
) -> DataFrame:
    """Count each bulk dataset's rows per dimension code, and log the table's shape."""
    bulk = read_bulk_series(spark, data_dir)
    columns = bulk.columns
    log.info(
        "bulk_series: %d rows, %d columns: %s",
        bulk.count(),
        len(columns),
        ", ".join(columns),
    )
    profile = profile_dimensions(bulk, "dataset", dimensions)
    return profile.withColumnRenamed("total_rows", "dataset_rows")


def audit_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and ingestion times for four raw tables, by source and in total."""
    return union_sources(
        count_by_source(read_table(spark, data_dir, table), [column]).selectExpr(
            f"'{table}' AS table_name",
            f"if(is_total, 'total', '{column}') AS counted_by",
            f"{column} AS label",
            "n_rows",
            "first_ingested_at",
            "last_ingested_at",
        )
        for table, column in _COUNT_KEY_BY_TABLE.items()
    )


def audit_raw_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per country with a null or invalid time, missing value or duplicate key."""

    def audit_table(
        table: str,
        series_keys: Sequence[str],
        time_col: str,
        parse_time: Callable[[str], Column],
        value_col: str,
    ) -> DataFrame:
        key_counts = (
            read_table(spark, data_dir, table)
            .groupBy("country_code", *series_keys, F.col(time_col).alias("time"))
            .agg(
                F.count("*").alias("n"),
                F.count_if(~is_present(value_col)).alias("missing"),
            )
            .withColumn("parsed", parse_time("time"))
        )
        return key_counts.groupBy(F.lit(table).alias("table_name"), "country_code").agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(time IS NULL, n, 0)) AS n_null_time"),
            F.expr("sum(if(time IS NOT NULL AND parsed IS NULL, n, 0)) AS n_bad_time"),
            F.expr("sum(missing) AS n_missing"),
            F.expr("sum(n - 1) AS n_surplus"),
        )

    return union_sources(
        [
            audit_table(
                "retail_trade", RETAIL_DIMENSIONS, "period", valid_month, "index_value"
            ),
            audit_table("national_retail", [], "period", valid_month, "index_value"),
            audit_table(
                "weather_daily", ["city"], "date", valid_date, "temperature_2m_mean"
            ),
        ]
    )


def audit_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months each country's series lags behind the latest month in its feed.

    Loads can keep succeeding after a provider has stopped updating a series.
    """
    retail = figures.read_retail_candidates(spark, data_dir).withColumn(
        "feed", F.expr("if(is_national, 'national_retail', 'retail_trade')")
    )
    surveys = read_table(spark, data_dir, "consumer_surveys").withColumnRenamed(
        "survey", "feed"
    )
    confidence = parse_monthly_rows(
        surveys.filter(has_codes(feed=MONTHLY_SURVEYS)), "pct_value"
    )
    latest_by_country = (
        retail.unionByName(confidence, allowMissingColumns=True)
        .groupBy("feed", "country_code")
        .agg(
            F.max("month_no").alias("month_no"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    latest_by_country = materialize(latest_by_country, "freshness")
    latest_by_feed = latest_by_country.groupBy("feed").agg(
        F.max("month_no").alias("newest")
    )
    return lookup_join(latest_by_country, latest_by_feed, ["feed"], "inner").select(
        "feed",
        "country_code",
        period_of().alias("latest_period"),
        F.expr("bigint(newest - month_no) AS months_behind"),
        "last_ingested_at",
    )


def audit_weather_plausibility(
    spark: SparkSession, data_dir: str, spike_c: float = 15.0
) -> DataFrame:
    """List the latest weather records that fail a plausibility check, one row per ``problem``.

    A spike is a mean temperature more than ``spike_c`` above both adjacent days, or below both.
    """
    city_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    mean_col, min_col, max_col = (
        f"temperature_2m_{stat}" for stat in ("mean", "min", "max")
    )

    def temp_diff(day_offset: int) -> Column:
        return F.col(mean_col) - F.max(mean_col).over(
            city_window.rangeBetween(day_offset, day_offset)
        )

    checks = {
        "minimum_above_maximum": f"{min_col} > {max_col}",
        "mean_outside_range": f"{mean_col} NOT BETWEEN {min_col} AND {max_col}",
        "negative_amount": "least(precipitation_sum, snowfall_sum, wind_speed_10m_max) < 0",
        "temperature_spike": f"before * after > 0 AND least(abs(before), abs(after)) > {spike_c}",
    }
    stack_args = ", ".join(
        f"'{problem}', {condition}" for problem, condition in checks.items()
    )
    raw_df = read_table(spark, data_dir, "weather_daily")
    return (
        repartition_by_size(figures.current_weather(raw_df, WEATHER_MEASURES), "city")
        .withColumns({"before": temp_diff(-1), "after": temp_diff(1)})
        .selectExpr("*", f"stack({len(checks)}, {stack_args}) AS (problem, holds)")
        .filter("holds")
        .select("city", "date", "problem", *WEATHER_MEASURES, "ingested_at")
    )


def retail_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each national retail value with its validity interval."""
    loads = parse_monthly_rows(
        read_table(spark, data_dir, "national_retail"), "index_value"
    )
    versions = build_version_history(
        loads, ["country_code", "month_no"], "ingested_at", "index_value"
    )
    return versions.select(
        "country_code", period_of(), "version", "index_value", "valid_from", "valid_to"
    )


def diff_bulk_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods that each download added, removed and revised in each series.

    Each series stays a single row with an array of values, to avoid shuffling one row per period.
    """
    bulk = read_bulk_series(spark, data_dir)
    series_keys = ["dataset", *BULK_DIMENSIONS, "geo"]
    period_cols = period_columns(bulk.columns)
    max_exprs = ", ".join(
        f"max({rules.nan_to_null(rules.quote_identifier(name))})"
        for name in period_cols
    )
    period_values = F.expr(f"CAST(array({max_exprs}) AS ARRAY<DOUBLE>) AS cells")

    def with_previous_download(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_previous(
            df.groupBy(*series_keys, "fetched_at").agg(period_values), "cells"
        )

    hot_keys = find_hot_keys(bulk, series_keys, row_weight=len(period_cols) + 1)
    return (
        apply_over_timelines(
            bulk, series_keys, "fetched_at", hot_keys, with_previous_download
        )
        .filter("previous IS NOT NULL")
        .selectExpr("*", "previous.cells AS old", "cells AS new")
        .selectExpr(
            "*", "filter(arrays_zip(old, new), c -> NOT c.old <=> c.new) AS changes"
        )
        .selectExpr(
            *series_keys,
            "fetched_at",
            "previous.fetched_at AS previous_fetched_at",
            "bigint(size(filter(changes, c -> c.old IS NULL))) AS n_added",
            "bigint(size(filter(changes, c -> c.new IS NULL))) AS n_removed",
            "bigint(size(filter(changes, c -> c.old <> c.new))) AS n_revised",
            "array_max(transform(changes, c -> abs(c.new - c.old))) AS max_revision",
        )
    )

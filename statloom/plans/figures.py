"""Cleaned, deduplicated inputs for the reports, models and streams.

Raw tables accumulate rows with every load, so they contain duplicates, revisions and invalid keys.
These functions reduce them to one value per location and period. A location is any
``country_code``, whether a country or an area, and each is treated independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import (
    FALLBACK_SOURCE,
    FIRST_YEAR,
    HEADLINE_SERIES,
    WEATHER_MEASURES,
)
from statloom.functions.labels import has_codes
from statloom.functions.measures import is_present, nan_to_null
from statloom.functions.periods import (
    first_month_of_year,
    month_of_date,
    valid_date,
    parse_year,
)
from statloom.operators.panel import aggregate_to_period
from statloom.operators.revisions import keep_latest
from statloom.operators.series import current_figures, parse_monthly_rows
from statloom.session import repartition_by_size
from statloom.sources.tables import read_table

COUNTRY_KEYS = ("country_code",)
COUNTRY_MONTH_KEYS = ("country_code", "month_no")

# Prefer national data over Eurostat. Within a source, prefer the latest load, then the highest value.
RETAIL_PRECEDENCE = ("is_national", "ingested_at", "retail_index", "data_source")

# Minimum number of days required for a monthly mean temperature to be representative.
MIN_DAYS_PER_MONTH = 20

_RETAIL_TABLES = ("national_retail", "retail_trade")


def read_national_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the national offices' latest ``retail_index`` per location and month, for all years."""
    latest_df = current_figures(
        read_table(spark, data_dir, "national_retail"), "index_value"
    )
    return latest_df.withColumnRenamed("index_value", "retail_index")


def build_retail_candidates(
    national_df: DataFrame, retail_trade_df: DataFrame
) -> DataFrame:
    """Union the valid national rows with those of Eurostat's headline series, for all years."""
    common_cols = [*COUNTRY_MONTH_KEYS, "ingested_at", "index_value AS retail_index"]
    primary_df = parse_monthly_rows(national_df, "index_value")
    fallback_df = parse_monthly_rows(
        retail_trade_df.filter(has_codes(**HEADLINE_SERIES)), "index_value"
    )
    return primary_df.selectExpr(
        *common_cols, "true AS is_national", "source AS data_source"
    ).unionByName(
        fallback_df.selectExpr(
            *common_cols, "false AS is_national", f"'{FALLBACK_SOURCE}' AS data_source"
        )
    )


def read_retail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two raw retail tables and apply ``build_retail_candidates``."""
    return build_retail_candidates(
        *(read_table(spark, data_dir, name) for name in _RETAIL_TABLES)
    )


def build_reporting_candidates(
    national_df: DataFrame, retail_trade_df: DataFrame
) -> DataFrame:
    """Build retail candidates from the first reporting year onward, using predicate pushdown."""
    filtered_dfs = (
        df.filter(f"period >= '{FIRST_YEAR}'") for df in (national_df, retail_trade_df)
    )
    return build_retail_candidates(*filtered_dfs)


def get_latest_retail_by_source(candidates_df: DataFrame) -> DataFrame:
    """Return each source's latest value per location and month as structs ``own`` and ``fallback``."""
    latest_expr = "max(struct(ingested_at, retail_index, data_source))"
    return candidates_df.groupBy(*COUNTRY_MONTH_KEYS).agg(
        F.expr(f"{latest_expr} FILTER (WHERE is_national) AS own"),
        F.expr(f"{latest_expr} FILTER (WHERE NOT is_national) AS fallback"),
    )


def filter_reporting_months(df: DataFrame) -> DataFrame:
    """Keep monthly rows from the first reporting year onward."""
    return df.filter(f"month_no >= {first_month_of_year(FIRST_YEAR)}")


def filter_reporting_days(raw_df: DataFrame) -> DataFrame:
    """Keep raw weather rows from the first reporting year onward.

    Valid dates sort lexicographically, and filtering on the string allows predicate pushdown.
    """
    return raw_df.filter(f"date >= '{FIRST_YEAR}'")


def read_merged_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the preferred ``retail_index`` and its ``data_source`` per location and reporting month."""
    raw_dfs = (read_table(spark, data_dir, name) for name in _RETAIL_TABLES)
    deduped_df = keep_latest(
        build_reporting_candidates(*raw_dfs), COUNTRY_MONTH_KEYS, RETAIL_PRECEDENCE
    )
    return deduped_df.drop("ingested_at", "is_national")


def get_latest_confidence(surveys_df: DataFrame) -> DataFrame:
    """Return Eurostat's latest ``confidence_value`` per location and month, for all years."""
    latest_df = current_figures(
        surveys_df.filter(has_codes(survey="confidence")), "pct_value"
    )
    return latest_df.withColumnRenamed("pct_value", "confidence_value")


def aggregate_online_shares(surveys_df: DataFrame) -> DataFrame:
    """Average ``ecommerce_pct`` per location and year over all vintages, revisions and duplicates."""
    valid_df = (
        surveys_df.filter(has_codes(survey="buying_online") & is_present("pct_value"))
        .withColumn("year", parse_year("period"))
        .filter("country_code IS NOT NULL AND year IS NOT NULL")
    )
    return aggregate_to_period(
        valid_df, [*COUNTRY_KEYS, "year"], means={"ecommerce_pct": "pct_value"}
    )


def clean_weather(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with invalid dates and convert NaN measures to null.

    Returns ``city``, ``date``, the requested ``columns`` and ``ingested_at``.
    """
    cleaned_cols = (
        nan_to_null(name) if name in WEATHER_MEASURES else name for name in columns
    )
    typed_df = raw_df.select(
        "city", valid_date("date").alias("date"), *cleaned_cols, "ingested_at"
    )
    return typed_df.filter("date IS NOT NULL")


def current_weather(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest row per city and date. Nulls in that row override older values.

    Only ``columns`` are read and shuffled, so request just the ones you need.
    """
    return deduplicate_city_days(clean_weather(raw_df, columns), columns)


def deduplicate_city_days(daily_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by city and date, keeping the most recently ingested values of ``columns``.

    Rows with the same city, date and load are exact duplicates, so each column can be aggregated
    independently. Numeric columns then use a hash aggregate, whereas selecting whole rows would
    sort the table twice.

    Most dates are loaded only once, so partial aggregation before the shuffle would just hold a
    whole file in memory. Partitioning by city and date spreads a frequently reloaded city across
    tasks.
    """
    daily_df = repartition_by_size(daily_df, "city", "date")
    latest_cols = (F.max_by(name, "ingested_at").alias(name) for name in columns)
    return daily_df.groupBy("city", "date").agg(
        *latest_cols, F.max("ingested_at").alias("ingested_at")
    )


def aggregate_monthly_temperatures(raw_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``n_days`` and ``avg_temp_c`` per city and month, dropping months with too few days."""
    daily_df = current_weather(raw_df, [*extra_keys, "temperature_2m_mean"])
    monthly_df = aggregate_to_period(
        daily_df.filter("temperature_2m_mean IS NOT NULL"),
        [*extra_keys, "city", month_of_date("date")],
        means={"avg_temp_c": "temperature_2m_mean"},
        count="n_days",
    )
    return monthly_df.filter(f"n_days >= {MIN_DAYS_PER_MONTH}")


def aggregate_area_weather(raw_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute ``n_cities``, ``avg_temp_c`` and ``avg_precipitation_mm`` per location and month.

    Cities are weighted equally. A city's location is the area that covers it in the retail tables.
    """
    city_months_df = aggregate_to_period(
        current_weather(raw_df, ["temperature_2m_mean", "precipitation_sum"]),
        ["city", month_of_date("date")],
        means={"temp_c": "temperature_2m_mean"},
        sums={"precipitation_mm": "precipitation_sum"},
    )
    area_lookup = cities.filter("area_code IS NOT NULL").selectExpr(
        "city", "area_code AS country_code"
    )
    return aggregate_to_period(
        city_months_df.join(area_lookup, "city"),
        COUNTRY_MONTH_KEYS,
        means={"avg_temp_c": "temp_c", "avg_precipitation_mm": "precipitation_mm"},
        count="n_cities",
    )

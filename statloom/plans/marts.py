"""Data marts for dashboards, each fully rebuilt from the staging models.

Marts don't deduplicate. Duplicates and revisions in the raw tables are carried through and fan
out in joins. The ``refresh`` jobs and the ``analysis`` reports use only the latest revisions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import FALLBACK_SOURCE, FIRST_YEAR, HEADLINE_SERIES
from statloom.functions.labels import (
    country_name,
    has_codes,
    product_category,
    search_type,
)
from statloom.operators import panel
from statloom.plans import staging
from statloom.plans.staging import StagingModel
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse

_MONTHLY_WEATHER_COLUMNS = (
    "avg_temp_c",
    "total_precipitation_mm",
    "total_snowfall_cm",
    "avg_wind_speed",
)
_REPORTING_YEARS_FILTER = f"year >= {FIRST_YEAR}"


@dataclass(frozen=True)
class Mart:
    """Definition of a mart table and its upstream models."""

    name: str
    combine: Callable[..., DataFrame]
    inputs: tuple["StagingModel | Mart", ...]
    order: tuple[str, ...] = ()

    def store(self, warehouse: Warehouse, *input_dfs: DataFrame) -> DataFrame:
        """Rebuild the table from its input DataFrames and return it."""
        warehouse.replace(self.name, self.combine(*input_dfs))
        return warehouse.register(self.name)

    def build(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Rebuild this mart and its upstream marts from the raw tables, and return it sorted."""

        def build_model(model: StagingModel | Mart) -> DataFrame:
            if isinstance(model, StagingModel):
                return model.for_marts(
                    read_table(warehouse.spark, data_dir, model.source)
                )
            return model.store(warehouse, *map(build_model, model.inputs))

        return self.in_order(build_model(self))

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort rows for presentation. Writes skip the sort because stored files are unordered."""
        return panel.sort_panel(df, self.order) if self.order else df


def retail_index(national: DataFrame, eurostat: DataFrame) -> DataFrame:
    """Fill missing months in the national retail index from Eurostat. Levels aren't rebased."""
    is_comparable = has_codes(
        industry_code=HEADLINE_SERIES["nace_r2"],
        seasonal_adjustment=HEADLINE_SERIES["s_adj"],
        unit_measure=HEADLINE_SERIES["unit"],
    )
    fallback_df = eurostat.filter(is_comparable).withColumn(
        "data_source", F.lit(FALLBACK_SOURCE)
    )
    retail_cols = ["period", "year", "month", "retail_index", "data_source"]
    merged_df = panel.merge_by_priority(
        national.filter(_REPORTING_YEARS_FILTER).select("country_code", *retail_cols),
        fallback_df.filter(_REPORTING_YEARS_FILTER).select(
            "country_code", *retail_cols
        ),
        ["country_code", "period"],
    )
    return merged_df.select("country_code", _country_name_column(), *retail_cols)


def consumer_trends(retail: DataFrame, confidence: DataFrame) -> DataFrame:
    """Join Eurostat's retail index with consumer confidence on country and period."""
    join_keys = ["country_code", "period"]
    retail_cols = [
        "country_code",
        "year",
        "month",
        "period",
        "retail_index",
        "industry_code",
    ]
    joined_df = panel.align_series(
        retail.filter(_REPORTING_YEARS_FILTER).select(*retail_cols),
        confidence.select(*join_keys, "confidence_value"),
        join_keys,
    )
    return joined_df.select(*retail_cols, "confidence_value", _country_name_column())


def consumer_behavior(buying_online: DataFrame, confidence: DataFrame) -> DataFrame:
    """Join the yearly mean online-buying share with monthly confidence on country and year.

    Only confidence is filtered to the reporting years, so earlier years get one row with a null month.
    """
    join_keys = ["country_code", "year"]
    monthly_cols = ["month", "period", "confidence_value"]
    yearly_df = panel.aggregate_to_period(
        buying_online, join_keys, means={"ecommerce_pct": "ecommerce_pct"}
    )
    joined_df = panel.expand_to_finer_grain(
        yearly_df,
        confidence.filter(_REPORTING_YEARS_FILTER).select(*join_keys, *monthly_cols),
        join_keys,
    )
    return joined_df.select(
        "country_code", _country_name_column(), "year", *monthly_cols, "ecommerce_pct"
    )


def weather_retail(weather: DataFrame, retail: DataFrame) -> DataFrame:
    """Aggregate weather across cities by country and month, and join it with the retail index."""
    join_keys = ["country_code", "year", "month"]
    monthly_df = panel.aggregate_to_period(
        weather.filter(_REPORTING_YEARS_FILTER),
        join_keys,
        means={"avg_temp_c": "temp_mean", "avg_wind_speed": "wind_speed_max"},
        sums={
            "total_precipitation_mm": "precipitation_mm",
            "total_snowfall_cm": "snowfall_cm",
        },
    )
    joined_df = panel.expand_to_finer_grain(
        monthly_df, retail.select(*join_keys, "retail_index"), join_keys
    )
    return joined_df.select(
        "country_code",
        _country_name_column(),
        "year",
        "month",
        *_MONTHLY_WEATHER_COLUMNS,
        "retail_index",
    )


def nicotine_profiles(demographics: DataFrame) -> DataFrame:
    """Return nicotine use by age and gender, flagging the latest year per country and product."""
    flagged_df = panel.flag_latest(
        demographics, ["country_code", "product"], "year", "is_latest_year"
    )
    name_col = country_name(F.col("country_code"), countries=["SE", "NO"]).alias(
        "country_name"
    )
    profile_cols = [
        "year",
        "age_group",
        "gender",
        "product",
        "pct_users",
        "is_latest_year",
    ]
    return flagged_df.select("country_code", name_col, *profile_cols)


def search_weekly(weekly: DataFrame, *also: str) -> DataFrame:
    """Return weekly search interest with classified keywords and any extra columns in ``also``."""
    date_cols = ["week_start", "year", "month", "week_of_year"]
    return weekly.select(
        "country_code",
        _country_name_column(),
        *date_cols,
        *_classified_search_columns(),
        *also,
    )


def search_regional(regional: DataFrame) -> DataFrame:
    """Return regional search interest with classified keywords."""
    return regional.select(
        "country_code", _country_name_column(), "region", *_classified_search_columns()
    )


def _country_name_column() -> Column:
    return country_name(F.col("country_code")).alias("country_name")


def _classified_search_columns() -> list[Column]:
    keyword = F.col("keyword")
    return [
        keyword,
        product_category(keyword).alias("product_category"),
        search_type(keyword).alias("search_type"),
        F.col("search_interest"),
    ]


RETAIL_INDEX = Mart(
    "mart_retail_index",
    retail_index,
    (staging.NATIONAL_RETAIL, staging.RETAIL_TRADE),
    order=("country_code", "period"),
)
CONSUMER_TRENDS = Mart(
    "mart_consumer_trends",
    consumer_trends,
    (staging.RETAIL_TRADE, staging.CONSUMER_CONFIDENCE),
)
CONSUMER_BEHAVIOR = Mart(
    "mart_consumer_behavior",
    consumer_behavior,
    (staging.BUYING_ONLINE, staging.CONSUMER_CONFIDENCE),
    order=("country_code", "year", "month"),
)
WEATHER_RETAIL = Mart(
    "mart_weather_retail",
    weather_retail,
    (staging.WEATHER_DAILY, RETAIL_INDEX),
    order=("country_code", "year", "month"),
)
NICOTINE_PROFILES = Mart(
    "mart_nicotine_profiles", nicotine_profiles, (staging.NICOTINE_DEMOGRAPHICS,)
)
SEARCH_WEEKLY = Mart("mart_search_weekly", search_weekly, (staging.SEARCH_WEEKLY,))
SEARCH_REGIONAL = Mart(
    "mart_search_regional", search_regional, (staging.SEARCH_REGIONAL,)
)

# Listed in dependency order, upstream marts first.
MARTS = (
    RETAIL_INDEX,
    CONSUMER_TRENDS,
    CONSUMER_BEHAVIOR,
    WEATHER_RETAIL,
    NICOTINE_PROFILES,
    SEARCH_WEEKLY,
    SEARCH_REGIONAL,
)


def mart_retail_index(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each country's monthly retail index from 2014, preferring national data to Eurostat."""
    return RETAIL_INDEX.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_consumer_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart joining Eurostat's retail index from 2014 with consumer confidence."""
    return CONSUMER_TRENDS.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_consumer_behavior(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart joining yearly online buying with monthly consumer confidence."""
    return CONSUMER_BEHAVIOR.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_weather_retail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the retail index mart, then the mart joining it with monthly weather from 2014."""
    return WEATHER_RETAIL.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_nicotine_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of nicotine use by age and gender, with the latest years flagged."""
    return NICOTINE_PROFILES.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_search_weekly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of weekly search interest by product category and search type."""
    return SEARCH_WEEKLY.build(Warehouse(spark, warehouse_dir), data_dir)


def mart_search_regional(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart of regional search interest by product category and search type."""
    return SEARCH_REGIONAL.build(Warehouse(spark, warehouse_dir), data_dir)

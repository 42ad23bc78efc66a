"""Staging views that cast and filter the raw tables without deduplicating them.

Rows with an unparseable period or date are rejected instead of failing the view. The reject count
is logged, and the rows can be inspected in the ``<name>_rejects`` view.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statloom.codes import COUNTRIES, FIRST_YEAR
from statloom.functions import rules
from statloom.sources.tables import read_table, table_sql

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingModel:
    """Definition of a view over a raw table. Predicates and columns are Spark SQL expressions."""

    name: str
    source: str
    wanted: str
    columns: tuple[str, ...]
    malformed: str | None = None
    """Predicate for rejecting rows that pass ``wanted``. It must never evaluate to null."""
    dated_by: str | None = None
    """Raw string column starting with the year. Set it if marts need only the reporting years."""

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply the model to any batch or streaming DataFrame with the source's columns."""
        return raw_df.filter(self._kept).selectExpr(*self.columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table and apply the model without creating any views."""
        return self.clean(read_table(spark, data_dir, self.source))

    def for_marts(self, raw_df: DataFrame) -> DataFrame:
        """Return the mart input. Unlike the marts' ``year`` filter, this one is pushed down."""
        return self.clean(
            raw_df.filter(f"{self.dated_by} >= '{FIRST_YEAR}'")
            if self.dated_by
            else raw_df
        )

    def query(self, source: str) -> str:
        """Return the model as a SQL query over a table or subquery."""
        return f"SELECT {', '.join(self.columns)} FROM {source} WHERE {self._kept}"

    def publish(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Create the view over the input table and return it."""
        self.define(
            read_table(spark, data_dir, self.source), table_sql(data_dir, self.source)
        )
        return spark.table(self.name)

    def define(self, raw_df: DataFrame, source: str) -> int:
        """Create the staging and rejects views, and return the reject count for ``raw_df``.

        ``source`` is the SQL equivalent of ``raw_df``, so each read of a view sees current data.
        """
        spark = raw_df.sparkSession
        create_view_sql = "CREATE OR REPLACE TEMPORARY VIEW {} AS {}".format
        spark.sql(create_view_sql(self.name, self.query(source)))
        if self.malformed is None:
            return 0
        reject_filter = f"({self.wanted}) AND ({self.malformed})"
        spark.sql(
            create_view_sql(
                f"{self.name}_rejects", f"SELECT * FROM {source} WHERE {reject_filter}"
            )
        )
        if reject_count := raw_df.filter(reject_filter).count():
            log.warning(
                "%s: rejected %d rows, see %s_rejects",
                self.name,
                reject_count,
                self.name,
            )
        return reject_count

    @property
    def _kept(self) -> str:
        return f"({self.wanted}) AND NOT ({self.malformed or 'false'})"


def _is_unparseable(text: str, *parts: str) -> str:
    """Build a SQL predicate that is true when ``text`` is non-null but a parsed part is null."""
    any_null = " OR ".join(f"{part} IS NULL" for part in parts)
    return f"{text} IS NOT NULL AND ({any_null})"


def _measure_filter(measure: str) -> str:
    return f"{_COUNTRY_FILTER} AND {rules.is_present(measure)}"


def _survey_filter(survey: str) -> str:
    return f"survey = '{survey}' AND {_measure_filter('pct_value')}"


_COUNTRY_FILTER = rules.is_one_of("country_code", COUNTRIES)
_YEAR_EXPR = f"{rules.period_year('period')} AS year"
_MONTH_EXPR = f"{rules.period_month('period')} AS month"
_IS_INVALID_YEAR = _is_unparseable("period", rules.period_year("period"))
_IS_INVALID_MONTH = _is_unparseable(
    "period", rules.period_year("period"), rules.period_month("period")
)

# Maps the weather provider's measure names to staging column names.
WEATHER_COLUMN_ALIASES = {
    "temperature_2m_mean": "temp_mean",
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precipitation_mm",
    "snowfall_sum": "snowfall_cm",
    "wind_speed_10m_max": "wind_speed_max",
}

RETAIL_TRADE = StagingModel(
    name="stg_retail_trade",
    source="retail_trade",
    wanted=_measure_filter("index_value"),
    malformed=_IS_INVALID_MONTH,
    dated_by="period",
    columns=(
        "country_code",
        "period",
        "nace_r2 AS industry_code",
        "s_adj AS seasonal_adjustment",
        "unit AS unit_measure",
        "index_value AS retail_index",
        _YEAR_EXPR,
        _MONTH_EXPR,
        "ingested_at",
    ),
)

NATIONAL_RETAIL = StagingModel(
    name="stg_national_retail",
    source="national_retail",
    wanted=_measure_filter("index_value"),
    malformed=_IS_INVALID_MONTH,
    dated_by="period",
    columns=(
        "country_code",
        f"{rules.normalize_period('period')} AS period",
        "index_value AS retail_index",
        "source AS data_source",
        _YEAR_EXPR,
        _MONTH_EXPR,
        "ingested_at",
    ),
)

CONSUMER_CONFIDENCE = StagingModel(
    name="stg_consumer_confidence",
    source="consumer_surveys",
    wanted=_survey_filter("confidence"),
    malformed=_IS_INVALID_MONTH,
    dated_by="period",
    columns=(
        "country_code",
        "period",
        "pct_value AS confidence_value",
        _YEAR_EXPR,
        _MONTH_EXPR,
        "ingested_at",
    ),
)

ECOMMERCE = StagingModel(
    name="stg_ecommerce",
    source="consumer_surveys",
    wanted=_survey_filter("ecommerce"),
    malformed=_IS_INVALID_YEAR,
    columns=(
        "country_code",
        "period",
        "pct_value AS ecommerce_pct",
        _YEAR_EXPR,
        "ingested_at",
    ),
)

BUYING_ONLINE = StagingModel(
    name="stg_buying_online",
    source="consumer_surveys",
    wanted=_survey_filter("buying_online"),
    malformed=_is_unparseable("period", rules.valid_year("period")),
    columns=(
        "country_code",
        f"{rules.valid_year('period')} AS year",
        "pct_value AS ecommerce_pct",
        "ingested_at",
    ),
)

PURCHASE_FREQUENCY = StagingModel(
    name="stg_purchase_frequency",
    source="consumer_surveys",
    wanted=_survey_filter("purchase_frequency"),
    malformed=_IS_INVALID_YEAR,
    columns=("country_code", "period", "pct_value", _YEAR_EXPR, "ingested_at"),
)

WEATHER_DAILY = StagingModel(
    name="stg_weather_daily",
    source="weather_daily",
    wanted="date IS NOT NULL",
    malformed=_is_unparseable("date", rules.parse_date("date")),
    dated_by="date",
    columns=(
        "try_cast(date AS DATE) AS date",
        "city",
        "country_code",
        *(
            f"{rules.nan_to_null(measure)} AS {alias}"
            for measure, alias in WEATHER_COLUMN_ALIASES.items()
        ),
        "weathercode",
        *rules.date_parts("try_cast(date AS DATE)"),
        "ingested_at",
    ),
)

SEARCH_TOP_TERMS = StagingModel(
    name="stg_search_top_terms",
    source="search_top_terms",
    wanted=f"{_COUNTRY_FILTER} AND week IS NOT NULL",
    malformed=_is_unparseable("week", rules.parse_date("week")),
    columns=(
        "try_cast(week AS DATE) AS week",
        "country_code",
        "lower(term) AS term",
        "rank",
        "score",
        *rules.date_parts("try_cast(week AS DATE)"),
        "ingested_at",
    ),
)

SEARCH_WEEKLY = StagingModel(
    name="stg_search_weekly",
    source="search_weekly",
    wanted="search_interest IS NOT NULL",
    columns=(
        "country_code",
        "CAST(date AS DATE) AS week_start",
        *rules.date_parts("date"),
        f"{rules.sunday_week('date')} AS week_of_year",
        "keyword",
        "search_interest",
        "ingested_at",
    ),
)

SEARCH_REGIONAL = StagingModel(
    name="stg_search_regional",
    source="search_regional",
    wanted="search_interest > 0",
    columns=("country_code", "region", "keyword", "search_interest", "ingested_at"),
)

NICOTINE_DEMOGRAPHICS = StagingModel(
    name="stg_nicotine_demographics",
    source="nicotine_surveys",
    wanted=f"source = 'FHM' OR (source = 'SSB' AND year >= {FIRST_YEAR})",
    columns=(
        "country_code",
        "year",
        "age_group",
        "gender",
        "product",
        f"{rules.nan_to_null('pct_users')} AS pct_users",
    ),
)

MODELS = (
    RETAIL_TRADE,
    NATIONAL_RETAIL,
    CONSUMER_CONFIDENCE,
    ECOMMERCE,
    BUYING_ONLINE,
    PURCHASE_FREQUENCY,
    WEATHER_DAILY,
    SEARCH_TOP_TERMS,
    SEARCH_WEEKLY,
    SEARCH_REGIONAL,
    NICOTINE_DEMOGRAPHICS,
)


def stg_retail_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all Eurostat retail series for the four countries."""
    return RETAIL_TRADE.publish(spark, data_dir)


def stg_national_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the national offices' retail index, with periods normalized to Eurostat's format."""
    return NATIONAL_RETAIL.publish(spark, data_dir)


def stg_consumer_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Eurostat's monthly consumer confidence for the four countries."""
    return CONSUMER_CONFIDENCE.publish(spark, data_dir)


def stg_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly e-commerce shares for the four countries, across all survey questions."""
    return ECOMMERCE.publish(spark, data_dir)


def stg_buying_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly share of people buying online in the four countries."""
    return BUYING_ONLINE.publish(spark, data_dir)


def stg_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yearly survey results on online purchase frequency in the four countries."""
    return PURCHASE_FREQUENCY.publish(spark, data_dir)


def stg_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily weather for all countries, with parsed dates and renamed measure columns."""
    return WEATHER_DAILY.publish(spark, data_dir)


def stg_search_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lowercased weekly top search terms for the four countries."""
    return SEARCH_TOP_TERMS.publish(spark, data_dir)


def stg_search_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly search interest, including zeros, with Sunday-based week numbers."""
    return SEARCH_WEEKLY.publish(spark, data_dir)


def stg_search_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish regional search interest, keeping only positive values."""
    return SEARCH_REGIONAL.publish(spark, data_dir)


def stg_nicotine_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nicotine use for Sweden (all years) and Norway (from 2014)."""
    return NICOTINE_DEMOGRAPHICS.publish(spark, data_dir)

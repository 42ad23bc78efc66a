"""Twelve-month forecasts for every national retail series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.measures import finite_or_null
from statloom.functions.periods import first_month_of_year, period_of
from statloom.models.seasons import log_index, with_stable_season
from statloom.operators import series
from statloom.plans.figures import (
    COUNTRY_KEYS,
    COUNTRY_MONTH_KEYS,
    read_national_retail,
)

MIN_OBSERVATIONS = 24

# Exponential decay for the level: each month's weight relative to the following month's.
LEVEL_DECAY = 0.8

# Number of year-over-year changes at which the drift estimate is shrunk by half.
DRIFT_HALF_WEIGHT = 12


def forecast_retail_index(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast the twelve months of ``year`` from earlier data and join the actual values.

    A series needs at least 24 earlier observations, including one in the previous year. Each series
    is modelled independently, and no data from ``year`` onward leaks into the forecasts.
    """
    retail_df = read_national_retail(spark, data_dir)
    actuals_df = retail_df.filter(f"month_no DIV 12 = {year}")
    return (
        forecast_year(retail_df, year)
        .join(actuals_df, list(COUNTRY_MONTH_KEYS), "left")
        .select(
            *COUNTRY_KEYS,
            period_of(),
            F.expr("retail_index AS actual_index"),
            "forecast_index",
        )
    )


def forecast_year(retail_df: DataFrame, year: int) -> DataFrame:
    """Compute ``forecast_index`` for each series and month of ``year``.

    The model is level plus drift plus seasonality, in log space. The drift is the shrunken median
    year-over-year change, and the level is an exponentially weighted mean of recent months. A
    series with no positive values falls back to the mean of the previous year.
    """
    start_month = first_month_of_year(year)
    series_window = Window.partitionBy(*COUNTRY_KEYS)
    n_changes = F.count("yearly_change").over(series_window)
    shrinkage_factor = n_changes / (n_changes + DRIFT_HALF_WEIGHT)
    drift = shrinkage_factor * F.median("yearly_change").over(series_window)
    history = (
        retail_df.filter(f"month_no < {start_month}")
        .withColumns({"y": log_index(), "age": start_month - F.col("month_no")})
        .withColumn(
            "yearly_change", F.col("y") - series.lag_months("y", 12, COUNTRY_KEYS)
        )
        .withColumn("drift", F.coalesce(drift / 12, F.lit(0.0)))
        .selectExpr("*", "y + drift * age AS carried_forward")
    )
    weight = F.expr(f"nvl2(y, pow({LEVEL_DECAY}, age), NULL)")
    level = F.try_divide(
        F.sum(weight * F.expr("carried_forward - season")), F.sum(weight)
    )
    fitted = (
        with_stable_season(history, COUNTRY_KEYS, "carried_forward")
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.expr(f"count(*) >= {MIN_OBSERVATIONS} AND min(age) <= 12 AS qualifies"),
            level.alias("level"),
            F.max("drift").alias("drift"),
            F.array(
                *(
                    F.expr(f"max(season) FILTER (WHERE month_no % 12 = {month})")
                    for month in range(12)
                )
            ).alias("seasons"),
            F.expr("avg(retail_index) FILTER (WHERE age <= 12) AS last_mean"),
        )
    )
    prediction = F.expr("exp(level + drift * ahead + coalesce(season, 0))")
    forecast = F.coalesce(
        finite_or_null(prediction), finite_or_null(F.col("last_mean")), F.lit(0.0)
    )
    return (
        fitted.filter("qualifies")
        .selectExpr("*", "posexplode(seasons) AS (ahead, season)")
        .select(
            *COUNTRY_KEYS,
            F.expr(f"{start_month} + ahead AS month_no"),
            forecast.alias("forecast_index"),
        )
    )

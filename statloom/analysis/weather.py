"""Reports on weather and its relationship to retail sales. All use the latest record per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.periods import month_of, period_of, year_of
from statloom.operators import series
from statloom.plans import figures
from statloom.plans.figures import COUNTRY_KEYS, COUNTRY_MONTH_KEYS
from statloom.sources.tables import read_table

MIN_MONTHS_FOR_REGRESSION = 12
SCREENED_MEASURES = ("temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max")

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Floating-point tolerances. A predictor is constant if its variance is below the first, and
# collinear with the other predictor if its share of unexplained variance is below the second.
_VARIANCE_EPSILON = 1e-18
_RELATIVE_EPSILON = 1e-12


def area_weather_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city weather by area and month from 2014, and join each area's retail index."""
    return _join_weather_and_retail(spark, data_dir).select(
        F.col("country_code").alias("area_code"),
        period_of(),
        "n_cities",
        "avg_temp_c",
        "avg_precipitation_mm",
        "retail_index",
    )


def weather_retail_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each area's retail growth to temperature and precipitation.

    Percentage growth is regressed on the changes in temperature and precipitation, all measured
    year over year to remove seasonality. The coefficients are null with fewer than 12 usable
    months, or if the predictors are constant or collinear.
    """
    measures = F.struct("retail_index", "avg_temp_c", "avg_precipitation_mm")
    yoy_changes_df = (
        _join_weather_and_retail(spark, data_dir)
        .withColumn("before", series.lag_months(measures, 12, COUNTRY_KEYS))
        .selectExpr(
            "country_code AS area_code",
            "100 * (try_divide(retail_index, before.retail_index) - 1) AS growth",
            "avg_temp_c - before.avg_temp_c AS temp",
            "avg_precipitation_mm - before.avg_precipitation_mm AS rain",
        )
    )
    variables = ("growth", "temp", "rain")
    is_complete = F.expr("growth + temp + rain IS NOT NULL")
    moments_df = (
        yoy_changes_df.withColumns(
            {name: F.when(is_complete, F.col(name)) for name in variables}
        )
        .groupBy("area_code")
        .agg(
            F.count("growth").alias("n_months"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            F.var_pop("temp").alias("temp_temp"),
            F.var_pop("rain").alias("rain_rain"),
            F.covar_pop("temp", "rain").alias("temp_rain"),
            F.covar_pop("temp", "growth").alias("temp_growth"),
            F.covar_pop("rain", "growth").alias("rain_growth"),
        )
    )
    determinant = F.expr("temp_temp * rain_rain - temp_rain * temp_rain")
    is_solvable = (
        (F.col("n_months") >= MIN_MONTHS_FOR_REGRESSION)
        & (F.least("temp_temp", "rain_rain") > _VARIANCE_EPSILON)
        & (determinant > F.expr("temp_temp * rain_rain") * _RELATIVE_EPSILON)
    )
    return (
        moments_df.withColumn("det", F.when(is_solvable, determinant))
        .selectExpr(
            "*",
            "(rain_rain * temp_growth - temp_rain * rain_growth) / det AS temp_effect",
            "(temp_temp * rain_growth - temp_rain * temp_growth) / det AS precipitation_effect",
        )
        .selectExpr(
            "area_code",
            "n_months",
            "mean_growth - temp_effect * mean_temp - precipitation_effect * mean_rain AS intercept",
            "temp_effect",
            "precipitation_effect",
        )
    )


def _join_weather_and_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = figures.filter_reporting_days(read_table(spark, data_dir, "weather_daily"))
    weather_df = figures.aggregate_area_weather(
        raw_df, read_table(spark, data_dir, "cities")
    )
    return weather_df.join(
        figures.read_merged_retail(spark, data_dir), list(COUNTRY_MONTH_KEYS), "left"
    )


def weather_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly temperature with its long-term mean for that calendar month."""
    month_window = series.calendar_month_window(["city"])
    return (
        figures.aggregate_monthly_temperatures(
            read_table(spark, data_dir, "weather_daily")
        )
        .select(
            "city",
            year_of(),
            month_of(),
            "n_days",
            "avg_temp_c",
            F.count("*").over(month_window).alias("n_years"),
            F.avg("avg_temp_c").over(month_window).alias("normal_temp_c"),
        )
        .selectExpr("*", "avg_temp_c - normal_temp_c AS anomaly_c")
    )


def weather_gap_fill(spark: SparkSession, data_dir: str, max_gap: int = 7) -> DataFrame:
    """Fill gaps in each city's daily mean temperature between its first and last observation.

    Gaps of up to ``max_gap`` days are linearly ``interpolated``; longer ones stay ``missing``. Each
    observation is exploded into the days up to the next one, which avoids a date spine join.
    """
    raw_df = read_table(spark, data_dir, "weather_daily")
    observed_df = (
        figures.current_weather(raw_df, ["temperature_2m_mean"])
        .selectExpr("city", "date", "temperature_2m_mean AS temp")
        .filter("temp IS NOT NULL")
    )
    next_observation = F.lead(F.struct("date", "temp")).over(
        Window.partitionBy("city").orderBy("date")
    )
    is_observed = F.col("step") == 0
    is_short_gap = F.col("span") - 1 <= max_gap
    interpolated_temp = F.expr("temp + (next.temp - temp) * step / span")
    status = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return (
        observed_df.withColumn("next", next_observation)
        .selectExpr("*", "coalesce(date_diff(next.date, date), 1) AS span")
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .select(
            "city",
            F.date_add("date", "step").alias("date"),
            F.when(is_observed, F.col("temp"))
            .when(is_short_gap, interpolated_temp)
            .alias("temp_mean"),
            status.alias("status"),
        )
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p05, p50 and p95 of three weather measures per country and calendar month.

    Each task emits a bounded-size sketch, so a country's values are never fully sorted or collected.
    """
    raw_df = read_table(spark, data_dir, "weather_daily")
    summary_exprs = (
        F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(name, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        ).alias(name)
        for name in SCREENED_MEASURES
    )
    return (
        figures.current_weather(raw_df, ["country_code", *SCREENED_MEASURES])
        .groupBy("country_code", F.month("date").cast("long").alias("month"))
        .agg(*summary_exprs)
        .unpivot(
            ["country_code", "month"], list(SCREENED_MEASURES), "variable", "summary"
        )
        .selectExpr(
            "country_code",
            "month",
            "variable",
            "summary.n_values",
            "summary.quantiles[0] AS p05",
            "summary.quantiles[1] AS p50",
            "summary.quantiles[2] AS p95",
        )
        .filter("n_values > 0")
    )

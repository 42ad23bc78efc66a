"""Nowcast the monthly retail index ahead of its release."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.measures import finite_or_null
from statloom.functions.periods import first_month_of_year, period_of
from statloom.models.seasons import log_index
from statloom.operators import series
from statloom.plans import figures
from statloom.plans.figures import COUNTRY_KEYS, COUNTRY_MONTH_KEYS
from statloom.session import materialize
from statloom.sources.tables import read_table

# Stabilizes the fit with sparse or collinear inputs, and has a negligible effect otherwise.
RIDGE_PENALTY = 1e-4

# Year-over-year growth beyond a doubling or halving is treated as a data error.
MAX_LOG_GROWTH = 0.7

_CONFIDENCE_LAGS = range(4)
_TRAILING_WINDOW_MONTHS = (1, 3, 6, 12, 36)


def nowcast_retail_index(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Predict each month of ``year`` from past retail values, consumer confidence and weather.

    A single linear model, pooled across countries and trained on earlier years, predicts
    year-over-year growth. Missing features are imputed as zero (no change), so they drop no rows.
    """
    raw_weather = read_table(spark, data_dir, "weather_daily")
    panel = _build_monthly_panel(
        figures.read_national_retail(spark, data_dir),
        figures.get_latest_confidence(read_table(spark, data_dir, "consumer_surveys")),
        figures.aggregate_area_weather(
            raw_weather, read_table(spark, data_dir, "cities")
        ),
    )
    features_df, feature_cols = _with_features(
        panel.filter(f"month_no < {first_month_of_year(year + 1)}")
    )
    features_df = materialize(
        features_df.filter("year_ago_index IS NOT NULL"), "nowcast"
    )

    growth = _fit_ridge(
        features_df.filter(
            f"month_no < {first_month_of_year(year)} AND growth IS NOT NULL"
        ),
        feature_cols,
    )
    predicted_index = finite_or_null(F.col("year_ago_index") * F.exp(growth))
    return features_df.filter(f"month_no >= {first_month_of_year(year)}").select(
        *COUNTRY_KEYS,
        period_of(),
        "year_ago_index",
        F.col("retail_index").alias("actual_index"),
        F.coalesce(
            predicted_index, finite_or_null(F.col("year_ago_index")), F.lit(0.0)
        ).alias("predicted_index"),
    )


def _build_monthly_panel(
    retail: DataFrame, confidence: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one row per country and month that has any input or a year-ago retail value."""
    retail_with_year_ago = retail.selectExpr(
        *COUNTRY_KEYS,
        """stack(2, month_no, retail_index, NULL, month_no + 12, NULL, retail_index)
            AS (month_no, retail_index, year_ago_index)""",
    )
    combined = retail_with_year_ago.unionByName(
        confidence, allowMissingColumns=True
    ).unionByName(weather.drop("n_cities"), allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined.columns
        if name not in COUNTRY_MONTH_KEYS
    )
    # Partition by country so that the downstream window functions reuse this shuffle.
    return (
        combined.repartition(*COUNTRY_KEYS).groupBy(*COUNTRY_MONTH_KEYS).agg(*agg_exprs)
    )


def _with_features(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the panel with the ``growth`` label and features added, and the feature names.

    To avoid target leakage, no feature uses the retail value of the current or a later month.
    """

    def yoy_change(value: Column) -> Column:
        return finite_or_null(value - series.lag_months(value, 12, COUNTRY_KEYS))

    def rolling_mean(column: str, start: int, end: int) -> Column:
        return F.avg(column).over(series.month_range_window(COUNTRY_KEYS, start, end))

    def trailing_deviation(column: str, lag: int = 0) -> Column:
        """Subtract the prior six-month mean, which the recent growth features already capture."""
        return rolling_mean(column, -lag, -lag) - rolling_mean(
            column, -lag - 6, -lag - 1
        )

    same_month_window = series.calendar_month_window(COUNTRY_KEYS).orderBy("month_no")
    seasonal_mean = F.avg("from_trend").over(
        same_month_window.rangeBetween(Window.unboundedPreceding, -12)
    )
    changes = (
        panel.withColumn("y", log_index())
        .withColumns(
            {
                "growth": yoy_change(F.col("y")),
                "confidence": yoy_change(F.col("confidence_value")),
                "temp": yoy_change(F.col("avg_temp_c")),
                "rain": yoy_change(F.col("avg_precipitation_mm")),
                "from_trend": F.col("y")
                - series.centred_moving_average("y", COUNTRY_KEYS),
            }
        )
        .withColumn(
            "growth", F.expr(f"if(abs(growth) <= {MAX_LOG_GROWTH}, growth, NULL)")
        )
    )
    trailing_means = [
        rolling_mean("growth", -span, -1) for span in _TRAILING_WINDOW_MONTHS
    ]
    features = {
        # Fall back to the next longer window when a shorter one has no data.
        **{
            f"growth_{span}m": F.coalesce(*trailing_means[i:])
            for i, span in enumerate(_TRAILING_WINDOW_MONTHS)
        },
        **{
            f"confidence_lag_{lag}": trailing_deviation("confidence", lag)
            for lag in _CONFIDENCE_LAGS
        },
        "temp_news": trailing_deviation("temp"),
        "rain_news": trailing_deviation("rain"),
        # An unusually strong month a year ago lowers the current year-over-year growth.
        "base_effect": series.lag_months("from_trend", 12, COUNTRY_KEYS)
        - seasonal_mean,
    }
    output_cols = [
        *COUNTRY_MONTH_KEYS,
        "retail_index",
        "year_ago_index",
        "growth",
        *features,
    ]
    return changes.withColumns(features).select(*output_cols).fillna(
        0.0, subset=list(features)
    ), list(features)


def _fit_ridge(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a ridge regression and return its predicted growth, or zero if ``train_df`` is empty."""
    if train_df.isEmpty():
        return F.lit(0.0)
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    ridge = LinearRegression(labelCol="growth", regParam=RIDGE_PENALTY, solver="normal")
    model = ridge.fit(assembled)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )

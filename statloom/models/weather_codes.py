"""Impute daily weather codes with a decision tree trained on the measured variables."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import WEATHER_VARIABLES
from statloom.plans.figures import current_weather
from statloom.session import materialize
from statloom.sources.tables import InputError, read_table

log = logging.getLogger(__name__)

TREE_DEPTH = 8

# The World Meteorological Organization defines 100 codes. Ten times that cardinality means the
# column holds the wrong data, so the job fails instead of dropping classes.
MAX_CODES = 1_000

# Binning expression and maximum bin index per feature. Precipitation and snowfall use finer bins
# near zero to distinguish drizzle and light snow. Missing values go to bin -1.
_FEATURE_GRID = {
    "precipitation": ("4 * sqrt(precipitation_sum)", 20),
    "snowfall": ("2 * sqrt(snowfall_sum)", 6),
    "warmth": ("(temperature_2m_mean + 2) / 2", 3),
    "daily_range": ("temperature_2m_max - temperature_2m_min", 12),
    "wind": ("wind_speed_10m_max / 20", 3),
}

# MLlib samples maxBins squared rows to find split candidates. This value covers the whole grid,
# so the tree doesn't depend on how the rows are partitioned.
_MAX_BINS = 4096


def impute_weather_codes(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Predict weather codes for unlabelled days and, as a holdout, for all days from ``year`` on.

    The model is trained only on labelled days before ``year``. These are pre-aggregated into counts
    per cell of a fixed grid, so the tree is fitted on a small weighted table at any input size.
    """
    daily_df = current_weather(
        read_table(spark, data_dir, "weather_daily"), WEATHER_VARIABLES
    )
    binned_cols = (
        _bin_index(*bin_spec).alias(name) for name, bin_spec in _FEATURE_GRID.items()
    )
    daily_df = materialize(
        daily_df.select("city", "date", "weathercode", *binned_cols), "weather-grid"
    )
    is_training = F.expr(f"weathercode IS NOT NULL AND date < make_date({year}, 1, 1)")
    train_df = (
        daily_df.filter(is_training)
        .groupBy(*_FEATURE_GRID, "weathercode")
        .agg(F.count("*").alias("n_days"))
    )
    predictions = _predict(
        materialize(train_df, "weather-cells"), daily_df.filter(~is_training)
    )
    return predictions.select("city", "date", "weathercode", "predicted_code")


def _bin_index(value: str, max_bin: int) -> Column:
    clamped = f"int(ceil(least(greatest({value}, 0), {max_bin})))"
    return F.expr(f"nvl2(nanvl({value}, NULL), {clamped}, -1)")


def _predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    code_counts = train_df.groupBy("weathercode").agg(F.sum("n_days").alias("n_days"))
    top_codes = code_counts.orderBy(F.desc("n_days"), "weathercode").take(MAX_CODES + 1)
    if len(top_codes) > MAX_CODES:
        raise InputError(
            f"weather_daily holds more than {MAX_CODES} different weather codes"
        )
    if not top_codes:
        log.warning("No coded days to learn from, so no weather code is predicted")
        return inference_df.withColumn("predicted_code", F.lit(None).cast("long"))

    classes = F.lit([row.weathercode for row in top_codes]).cast("array<long>")
    label = (F.array_position(classes, F.col("weathercode")) - 1).cast("double")
    # MLlib rejects more than 100 classes unless the label metadata specifies the class count.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(top_codes)}}
    labelled = train_df.select("*", label.alias("label", metadata=label_metadata))
    assembler = VectorAssembler(inputCols=list(_FEATURE_GRID), outputCol="features")
    model = DecisionTreeClassifier(
        maxDepth=TREE_DEPTH,
        maxBins=_MAX_BINS,
        weightCol="n_days",
        probabilityCol="",
        rawPredictionCol="",
    ).fit(assembler.transform(labelled))
    scored = model.transform(assembler.transform(inference_df))
    return scored.withColumn(
        "predicted_code", F.get(classes, F.col("prediction").cast("int"))
    )

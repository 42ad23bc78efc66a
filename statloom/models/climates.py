"""K-means clustering of cities into climate zones by their monthly temperature profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.measures import finite_or_null
from statloom.plans.figures import current_weather
from statloom.session import materialize, run_concurrently
from statloom.sources.tables import read_table

# k-means can converge to a poor local optimum, so keep the best of several initializations.
N_STARTS = 6
MAX_ITERATIONS = 300


def cluster_city_climates(
    spark: SparkSession, data_dir: str, n_zones: int = 4
) -> DataFrame:
    """Cluster the cities that have all twelve monthly means into zones, numbered from cold to warm.

    ``distance`` is the Euclidean distance, in °C, from a city's profile to its zone's centroid.
    """
    profiles = materialize(
        _build_temperature_profiles(read_table(spark, data_dir, "weather_daily")),
        "climates",
    )
    centroids = sorted(_fit_centroids(profiles, n_zones), key=sum)
    distances = F.array(*map(_distance_to, centroids)).cast("array<double>")
    return profiles.withColumn("distances", distances).selectExpr(
        "city",
        "annual_temp_c",
        "array_position(distances, array_min(distances)) - 1 AS zone",
        "array_min(distances) AS distance",
    )


def _build_temperature_profiles(weather_df: DataFrame) -> DataFrame:
    return (
        current_weather(weather_df, ["temperature_2m_mean"])
        .groupBy("city", F.month("date").alias("month"))
        .agg(finite_or_null(F.avg("temperature_2m_mean")).alias("temp"))
        .groupBy("city")
        .agg(
            F.expr("sort_array(collect_list(struct(month, temp))).temp AS profile"),
            F.avg("temp").alias("annual_temp_c"),
            F.count("temp").alias("n_months"),
        )
        .filter("n_months = 12")
    )


def _fit_centroids(profiles: DataFrame, n_zones: int) -> list[list[float]]:
    """Run each k-means initialization to convergence, so every centroid is its cluster's mean."""
    distinct_profiles = profiles.select("profile").distinct().take(n_zones + 1)
    if len(distinct_profiles) <= n_zones:
        return [row.profile for row in distinct_profiles]

    features = profiles.select(array_to_vector("profile").alias("features"))
    estimators = (
        KMeans(k=n_zones, seed=seed, tol=1e-9, maxIter=MAX_ITERATIONS, initSteps=4)
        for seed in range(N_STARTS)
    )
    models = run_concurrently(
        features.sparkSession, (partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _distance_to(centre: list[float]) -> Column:
    squared_diffs = (
        f"pow(profile[{month}] - ({mean!r}D), 2)" for month, mean in enumerate(centre)
    )
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")

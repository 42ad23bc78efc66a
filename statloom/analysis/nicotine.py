"""Reports on nicotine usage surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import KEYWORD_CATEGORIES, POUCHES, SNUS
from statloom.functions import rules
from statloom.functions.labels import has_codes, product_category, recode
from statloom.operators.panel import aggregate_to_period
from statloom.operators.revisions import keep_latest
from statloom.plans import staging
from statloom.sources.tables import read_table

# Inclusive (min, max) ages of the bands used to compare Norway and Sweden.
COMMON_AGE_BANDS = ((16, 29), (30, 44), (45, 64), (65, 84))

# Maps each search category to its product code in the health surveys.
SURVEYED_PRODUCTS = {SNUS: "snus", POUCHES: "nicotine_pouch"}

_GROUP_KEYS = ("country_code", "product", "age_group", "gender")


def nicotine_usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily usage trends by area, product, age group and gender."""
    return (
        _load_latest_usage_shares(spark, data_dir)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("latest_year"),
            F.expr("max_by(pct_users, year) AS latest_pct"),
            F.expr("max_by(pct_users, year) - min_by(pct_users, year) AS change_pp"),
            F.expr("regr_slope(pct_users, year) AS slope_pp_per_year"),
        )
    )


def nicotine_common_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-bucket Norwegian and Swedish usage rates into common age bands.

    Each survey age group is weighted by the number of years it overlaps the band.
    """
    bands_sql = ", ".join(
        f"struct({low} AS low, {high} AS high)" for low, high in COMMON_AGE_BANDS
    )
    # Return a single value unchanged to avoid the rounding error that weighting would add.
    weighted_mean = F.expr(
        "if(count(*) = 1, max(pct_users), sum(pct_users * ages) / sum(ages))"
    )
    return (
        _load_latest_usage_shares(spark, data_dir)
        .filter(rules.matches("age_group", r"\d\d-\d\d"))
        .selectExpr(
            "*",
            "try_cast(left(age_group, 2) AS INT) AS youngest",
            "try_cast(right(age_group, 2) AS INT) AS oldest",
            f"inline(array({bands_sql}))",
        )
        .selectExpr(
            "*",
            "concat(low, '-', high) AS age_band",
            "least(oldest, high) - greatest(youngest, low) + 1 AS ages",
        )
        .filter("ages > 0")
        .groupBy("country_code", "product", "gender", "year", "age_band")
        .agg(F.sum("ages").alias("ages_covered"), weighted_mean.alias("pct_users"))
    )


def search_vs_nicotine_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each area's yearly snus and pouch usage with that year's search interest."""
    join_keys = ["country_code", "year", "product"]
    surveys_df = (
        staging.NICOTINE_DEMOGRAPHICS.read(spark, data_dir)
        .filter(has_codes(product=SURVEYED_PRODUCTS.values()))
        .dropna(subset=[*join_keys, "pct_users"])
    )
    searches_df = (
        staging.SEARCH_WEEKLY.read(spark, data_dir)
        .filter(has_codes(keyword=KEYWORD_CATEGORIES))
        .withColumn(
            "product", recode(product_category(F.col("keyword")), SURVEYED_PRODUCTS)
        )
    )
    usage_df = aggregate_to_period(
        surveys_df, join_keys, means={"mean_pct_users": "pct_users"}
    )
    interest_df = aggregate_to_period(
        searches_df,
        join_keys,
        means={"mean_search_interest": "search_interest"},
        count="n_search_rows",
    )
    return usage_df.join(interest_df, join_keys, "left").fillna({"n_search_rows": 0})


def _load_latest_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [*_GROUP_KEYS, "year"]
    surveys_df = read_table(spark, data_dir, "nicotine_surveys").dropna(
        subset=[*keys, "pct_users"]
    )
    return keep_latest(surveys_df.drop("source"), keys, ["ingested_at", "pct_users"])

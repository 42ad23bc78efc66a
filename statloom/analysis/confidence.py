"""Consumer confidence reports, including comparisons with the retail index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.codes import EUROSTAT_CONFIDENCE, MONTHLY_SURVEYS
from statloom.functions.labels import has_codes
from statloom.functions.periods import period_of, year_of
from statloom.operators import series
from statloom.operators.revisions import keep_latest
from statloom.operators.timeline import as_of_join
from statloom.plans import figures
from statloom.plans.figures import COUNTRY_KEYS, COUNTRY_MONTH_KEYS
from statloom.sources.tables import read_table

MIN_PAIRS = 3


def area_consumer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's monthly retail index with its consumer confidence and e-commerce share."""
    surveys = read_table(spark, data_dir, "consumer_surveys")
    return (
        figures.read_merged_retail(spark, data_dir)
        .join(figures.get_latest_confidence(surveys), list(COUNTRY_MONTH_KEYS), "left")
        .select("*", year_of())
        .join(figures.aggregate_online_shares(surveys), [*COUNTRY_KEYS, "year"], "left")
        .select(
            *COUNTRY_KEYS,
            period_of(),
            "retail_index",
            "confidence_value",
            "ecommerce_pct",
        )
    )


def confidence_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized Eurostat consumer confidence, falling back to OECD data for missing months.

    Eurostat publishes a balance centered on 0 and the OECD an index centered on 100, so each value
    gets a ``z_score`` computed within its own country and provider series.
    """
    surveys = read_table(spark, data_dir, "consumer_surveys")
    monthly_surveys = surveys.filter(has_codes(survey=MONTHLY_SURVEYS))
    latest_values = figures.filter_reporting_months(
        series.current_figures(monthly_surveys, "pct_value", [*COUNTRY_KEYS, "survey"])
    )

    value = F.col("pct_value")
    series_window = Window.partitionBy(*COUNTRY_KEYS, "survey")
    has_variance = F.min(value).over(series_window) < F.max(value).over(series_window)
    z_score = F.try_divide(
        value - F.avg(value).over(series_window), F.stddev(value).over(series_window)
    )
    # Repartition by country so the z-score window and provider selection share a single shuffle.
    standardized = latest_values.repartition(*COUNTRY_KEYS).withColumns(
        {
            "z_score": F.when(has_variance, z_score),
            "is_preferred": has_codes(survey=EUROSTAT_CONFIDENCE),
        }
    )
    return keep_latest(standardized, COUNTRY_MONTH_KEYS, ["is_preferred"]).select(
        *COUNTRY_KEYS, period_of(), "survey", value.alias("confidence_value"), "z_score"
    )


def confidence_as_of_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time consumer confidence as of each retail month's first ingestion.

    Selects the latest confidence month, up to and including the retail month, that had been
    ingested by then, with its value at that time. Later revisions never change a row, which
    prevents look-ahead bias in backtests.
    """
    retail = series.parse_monthly_rows(
        read_table(spark, data_dir, "national_retail"), "index_value"
    )
    surveys = read_table(spark, data_dir, "consumer_surveys")
    eurostat_surveys = surveys.filter(has_codes(survey=EUROSTAT_CONFIDENCE))
    confidence = series.parse_monthly_rows(eurostat_surveys, "pct_value")

    releases = _latest_known_months(retail, confidence)
    confidence_revisions = confidence.withColumnsRenamed(
        {"month_no": "known_month", "ingested_at": "released_at"}
    )
    return as_of_join(
        releases,
        confidence_revisions,
        [*COUNTRY_KEYS, "known_month"],
        "released_at",
        "pct_value",
    ).select(
        *COUNTRY_KEYS,
        period_of(),
        "released_at",
        period_of("known_month").alias("confidence_period"),
        F.col("pct_value").alias("confidence_value"),
    )


def _latest_known_months(retail: DataFrame, confidence: DataFrame) -> DataFrame:
    """Return each retail month's ``released_at`` and the latest confidence ``known_month`` at that time.

    The lookup is bounded by both month and ingestion time, so no single sort order supports it.
    Instead, months are collected into one row per country, and earlier months are scanned only if
    confidence for the retail month itself had not yet been ingested.
    """
    first_ingestions = (
        retail.selectExpr(*COUNTRY_MONTH_KEYS, "true AS is_retail", "ingested_at")
        .union(
            confidence.selectExpr(
                *COUNTRY_MONTH_KEYS, "false AS is_retail", "ingested_at"
            )
        )
        .groupBy(*COUNTRY_MONTH_KEYS, "is_retail")
        .agg(F.expr("struct(month_no, min(ingested_at) AS at) AS first_load"))
    )
    ingestions_by_country = first_ingestions.groupBy(*COUNTRY_KEYS).agg(
        F.expr("collect_list(first_load) FILTER (WHERE is_retail) AS releases"),
        F.expr(
            "map_from_entries(collect_list(first_load) FILTER (WHERE NOT is_retail)) AS known"
        ),
        F.expr("min(first_load.at) FILTER (WHERE NOT is_retail) AS first_known_at"),
    )
    return ingestions_by_country.selectExpr(
        *COUNTRY_KEYS,
        """inline(transform(releases, r -> struct(
            r.month_no AS month_no,
            r.at AS released_at,
            CASE
                WHEN try_element_at(known, r.month_no) <= r.at THEN r.month_no
                WHEN first_known_at <= r.at THEN
                    array_max(map_keys(map_filter(known, (m, t) -> m < r.month_no AND t <= r.at)))
            END AS known_month
        )))""",
    )


def confidence_retail_lead_lag(
    spark: SparkSession, data_dir: str, max_lag: int = 6
) -> DataFrame:
    """Correlate each country's year-over-year retail growth with confidence lagged 0 to ``max_lag`` months.

    The correlation is null if there are fewer than three pairs or either series has zero variance.
    """
    confidence = figures.get_latest_confidence(
        read_table(spark, data_dir, "consumer_surveys")
    )
    panel = figures.read_merged_retail(spark, data_dir).join(
        confidence, list(COUNTRY_MONTH_KEYS), "full"
    )
    yoy_growth = F.try_divide(
        "retail_index", series.lag_months("retail_index", 12, COUNTRY_KEYS)
    )
    lagged_confidence = F.array(
        *(
            series.lag_months("confidence_value", lag, COUNTRY_KEYS)
            for lag in range(max_lag + 1)
        )
    )
    pairs = (
        panel.select(
            *COUNTRY_KEYS, yoy_growth.alias("growth"), lagged_confidence.alias("by_lag")
        )
        .filter("growth IS NOT NULL")
        .selectExpr(*COUNTRY_KEYS, "growth", "posexplode(by_lag) AS (lag, x)")
        .selectExpr(
            *COUNTRY_KEYS,
            "bigint(lag) AS lag_months",
            "x",
            "nvl2(x, growth, NULL) AS y",
        )
    )
    is_corr_defined = F.expr(
        f"count(x) >= {MIN_PAIRS} AND min(x) < max(x) AND min(y) < max(y)"
    )
    pearson_corr = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return pairs.groupBy(*COUNTRY_KEYS, "lag_months").agg(
        F.count("x").alias("n_pairs"),
        F.when(is_corr_defined, pearson_corr).alias("correlation"),
    )

"""Reports on the retail index of every country and area."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.codes import RETAIL_DIMENSIONS
from statloom.functions.periods import month_of, period_of, year_of
from statloom.operators import series
from statloom.plans import figures
from statloom.plans.figures import COUNTRY_KEYS, COUNTRY_MONTH_KEYS
from statloom.sources.tables import read_table

EUROSTAT_SERIES = (*COUNTRY_KEYS, *RETAIL_DIMENSIONS)


def area_retail_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest retail index per area and month from 2014, preferring national to Eurostat."""
    return select_index_columns(figures.read_merged_retail(spark, data_dir))


def select_index_columns(merged_df: DataFrame) -> DataFrame:
    """Select the published columns of the merged retail index, deriving period, year and month."""
    return merged_df.select(
        *COUNTRY_KEYS, period_of(), year_of(), month_of(), "retail_index", "data_source"
    )


def retail_index_spliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each national retail series with Eurostat values rebased to match it.

    The sources use different base years, so a plain merge has level shifts where the source changes.
    The ``link_factor`` is the ratio of their sums over the ``n_overlap`` months that both cover.
    """

    def sum_in_overlap(source: str) -> Column:
        return F.sum(F.when(in_overlap, F.col(source)["retail_index"])).over(
            series_window
        )

    series_window = Window.partitionBy(*COUNTRY_KEYS)
    in_overlap = F.expr("own IS NOT NULL AND fallback IS NOT NULL")
    spliced_index = F.expr(
        "coalesce(own.retail_index, fallback.retail_index * coalesce(link_factor, 1))"
    )
    return (
        _load_retail_by_source(spark, data_dir)
        .select(
            "*",
            F.count_if(in_overlap).over(series_window).alias("n_overlap"),
            F.try_divide(sum_in_overlap("own"), sum_in_overlap("fallback")).alias(
                "link_factor"
            ),
        )
        .select(
            *COUNTRY_KEYS,
            period_of(),
            F.expr("coalesce(own, fallback).data_source AS data_source"),
            "n_overlap",
            "link_factor",
            spliced_index.alias("spliced_index"),
        )
    )


def reconcile_retail_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the Eurostat fallback series tracks each national series.

    The base years differ, so year-over-year growth is compared. A gap is national growth minus
    Eurostat growth, in percentage points; ``worst_period`` is the month with the largest absolute gap.
    """

    def yoy_ratio(source: str) -> Column:
        index = F.col(source)["retail_index"]
        return F.try_divide(index, series.lag_months(index, 12, COUNTRY_KEYS))

    return (
        _load_retail_by_source(spark, data_dir)
        .withColumn("gap", 100 * (yoy_ratio("own") - yoy_ratio("fallback")))
        .filter("gap IS NOT NULL")
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.count("*").alias("n_months"),
            F.avg("gap").alias("mean_gap_pp"),
            F.expr("avg(abs(gap)) AS mean_abs_gap_pp"),
            F.expr("max(abs(gap)) AS max_abs_gap_pp"),
            F.max_by(period_of(), F.expr("struct(abs(gap), month_no)")).alias(
                "worst_period"
            ),
        )
    )


def _load_retail_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df = figures.read_retail_candidates(spark, data_dir)
    return figures.get_latest_retail_by_source(
        figures.filter_reporting_months(candidates_df)
    )


def retail_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each national series and count the missing months Eurostat can fill.

    No date spine is generated. Every row between two consecutive national months is a month that
    only Eurostat covers, so the fillable count follows from the difference in their row numbers.
    """
    ordered_window = series.in_order(COUNTRY_KEYS)
    return (
        figures.read_retail_candidates(spark, data_dir)
        .groupBy(*COUNTRY_MONTH_KEYS)
        .agg(F.max("is_national").alias("is_national"))
        .withColumn("position", F.row_number().over(ordered_window))
        .filter("is_national")
        .select(
            *COUNTRY_KEYS,
            (F.lag("month_no").over(ordered_window) + 1).alias("first_missing"),
            F.expr("month_no - 1 AS last_missing"),
            (F.col("position") - F.lag("position").over(ordered_window) - 1).alias(
                "n_fillable"
            ),
        )
        .filter("first_missing <= last_missing")
        .select(
            *COUNTRY_KEYS,
            period_of("first_missing").alias("gap_start"),
            period_of("last_missing").alias("gap_end"),
            F.expr("last_missing - first_missing + 1L AS n_months"),
            F.col("n_fillable").cast("long"),
        )
    )


def retail_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM and YoY growth and a 12-month rolling mean for every Eurostat retail series.

    A rate or mean is null if any month it depends on is missing.
    """

    def pct_change(n_months: int) -> Column:
        lagged_index = series.lag_months("index_value", n_months, EUROSTAT_SERIES)
        return 100 * (F.try_divide("index_value", lagged_index) - 1)

    raw_df = read_table(spark, data_dir, "retail_trade")
    rolling_window = series.month_range_window(EUROSTAT_SERIES, -11, 0)
    is_complete = F.count("*").over(rolling_window) == 12
    return series.current_figures(raw_df, "index_value", EUROSTAT_SERIES).select(
        *EUROSTAT_SERIES,
        period_of(),
        F.col("index_value").alias("retail_index"),
        pct_change(1).alias("mom_pct"),
        pct_change(12).alias("yoy_pct"),
        F.when(is_complete, F.avg("index_value").over(rolling_window)).alias(
            "mean_12m"
        ),
    )


def retail_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each national series using classical multiplicative decomposition.

    The trend requires a complete centered 13-month window, and the seasonal factors require a trend
    value for every calendar month. The 12 factors of a series are normalized to a mean of 1.
    """
    has_full_window = (
        F.count("*").over(series.month_range_window(COUNTRY_KEYS, -6, 6)) == 13
    )
    month_window = series.calendar_month_window(COUNTRY_KEYS)
    series_window = Window.partitionBy(*COUNTRY_KEYS)
    first_month_ratio = F.expr("if(month_no = first_month_no, mean_ratio, NULL)")
    has_all_months = F.count(first_month_ratio).over(series_window) == 12
    seasonal_factor = F.try_divide(
        "mean_ratio", F.avg(first_month_ratio).over(series_window)
    )
    return (
        figures.read_national_retail(spark, data_dir)
        .filter("retail_index > 0")
        .withColumn(
            "trend",
            F.when(
                has_full_window,
                series.centred_moving_average("retail_index", COUNTRY_KEYS),
            ),
        )
        .select(
            "*",
            F.avg(F.try_divide("retail_index", "trend"))
            .over(month_window)
            .alias("mean_ratio"),
            F.min("month_no").over(month_window).alias("first_month_no"),
        )
        .withColumn("seasonal_factor", F.when(has_all_months, seasonal_factor))
        .select(*COUNTRY_KEYS, period_of(), "retail_index", "trend", "seasonal_factor")
        .withColumn("adjusted_index", F.try_divide("retail_index", "seasonal_factor"))
    )

"""Incremental updates for the weather tables."""

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import WEATHER_VARIABLES
from statloom.functions.periods import date_parts, valid_date
from statloom.operators.skew import fits_broadcast
from statloom.plans.figures import clean_weather, deduplicate_city_days
from statloom.session import materialize
from statloom.sources.merges import REVISION, KeyedTable
from statloom.sources.tables import list_files, read_files, read_table
from statloom.sources.warehouse import Warehouse

MONTHLY_INPUTS = (
    "temperature_2m_mean",
    "precipitation_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
)

CITY_DAYS = KeyedTable("weather_city_days", ("city", "date"), "city", ("ingested_at",))
CITY_DAY_REJECTS = "weather_city_days_rejects"
MERGED_FILES = KeyedTable("weather_city_days_files", ("path",), bucket_by="0")
CITY_MONTHS = KeyedTable(
    "weather_city_months", ("city", "year", "month"), bucket_by="city"
)

# Maximum number of date ranges pushed down to the scan. If the affected months need more, the
# ranges separated by the smallest gaps are merged, so those gaps are read too.
MAX_DATE_RANGES = 16

DEFAULT_BATCH_STARTS = tuple(
    datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2025, 2026)
)
DEFAULT_REFRESH_START = datetime(2025, 7, 1, tzinfo=timezone.utc)


def upsert_weather_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = DEFAULT_BATCH_STARTS,
) -> DataFrame:
    """Upsert raw weather rows into a table holding the latest row per city and date.

    Only files added or modified since the last successful run are read, regardless of the age of
    their rows. Rows are split by ingestion time at ``batch_starts`` and merged oldest batch first.
    Rows with a missing or malformed date are written to the rejects table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = list_files(spark, data_dir, "weather_daily")
    if warehouse.has(MERGED_FILES.name):
        files_df = files_df.join(
            warehouse.read(MERGED_FILES.name), files_df.columns, "left_anti"
        )
    paths = [path for (path,) in files_df.select("path").collect()]
    if paths or not warehouse.has(CITY_DAYS.name):
        raw_df = read_files(spark, data_dir, "weather_daily", paths)
        reason = F.expr("if(date IS NULL, 'no_date', 'malformed_date') AS reason")
        rejected_df = raw_df.filter(valid_date("date").isNull()).select("*", reason)
        # A retry after an interruption reuses the run number and overwrites that run's rejects.
        run_no = MERGED_FILES.n_merges(warehouse)
        warehouse.write_partitions(CITY_DAY_REJECTS, rejected_df, F.lit(run_no))
        for start, end in pairwise([None, *sorted(batch_starts), None]):
            merge_weather(warehouse, _filter_by_load_time(raw_df, start, end))
        MERGED_FILES.overwrite(warehouse, files_df)
    return warehouse.register(CITY_DAYS.name)


def merge_weather(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert a batch of raw weather rows, writing at most one row per city and date in the batch."""
    CITY_DAYS.upsert(
        warehouse, clean_weather(batch_df, ["country_code", *WEATHER_VARIABLES])
    )


def refresh_weather_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = DEFAULT_REFRESH_START,
) -> DataFrame:
    """Recompute monthly weather for the city-months with rows ingested at or after ``since``.

    If the table doesn't exist, it is first backfilled from earlier loads. ``refreshed`` flags the
    rows written by a refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = read_table(spark, data_dir, "weather_daily")
    if not warehouse.has(CITY_MONTHS.name):
        backfill_df = _aggregate_city_months(
            clean_weather(_filter_by_load_time(raw_df, None, since), MONTHLY_INPUTS)
        )
        CITY_MONTHS.overwrite(
            warehouse, backfill_df.withColumn("refreshed", F.lit(False))
        )
    refreshed_df = filter_affected_months(raw_df, since)
    CITY_MONTHS.overwrite(warehouse, refreshed_df.withColumn("refreshed", F.lit(True)))
    return warehouse.register(CITY_MONTHS.name).drop(REVISION)


def filter_affected_months(raw_df: DataFrame, since: datetime) -> DataFrame:
    """Return weather aggregates for the city-months with rows ingested at or after ``since``.

    Files with no dates in those months are skipped. If the affected keys are small enough to
    broadcast, other rows are dropped as they are read; otherwise the semi join follows aggregation.
    """
    new_rows_df = clean_weather(_filter_by_load_time(raw_df, since, None), [])
    affected_keys = materialize(
        new_rows_df.select("city", *date_parts("date")).distinct(), "touched"
    )
    daily_df = clean_weather(
        raw_df.filter(_affected_months_predicate(affected_keys)), MONTHLY_INPUTS
    )
    if fits_broadcast(affected_keys):
        keyed_df = daily_df.select("*", *date_parts("date"))
        return _aggregate_city_months(
            keyed_df.join(
                F.broadcast(affected_keys), affected_keys.columns, "left_semi"
            )
        )
    return _aggregate_city_months(daily_df).join(
        affected_keys, affected_keys.columns, "left_semi"
    )


def _affected_months_predicate(affected_keys: DataFrame) -> Column:
    """Build a predicate on the string ``date`` that matches a superset of the affected months."""
    months = sorted(
        n
        for (n,) in affected_keys.selectExpr("year * 12 + month - 1")
        .distinct()
        .collect()
    )
    if not months:
        return F.lit(False)
    gaps = [(prev + 1, curr) for prev, curr in pairwise(months) if curr > prev + 1]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DATE_RANGES - 1]
    bounds = sorted([months[0], *chain.from_iterable(largest_gaps), months[-1] + 1])
    ranges = zip(
        map(_format_month, bounds[::2]),
        (_format_month(end - 1) for end in bounds[1::2]),
    )
    return F.expr(
        " OR ".join(f"date BETWEEN '{first}' AND '{last}-31'" for first, last in ranges)
    )


def _format_month(month_no: int) -> str:
    return f"{month_no // 12:04d}-{month_no % 12 + 1:02d}"


def _aggregate_city_months(daily_df: DataFrame) -> DataFrame:
    return (
        deduplicate_city_days(daily_df, MONTHLY_INPUTS)
        .groupBy("city", *date_parts("date"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("temperature_2m_mean").alias("avg_temp_c"),
            F.sum("precipitation_sum").alias("total_precipitation_mm"),
            F.sum("snowfall_sum").alias("total_snowfall_cm"),
            F.avg("wind_speed_10m_max").alias("avg_wind_speed"),
        )
    )


def _filter_by_load_time(
    rows: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        rows = rows.filter(F.col("ingested_at") >= start)
    return rows if end is None else rows.filter(F.col("ingested_at") < end)

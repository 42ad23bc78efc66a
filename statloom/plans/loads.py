"""Loads: from landed responses to the warehouse's raw tables.

Each load replaces its raw table whole and returns it. Responses that it can't use go to
``<table>_rejects`` with a reason, and a breakdown of its rows goes to ``<table>_counts``.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import FIRST_DAY
from statloom.operators.panel import union_sources
from statloom.operators.profile import count_by_source
from statloom.plans import feeds
from statloom.plans.steps import StepsFailed, attempt_all, describe
from statloom.session import cached, materialize, new_scratch_path
from statloom.sources.landing import scan_response_files, write_response_files
from statloom.sources.tables import read_bulk_series, read_table
from statloom.sources.warehouse import Warehouse

LOAD_REPORT = "load_report"


def store_feed(feed: feeds.Feed, warehouse: Warehouse) -> DataFrame:
    """Write a feed's rows, rejects and counts, and return the raw table as it then stands."""
    with nullcontext() if feed.parsed is None else cached(feed.parsed):
        if feed.rejects is not None:
            warehouse.replace(f"{feed.table}_rejects", feed.rejects)
        n_rows = warehouse.replace(
            feed.table, feed.rows.drop(*feed.provenance), feed.keep_if_empty
        )
        stored = warehouse.register(feed.table)
        if feed.counted_by:
            # Reading a column back is cheaper than decoding the rows again.
            tells_all = n_rows > 0 and set(feed.counted_by) <= set(stored.columns)
            counts = count_by_source(
                stored if tells_all else feed.rows, feed.counted_by
            )
            warehouse.replace(f"{feed.table}_counts", counts)
    return stored


def load_retail_trade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four countries' headline retail volume index from the bulk downloads."""
    bulk = read_bulk_series(spark, data_dir)
    return store_feed(feeds.retail_trade(bulk), Warehouse(spark, warehouse_dir))


def load_ecommerce(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four countries' enterprise e-commerce indicators from the bulk downloads."""
    bulk = read_bulk_series(spark, data_dir)
    return store_feed(feeds.build_ecommerce_feed(bulk), Warehouse(spark, warehouse_dir))


def load_confidence_bulk(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load adjusted and unadjusted consumer confidence from the bulk downloads."""
    bulk = read_bulk_series(spark, data_dir)
    return store_feed(
        feeds.build_confidence_bulk_feed(bulk), Warehouse(spark, warehouse_dir)
    )


def load_buying_online(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the yearly share of people buying online, stacking both vintages of the question."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(feeds.buying_online(documents), Warehouse(spark, warehouse_dir))


def load_consumer_confidence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load monthly, seasonally adjusted consumer confidence from Eurostat's cubes."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(
        feeds.consumer_confidence(documents), Warehouse(spark, warehouse_dir)
    )


def load_national_retail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the monthly retail index of the four national statistics offices."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(feeds.national_retail(documents), Warehouse(spark, warehouse_dir))


def load_confidence_norway(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load Norway's monthly consumer confidence from the OECD's SDMX documents."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(
        feeds.confidence_norway(documents), Warehouse(spark, warehouse_dir)
    )


def load_nicotine_sweden(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load Swedish daily use of snus and nicotine pouches by age and gender."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(feeds.nicotine_sweden(documents), Warehouse(spark, warehouse_dir))


def load_nicotine_norway(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load Norwegian daily use of snus by age and gender."""
    documents = read_table(spark, data_dir, "landed_documents")
    return store_feed(feeds.nicotine_norway(documents), Warehouse(spark, warehouse_dir))


def load_weather_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = FIRST_DAY,
    end: date | None = None,
) -> DataFrame:
    """Load all listed cities' daily weather, by default from 2014 to the day of each fetch."""
    documents = read_table(spark, data_dir, "landed_documents")
    cities = read_table(spark, data_dir, "cities")
    feed = feeds.weather_daily(documents, cities, start, end)
    return store_feed(feed, Warehouse(spark, warehouse_dir))


def load_search_weekly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load weekly search interest in each country's nicotine keywords."""
    frames = read_table(spark, data_dir, "search_frames")
    return store_feed(feeds.search_weekly(frames), Warehouse(spark, warehouse_dir))


def load_search_regional(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load search interest by region in each country's nicotine keywords."""
    frames = read_table(spark, data_dir, "search_frames")
    return store_feed(feeds.search_regional(frames), Warehouse(spark, warehouse_dir))


# Every load, and the table that it writes.
LOADS = {
    load_retail_trade: "raw_retail_trade",
    load_ecommerce: "raw_ecommerce",
    load_confidence_bulk: "raw_confidence_bulk",
    load_buying_online: "raw_buying_online",
    load_consumer_confidence: "raw_consumer_confidence",
    load_national_retail: "raw_national_retail",
    load_confidence_norway: "raw_confidence_norway",
    load_nicotine_sweden: "raw_nicotine_sweden",
    load_nicotine_norway: "raw_nicotine_norway",
    load_weather_daily: "raw_weather_daily",
    load_search_weekly: "raw_search_weekly",
    load_search_regional: "raw_search_regional",
}

# The loads that documents feed, and how each makes its feed from them and the input folder.
_DOCUMENT_FEEDS: dict[Callable, Callable[[DataFrame, str], feeds.Feed]] = {
    load_buying_online: lambda documents, _: feeds.buying_online(documents),
    load_consumer_confidence: lambda documents, _: feeds.consumer_confidence(documents),
    load_national_retail: lambda documents, _: feeds.national_retail(documents),
    load_confidence_norway: lambda documents, _: feeds.confidence_norway(documents),
    load_nicotine_sweden: lambda documents, _: feeds.nicotine_sweden(documents),
    load_nicotine_norway: lambda documents, _: feeds.nicotine_norway(documents),
    load_weather_daily: lambda documents, data_dir: feeds.weather_daily(
        documents, read_table(documents.sparkSession, data_dir, "cities")
    ),
}


def run_all_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    only: Sequence[str] = (),
    strict: bool = False,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run all loads, or ``only`` those named, and report what their tables hold afterwards.

    A load that fails keeps its previous table and doesn't stop the others. Its error is logged and
    kept in table ``load_report``; with ``strict``, the run also raises once all loads have ended.
    With ``landing_dir``, that folder's response files take the place of ``landed_documents``.
    """
    if unknown := set(only) - {load.__name__ for load in LOADS}:
        raise ValueError(f"No such load: {', '.join(sorted(unknown))}")
    chosen = [load for load in LOADS if not only or load.__name__ in only]
    warehouse = Warehouse(spark, warehouse_dir)
    errors = attempt_loads(warehouse, chosen, data_dir, landing_dir)
    lines = (
        _summarize_load(warehouse, load, errors.get(load.__name__)) for load in chosen
    )
    warehouse.replace(LOAD_REPORT, union_sources(lines))
    if errors and strict:
        raise StepsFailed(errors)
    return warehouse.register(LOAD_REPORT).drop("error")


def load_response_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load a folder of saved responses, one per file, into the seven tables that documents feed.

    Without ``landing_dir``, the table ``landed_documents`` is first saved as such a folder. Besides
    the folder, only ``cities`` is read. The result tells what each load's table then holds per
    country: its rows, the sum of its first measure, and the latest fetch.

    A load that fails is logged, keeps its previous table and doesn't stop the others; with
    ``strict``, the run raises once all loads have ended.
    """
    if landing_dir is None:
        landing_dir = new_scratch_path(spark, "responses")
        write_response_files(
            read_table(spark, data_dir, "landed_documents"), landing_dir
        )
    warehouse = Warehouse(spark, warehouse_dir)
    errors = attempt_loads(warehouse, list(_DOCUMENT_FEEDS), data_dir, landing_dir)
    stored = [load for load in _DOCUMENT_FEEDS if warehouse.has(LOADS[load])]
    if errors and (strict or not stored):
        raise StepsFailed(errors)
    return union_sources(_summarize_by_country(warehouse, load) for load in stored)


def attempt_loads(
    warehouse: Warehouse,
    chosen: Sequence[Callable],
    data_dir: str,
    landing_dir: str | None = None,
) -> dict[str, Exception]:
    """Run loads side by side, and return the error of each that failed, by its name."""
    spark = warehouse.spark
    steps = {
        load: partial(load, spark, data_dir, warehouse.root.path) for load in chosen
    }
    if landing_dir is not None:
        # Small files are slow to open, so they are read once for all loads.
        documents = materialize(scan_response_files(spark, landing_dir), "documents")

        def load_files(load: Callable) -> None:
            store_feed(_DOCUMENT_FEEDS[load](documents, data_dir), warehouse)

        steps |= {
            load: partial(load_files, load)
            for load in chosen
            if load in _DOCUMENT_FEEDS
        }
    return attempt_all(spark, {load.__name__: step for load, step in steps.items()})


def _summarize_load(
    warehouse: Warehouse, load: Callable, error: Exception | None
) -> DataFrame:
    if warehouse.has(LOADS[load]):
        stored = warehouse.read(LOADS[load])
    else:
        stored = warehouse.spark.createDataFrame([], "ingested_at timestamp")
    return stored.agg(
        F.lit(load.__name__).alias("job"),
        F.count("*").alias("row_count"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.lit(None if error is None else describe(error)).cast("string").alias("error"),
    )


def _summarize_by_country(warehouse: Warehouse, load: Callable) -> DataFrame:
    stored = warehouse.read(LOADS[load])
    measure = next(name for name, kind in stored.dtypes if kind == "double")
    return stored.groupBy(F.lit(load.__name__).alias("job"), "country_code").agg(
        F.count("*").alias("row_count"),
        F.sum(measure).alias("value_sum"),
        F.max("ingested_at").alias("last_ingested_at"),
    )

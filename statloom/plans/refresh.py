"""End-to-end refreshes: landed responses to raw tables to marts.

Unlike a plain load, a refresh deduplicates by key and keeps the latest fetch. Its marts therefore
have one record per key, and landing the same response twice is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.periods import normalize_period
from statloom.operators.panel import union_sources
from statloom.operators.revisions import keep_latest
from statloom.plans import feeds, marts, staging
from statloom.plans.loads import store_feed
from statloom.session import run_concurrently
from statloom.sources.tables import read_bulk_series, read_table
from statloom.sources.warehouse import Warehouse

_COUNTRY_PERIOD_KEYS = ("country_code", "period")


def refresh_weather_retail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the retail index and weather marts from landed responses, and return the latter."""
    return _MartRefresh(spark, data_dir, warehouse_dir).run(
        marts.RETAIL_INDEX, marts.WEATHER_RETAIL
    )


def refresh_consumer_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh both consumer marts from landed responses, and return the behavior mart."""
    refresh = _MartRefresh(spark, data_dir, warehouse_dir)
    return refresh.run(marts.CONSUMER_TRENDS, marts.CONSUMER_BEHAVIOR)


def refresh_nicotine_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the nicotine mart from both countries' landed cubes, and return it."""
    return _MartRefresh(spark, data_dir, warehouse_dir).run(marts.NICOTINE_PROFILES)


def refresh_search_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh both search marts from landed frames, and return the weekly mart."""
    return _MartRefresh(spark, data_dir, warehouse_dir).run(
        marts.SEARCH_REGIONAL, marts.SEARCH_WEEKLY
    )


def refresh_all_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh all seven marts from landed input, and return the row count of each."""
    refresh = _MartRefresh(spark, data_dir, warehouse_dir)
    refresh.run(*marts.MARTS)
    return union_sources(
        refresh.warehouse.read(mart.name).selectExpr(
            f"'{mart.name}' AS mart", "count(*) row_count"
        )
        for mart in marts.MARTS
    )


class _MartRefresh:
    """Loads the upstream raw tables for a set of marts, then builds the marts."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse_dir: str | None):
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._spark = spark
        self._data_dir = data_dir

    def run(self, *wanted: marts.Mart) -> DataFrame:
        """Build and write the marts in the given order, and return the last one."""
        loaders = {
            staging.RETAIL_TRADE: self._retail_trade,
            staging.NATIONAL_RETAIL: self._national_retail,
            staging.WEATHER_DAILY: self._weather,
            staging.BUYING_ONLINE: self._buying_online,
            staging.CONSUMER_CONFIDENCE: self._confidence,
            staging.NICOTINE_DEMOGRAPHICS: self._nicotine,
            staging.SEARCH_WEEKLY: partial(self._search, feeds.search_weekly, "date"),
            staging.SEARCH_REGIONAL: partial(
                self._search, feeds.search_regional, "region"
            ),
        }
        models = [
            model for model in loaders if any(model in mart.inputs for mart in wanted)
        ]
        raw_dfs = run_concurrently(self._spark, (loaders[model] for model in models))
        model_dfs = {
            model: model.clean(raw_df)
            for model, raw_df in zip(models, raw_dfs, strict=True)
        }
        for mart in wanted:
            model_dfs[mart] = mart.store(
                self.warehouse, *(model_dfs[model] for model in mart.inputs)
            )
        return wanted[-1].in_order(model_dfs[wanted[-1]])

    def _retail_trade(self) -> DataFrame:
        feed = feeds.retail_trade(read_bulk_series(self._spark, self._data_dir))
        return self._store_latest(feed, _COUNTRY_PERIOD_KEYS, "index_value")

    def _national_retail(self) -> DataFrame:
        feed = feeds.national_retail(self._read("landed_documents"))
        normalized_df = feed.rows.withColumn("period", normalize_period("period"))
        return self._store_latest(
            replace(feed, rows=normalized_df), _COUNTRY_PERIOD_KEYS, "index_value"
        )

    def _weather(self) -> DataFrame:
        feed = feeds.weather_daily(self._read("landed_documents"), self._read("cities"))
        return self._store_latest(feed, ["city", "date"], *feed.provenance)

    def _buying_online(self) -> DataFrame:
        feed = feeds.buying_online(self._read("landed_documents"))
        raw_df = self._store_latest(
            feed, ["vintage", *_COUNTRY_PERIOD_KEYS], "pct_value"
        )
        padded_year = F.lpad("period", 4, "0")
        return raw_df.withColumns(
            {"survey": F.lit("buying_online"), "period": padded_year}
        )

    def _confidence(self) -> DataFrame:
        feed = feeds.consumer_confidence(self._read("landed_documents"))
        raw_df = self._store_latest(feed, _COUNTRY_PERIOD_KEYS, "pct_value")
        return raw_df.withColumn("survey", F.lit("confidence"))

    def _nicotine(self) -> DataFrame:
        documents_df = self._read("landed_documents")
        keys = ["year", "age_group", "gender", "product"]
        country_feeds = feeds.nicotine_sweden(documents_df), feeds.nicotine_norway(
            documents_df
        )
        return union_sources(
            self._store_latest(feed, keys, "pct_users") for feed in country_feeds
        )

    def _search(
        self, build_feed: Callable[[DataFrame], feeds.Feed], label: str
    ) -> DataFrame:
        feed = build_feed(self._read("search_frames"))
        return self._store_latest(
            feed, ["country_code", "keyword", label], "search_interest"
        )

    def _read(self, table: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)

    def _store_latest(
        self, feed: feeds.Feed, keys: Sequence[str], *tiebreakers: str
    ) -> DataFrame:
        latest_df = keep_latest(feed.rows, keys, ["ingested_at", *tiebreakers])
        return store_feed(replace(feed, rows=latest_df), self.warehouse)

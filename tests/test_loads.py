"""Tests for load jobs and end-to-end refreshes."""

import pytest

from statloom.crosscheck import crosscheck_sql
from statloom.plans import loads
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse
from tests import plain_decoders as plain
from tests.support import (
    assert_rows,
    at,
    make_document,
    run_duckdb,
    read_rows,
    collect_rows,
)

CONFIDENCE_AXES = {
    "indic": ["BS-CSMCI"],
    "s_adj": ["SA"],
    "geo": ["SE"],
    "time": ["2020-01"],
}
ECOMMERCE_SERIES = {"dataset": "isoc_ec_eseln2", "geo": "SE"}


@pytest.fixture(scope="module")
def decoded(rough_dir):
    return plain.decode(read_rows(rough_dir, "landed_documents"))


@pytest.fixture(scope="module")
def loaded(spark, rough_dir, tmp_path_factory):
    """Return a warehouse populated by running all load jobs."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    loads.run_all_loads(spark, rough_dir, warehouse.root.path, strict=True)
    return warehouse


def rows_to_dicts(rows, *columns):
    return [dict(zip(columns, row, strict=True)) for row in rows]


def get_latest_rows(rows, value_col, keys=("country_code", "period")):
    sorted_rows = sorted(
        rows, key=lambda r: (r["ingested_at"], r[value_col] is not None, r[value_col])
    )
    return list({tuple(row[key] for key in keys): row for row in sorted_rows}.values())


def read_latest_downloads(data_dir):
    downloads = run_duckdb(data_dir, crosscheck_sql("load_retail_trade")).drop_columns(
        "freq"
    )
    return get_latest_rows(downloads.to_pylist(), "index_value")


@pytest.mark.parametrize(
    "feed",
    [
        plain.buying_online,
        plain.consumer_confidence,
        plain.confidence_norway,
        plain.national_retail,
        plain.nicotine_sweden,
        plain.nicotine_norway,
    ],
)
def test_load_matches_reference(loaded, decoded, feed):
    expected = list(feed(decoded))
    assert expected
    assert_rows(loaded.read(f"raw_{feed.__name__}"), expected)


def test_weather_load_and_rejects_match_reference(loaded, decoded, rough_dir):
    cities = read_rows(rough_dir, "cities")
    assert_rows(loaded.read("raw_weather_daily"), plain.weather_daily(decoded, cities))
    known_cities = {row["city"] for row in cities}
    assert_rows(
        loaded.read("raw_weather_daily_rejects").select("doc_id", "reason"),
        [
            (doc["doc_id"], "unknown_city" if "content" in doc else doc["status"])
            for doc in decoded
            if doc["kind"] == "daily"
            and not ("content" in doc and doc["subject"] in known_cities)
        ],
    )


def test_load_report_matches_stored_tables(loaded):
    expected = []
    for load_job, table_name in loads.LOADS.items():
        ingestion_times = collect_rows(loaded.read(table_name).select("ingested_at"))
        expected.append(
            (load_job.__name__, len(ingestion_times), *max(ingestion_times), None)
        )
    assert_rows(loaded.read(loads.LOAD_REPORT), expected)


def test_rows_are_counted_per_vintage_and_in_total(loaded, decoded):
    vintages = "isoc_ec_ibuy", "isoc_ec_ib20"
    counts = {
        vintage: len(list(plain.buying_online(decoded, [vintage])))
        for vintage in vintages
    }
    assert_rows(
        loaded.read("raw_buying_online_counts").select("vintage", "n_rows"),
        [*counts.items(), (None, sum(counts.values()))],
    )


def test_weather_load_cuts_off_at_fetch_date_in_utc_plus_one(spark, tables):
    days = ["2013-12-31", "2014-01-01", "2025-02-30", "2025-07-01", "2025-07-02"]
    body = {
        "daily": {"time": days, "weathercode": [0, 1, 2, 3, None], "sunshine": [0] * 5}
    }
    data_dir = tables(
        cities=[{"city": "Oslo", "country_code": "NO"}],
        landed_documents=[
            make_document(
                1, "daily", body, subject="Oslo", fetched_at=at("2025-07-01 22:59:59")
            ),
            make_document(
                2, "daily", body, subject="Oslo", fetched_at=at("2025-07-01 23:00:00")
            ),
        ],
    )
    result_df = loads.load_weather_daily(spark, data_dir).select(
        "date", "weathercode", "snowfall_sum"
    )
    common_rows = [("2014-01-01", 1, None), ("2025-07-01", 3, None)]
    assert_rows(result_df, [*common_rows, *common_rows, ("2025-07-02", None, None)])


def test_document_joins_handle_skewed_keys(spark, rough_dir, decoded, as_if_large):
    cities = read_rows(rough_dir, "cities")
    assert_rows(
        loads.load_weather_daily(spark, rough_dir), plain.weather_daily(decoded, cities)
    )
    assert_rows(
        loads.load_national_retail(spark, rough_dir), plain.national_retail(decoded)
    )


def test_failed_fetch_preserves_existing_table(spark, tables, warehouse):
    warehouse.replace("raw_consumer_confidence", spark.range(3))
    data_dir = tables(
        landed_documents=[make_document(1, "sparse", {"error": True}, "ei_bsco_m")]
    )
    assert (
        loads.load_consumer_confidence(spark, data_dir, warehouse.root.path).count()
        == 3
    )
    rejects_df = warehouse.read("raw_consumer_confidence_rejects")
    assert_rows(rejects_df.select("doc_id", "reason"), [(1, "wrong_shape")])


def test_empty_download_overwrites_existing_table(spark, tables, warehouse):
    warehouse.replace("raw_ecommerce", spark.range(3))
    result_df = loads.load_ecommerce(spark, tables(bulk_series=[]), warehouse.root.path)
    assert result_df.count() == 0 and "pct_value" in result_df.columns


def test_later_download_can_add_period_column(spark, tables):
    tables(bulk_series=[{**ECOMMERCE_SERIES, "p2024": 1.0}])
    data_dir = tables(bulk_series=[{**ECOMMERCE_SERIES, "p2024": 2.0, "p2031_07": 0.0}])
    result_df = loads.load_ecommerce(spark, data_dir).select("period", "pct_value")
    assert_rows(result_df, [("2024", 1.0), ("2024", 2.0), ("2031-07", 0.0)])


def test_unknown_load_name_raises(spark, small_dir):
    with pytest.raises(ValueError, match="load_nothing"):
        loads.run_all_loads(spark, small_dir, only=["load_nothing"])


def test_response_file_load_matches_landed_document_load(
    spark, rough_dir, loaded, warehouse
):
    measures = {
        "buying_online": "pct_value",
        "consumer_confidence": "pct_value",
        "national_retail": "index_value",
        "confidence_norway": "confidence_value",
        "nicotine_sweden": "pct_users",
        "nicotine_norway": "pct_users",
        "weather_daily": "temperature_2m_mean",
    }
    report_df = loads.load_response_files(spark, rough_dir, warehouse.root.path)
    expected = []
    for feed, measure in measures.items():
        expected_table = loaded.read(f"raw_{feed}").toArrow()
        assert_rows(warehouse.read(f"raw_{feed}"), expected_table)
        aggregations = [([], "count_all"), (measure, "sum"), ("ingested_at", "max")]
        by_country = expected_table.group_by("country_code").aggregate(aggregations)
        expected += [(f"load_{feed}", *row) for row in collect_rows(by_country)]
    assert_rows(report_df, expected)
    reject_dfs = (wh.read("raw_weather_daily_rejects") for wh in (warehouse, loaded))
    assert_rows(*(df.filter("reason <> 'empty'").toArrow() for df in reject_dfs))

"""Tests for the command-line interface."""

import pytest

from statloom.cli import main
from statloom.jobs import JOBS
from tests.support import assert_rows, at, make_document


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("statloom.cli.build_session", lambda _name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_is_saved_under_job_name(
    small_dir, warehouse, capsys
):
    path_args = ["--data", small_dir, "--warehouse", warehouse.root.path]
    assert main(["search_top_regions", *path_args, "--n", "1"]) == 0
    assert_rows(
        warehouse.read("search_top_regions").select("region_rank").distinct(), [(1,)]
    )
    assert "region_rank" in capsys.readouterr().out


def test_naive_timestamps_are_parsed_as_utc(tables, warehouse):
    ingestion_times = {
        "before": at("2024-02-29 23:59"),
        "after": at("2024-03-01 00:00"),
    }
    rows = [
        {"city": city, "date": "2020-01-01", "ingested_at": ingestion_times[city]}
        for city in ingestion_times
    ]
    path_args = [
        "--data",
        tables(weather_daily=rows),
        "--warehouse",
        warehouse.root.path,
    ]
    assert main(["refresh_weather_months", *path_args, "--since", "2024-03-01"]) == 0
    months_df = warehouse.read("weather_city_months").select("city", "refreshed")
    assert_rows(months_df, [("before", False), ("after", True)])


def test_weather_load_accepts_custom_date_range(tables, warehouse):
    body = {"daily": {"time": ["2009-12-31", "2010-01-01", "2010-01-02", "2010-01-03"]}}
    documents = [make_document(1, "daily", body, subject="Oslo")]
    data_dir = tables(cities=[{"city": "Oslo"}], landed_documents=documents)
    path_args = ["--data", data_dir, "--warehouse", warehouse.root.path]
    assert (
        main(
            ["load_weather_daily", *path_args, "--start=2010-01-01", "--end=2010-01-02"]
        )
        == 0
    )
    dates_df = warehouse.read("raw_weather_daily").select("date")
    assert_rows(dates_df, [("2010-01-01",), ("2010-01-02",)])


def test_failed_load_returns_nonzero_exit_code(tmp_path, warehouse_dir):
    path_args = ["--data", str(tmp_path), "--warehouse", warehouse_dir]
    options = ["--only", "load_ecommerce", "load_search_weekly", "--strict"]
    assert main(["run_all_loads", *path_args, *options]) == 1


def test_job_that_writes_tables_requires_warehouse(small_dir, caplog):
    assert main(["mart_retail_index", "--data", small_dir]) == 2
    assert "give --warehouse" in caplog.text

"""Tests for building staging views and marts."""

import pytest

from statloom.plans import marts, staging
from tests.support import NAN, assert_rows, collect_rows

HEADLINE_SERIES = {
    "indic_bt": "VOL_SLS",
    "nace_r2": "G47",
    "s_adj": "NSA",
    "unit": "I15",
}


def make_national_row(period, value, country="SE"):
    return {
        "country_code": country,
        "period": period,
        "index_value": value,
        "source": "SCB",
    }


def make_eurostat_row(period, value, **overrides):
    return {
        **HEADLINE_SERIES,
        **overrides,
        "country_code": "SE",
        "period": period,
        "index_value": value,
    }


def make_survey_row(survey, period, value):
    return {
        "survey": survey,
        "country_code": "SE",
        "period": period,
        "pct_value": value,
    }


def test_new_raw_rows_appear_in_view_but_not_in_materialized_mart(spark, tables):
    data_dir = tables(
        national_retail=[make_national_row("2020M01", 1.0)], retail_trade=[]
    )
    staging.stg_national_retail(spark, data_dir)
    marts.mart_retail_index(spark, data_dir)
    tables(national_retail=[make_national_row("2020M02", 2.0)])
    assert spark.table("stg_national_retail").count() == 2
    assert spark.table("mart_retail_index").count() == 1


def test_rows_with_malformed_period_are_rejected_and_logged(spark, tables, caplog):
    periods = ["2020-Q1", "", "2020", None]
    rows = [
        *(make_national_row(period, 1.0) for period in periods),
        make_national_row("n/a", 1.0, "DE"),
    ]
    staging_df = staging.stg_national_retail(spark, tables(national_retail=rows))
    assert_rows(
        staging_df.select("period", "year", "month"),
        [("2020", 2020, 20), (None, None, None)],
    )
    assert_rows(
        spark.table("stg_national_retail_rejects").select("period"),
        [("2020-Q1",), ("",)],
    )
    assert "stg_national_retail: rejected 2 rows" in caplog.text


def test_retail_index_is_sorted_and_prefers_national_data_with_eurostat_fallback(
    spark, tables
):
    data_dir = tables(
        national_retail=[
            make_national_row("2020M03", 101.0),
            make_national_row("2020M02", NAN),
            make_national_row("2013-12", 90.0),
            make_national_row("2021-01", 95.0, "DK"),
        ],
        retail_trade=[
            make_eurostat_row("2020-03", 99.0),
            make_eurostat_row("2020-02", 98.0),
            make_eurostat_row("2020-01", 97.0, unit="I21"),
        ],
    )
    assert collect_rows(marts.mart_retail_index(spark, data_dir)) == [
        ("DK", "Denmark", "2021-01", 2021, 1, 95.0, "SCB"),
        ("SE", "Sweden", "2020-02", 2020, 2, 98.0, "Eurostat"),
        ("SE", "Sweden", "2020-03", 2020, 3, 101.0, "SCB"),
    ]


def test_online_buying_before_2014_yields_one_row_with_null_month(spark, tables):
    shares = [
        make_survey_row("buying_online", "2013", 70.0),
        make_survey_row("buying_online", "2013", 80.0),
    ]
    data_dir = tables(
        consumer_surveys=[*shares, make_survey_row("confidence", "2013-05", 1.0)]
    )
    expected = [("SE", "Sweden", 2013, None, None, None, 75.0)]
    assert collect_rows(marts.mart_consumer_behavior(spark, data_dir)) == expected

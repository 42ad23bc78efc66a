"""Test query plan properties that affect performance on large inputs."""

import re

import pytest

from statloom.jobs import JOBS
from statloom.plans import feeds
from statloom.sources.tables import read_table
from tests.support import physical_plan


def get_job_plan(spark, data_dir, job):
    return physical_plan(JOBS[job](spark, data_dir))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("decode_")])
def test_response_bodies_are_parsed_once_in_jvm_without_shuffle(
    spark, small_dir, as_if_large, job
):
    plan = get_job_plan(spark, small_dir, job)
    assert plan.count("parseJson(concat(") == 1
    assert "EqualTo(kind," in plan
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("unpivot_bulk_periods", 0),
        ("area_retail_index", 1),
        ("retail_index_spliced", 2),
        ("retail_coverage_gaps", 2),
        ("retail_growth_rates", 2),
        ("retail_seasonal_adjustment", 2),
        ("retail_revision_history", 2),
        ("confidence_with_fallback", 2),
        ("weather_gap_fill", 2),
        ("search_top_regions", 2),
    ],
)
def test_reports_have_expected_shuffle_count_and_no_joins(
    spark, small_dir, job, n_shuffles
):
    plan = get_job_plan(spark, small_dir, job)
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    assert "Join" not in plan and "SinglePartition" not in plan


def test_response_bodies_are_not_shuffled_and_only_finnish_retail_needs_join(
    spark, small_dir, as_if_large
):
    documents_df, cities_df = (
        read_table(spark, small_dir, t) for t in ("landed_documents", "cities")
    )
    retail = feeds.national_retail(documents_df)
    weather = feeds.weather_daily(documents_df, cities_df)
    join_input_columns = set()
    nodes = [df._jdf.queryExecution().sparkPlan() for df in (retail.rows, weather.rows)]
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes += children
        if "Join" in node.nodeName():
            join_input_columns.update(
                *(child.schema().fieldNames() for child in children)
            )
    assert {"cell_value", "date"} <= join_input_columns and not {
        "body",
        "content",
    } & join_input_columns
    assert "Join" not in physical_plan(retail.rows.filter("country_code <> 'FI'"))


def test_latest_weather_uses_hash_aggregate_instead_of_sort(spark, small_dir):
    plan = get_job_plan(spark, small_dir, "area_weather_retail")
    assert "HashAggregate(keys=[city" in plan and "SortAggregate(key=[city" not in plan
    assert plan.count("GreaterThanOrEqual(period,2014)") == 2


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_job_plan(spark, small_dir, "search_rising_terms"),
    )


def test_file_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_job_plan(spark, small_dir, "area_weather_retail")
    assert "GreaterThanOrEqual(date,2014)" in plan and "EqualTo(nace_r2,G47)" in plan
    assert "snowfall_sum" not in plan and "latitude" not in plan
    assert "In(country_code, [DK,FI,NO,SE])" in get_job_plan(
        spark, small_dir, "stg_retail_trade"
    )

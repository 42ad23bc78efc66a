"""Tests comparing sketches and regressions against exact counts and NumPy."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from statloom.analysis import confidence, search, weather
from statloom.crosscheck import crosscheck_sql
from tests.support import (
    assert_rows,
    run_duckdb,
    make_national_series,
    format_period,
    collect_rows,
)


@pytest.fixture
def listed_terms(tables):
    """Write several files of terms far exceeding sketch capacity; return the path and valid rows."""
    rng, valid_rows = random.Random(3), []
    for _ in range(3):
        terms = [f"Rare {rng.randrange(30_000)}" for _ in range(12_000)]
        terms += [f"TERM Å{int(rng.paretovariate(0.6))}" for _ in range(8_000)]
        rng.shuffle(terms)
        rows = [
            ("SE", rng.choice(["2025-01-05", "2025-02-02"]), term) for term in terms
        ]
        rows += [("NO", "2025-01-05", "å"), ("NO", "2025-01-05", "Å")]
        valid_rows += [
            (country, week[:7], term.lower()) for country, week, term in rows
        ]
        rows += [
            ("DE", "2025-01-05", "x"),
            ("SE", "2025-W07", "x"),
            ("DK", "2025-01-05", ""),
        ]
        columns = ("country_code", "week", "term")
        data_dir = tables(
            search_top_terms=[dict(zip(columns, row, strict=True)) for row in rows]
        )
    return data_dir, valid_rows


def test_approx_distinct_counts_are_within_five_percent(spark, listed_terms):
    data_dir, valid_rows = listed_terms
    groups = defaultdict(list)
    for country, month, term in valid_rows:
        groups[country, month].append(term)
        groups[country, "all"].append(term)
    actual = collect_rows(search.approx_distinct_terms(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for country, month, n_rows, estimate in actual:
        assert n_rows == len(groups[country, month])
        assert estimate == pytest.approx(len(set(groups[country, month])), rel=0.05)


def test_approx_frequent_terms_are_within_error_bounds(spark, listed_terms):
    data_dir, valid_rows = listed_terms
    totals = Counter(country for country, _, _ in valid_rows)
    counts = Counter((country, term) for country, _, term in valid_rows)
    actual = collect_rows(search.approx_frequent_terms(spark, data_dir))
    frequent_keys = {key for key, n in counts.items() if n >= 0.01 * totals[key[0]]}
    assert len(frequent_keys) > 5 and frequent_keys <= {row[:2] for row in actual}
    for country, term, estimate, n_rows in actual:
        assert n_rows == totals[country]
        assert counts[country, term] >= 0.005 * n_rows
        assert abs(estimate - counts[country, term]) <= 0.001 * n_rows


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, rough_dir
):
    groups = defaultdict(list)
    for row in run_duckdb(rough_dir, crosscheck_sql("current_weather")).to_pylist():
        for measure in weather.SCREENED_MEASURES:
            if row[measure] is not None:
                groups[row["country_code"], row["date"].month, measure].append(
                    row[measure]
                )
    actual = collect_rows(weather.approx_weather_quantiles(spark, rough_dir))
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for country, month, measure, n_values, *estimates in actual:
        values = np.array(groups[country, month, measure])
        assert n_values == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_weather_sensitivity_matches_least_squares_fit(spark, rough_dir):
    panel = collect_rows(run_duckdb(rough_dir, crosscheck_sql("area_weather_retail")))
    complete_cases = {
        (area, month): values for area, month, _, *values in panel if None not in values
    }
    samples_by_area = {area: [] for area, *_ in panel}
    for (area, month), (temp, rain, index) in complete_cases.items():
        prior_year = complete_cases.get((area, f"{int(month[:4]) - 1}{month[4:]}"))
        if prior_year and prior_year[2]:
            yoy_growth = 100 * (index / prior_year[2] - 1)
            samples_by_area[area].append(
                (1, temp - prior_year[0], rain - prior_year[1], yoy_growth)
            )

    def fit_ols(samples):
        if len(samples) < 12:
            return [None] * 3
        return np.linalg.lstsq(np.array(samples)[:, :3], np.array(samples)[:, 3])[
            0
        ].tolist()

    expected = [
        (area, len(samples), *fit_ols(samples))
        for area, samples in samples_by_area.items()
    ]
    assert any(row[2] is not None for row in expected)
    assert_rows(weather.weather_retail_sensitivity(spark, rough_dir), expected)


def test_constant_or_collinear_predictors_yield_null_coefficients(spark, tables):
    rain_fns = {"alike": lambda n: 0.3 * n * n, "constant": lambda n: 0.1 * n}
    weather_rows = [
        {
            "city": area,
            "date": f"{format_period(2020 * 12 + n)}-01",
            "temperature_2m_mean": 0.1 * n * n,
            "precipitation_sum": rain_fns[area](n),
        }
        for area in rain_fns
        for n in range(30)
    ]
    retail_rows = [
        row
        for area in rain_fns
        for row in make_national_series(area, 2020, range(90, 120))
    ]
    data_dir = tables(
        weather_daily=weather_rows,
        cities=[{"city": area, "area_code": area} for area in rain_fns],
        national_retail=retail_rows,
        retail_trade=[],
    )
    coefficients_df = weather.weather_retail_sensitivity(spark, data_dir)
    assert_rows(coefficients_df, [(area, 18, None, None, None) for area in rain_fns])


def test_constant_confidence_yields_null_correlation_and_z_score(spark, tables):
    base_row = {"survey": "confidence", "country_code": "SE", "pct_value": 0.1}
    data_dir = tables(
        consumer_surveys=[
            {**base_row, "period": format_period(2020 * 12 + n)} for n in range(24)
        ],
        national_retail=make_national_series("SE", 2020, range(90, 114)),
        retail_trade=[],
    )
    lags_df = confidence.confidence_retail_lead_lag(spark, data_dir)
    assert_rows(lags_df, [("SE", lag, 12, None) for lag in range(7)])
    z_scores_df = confidence.confidence_with_fallback(spark, data_dir).select("z_score")
    assert collect_rows(z_scores_df) == [(None,)] * 24

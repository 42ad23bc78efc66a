"""Test the models against reference solutions, synthetic data and held-out months."""

import calendar
import itertools
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from statloom.crosscheck import crosscheck_sql
from statloom.models.climates import cluster_city_climates
from statloom.models.country_temperature import balance_country_temperature
from statloom.models.forecast import forecast_retail_index
from statloom.models.keyword_scales import calibrate_search_keywords
from statloom.models.nowcast import nowcast_retail_index
from statloom.models.online_share import disaggregate_online_share
from statloom.models.weather_codes import impute_weather_codes
from tests.support import (
    NAN,
    assert_rows,
    run_duckdb,
    make_national_series,
    format_period,
    read_rows,
    collect_rows,
)

LOG_SEASONAL_FACTORS = np.log(
    [0.88, 0.85, 0.95, 0.97, 1.02, 1.04, 1.02, 1.01, 0.98, 1.0, 1.04, 1.24]
)
HEADLINE_SERIES = {
    "indic_bt": "VOL_SLS",
    "nace_r2": "G47",
    "s_adj": "NSA",
    "unit": "I15",
}


def current_weather(data_dir):
    return run_duckdb(data_dir, crosscheck_sql("current_weather")).to_pylist()


def read_national_values(data_dir):
    latest_rows = run_duckdb(data_dir, crosscheck_sql("current_figures")).to_pylist()
    national_rows = [row for row in latest_rows if row["origin"] == "national"]
    return {(row["country_code"], row["period"]): row["value"] for row in national_rows}


def make_log_series(seed, n_years=14, noise=0.005):
    """Return a synthetic log-scale index with trend, seasonality and noise."""
    months = np.arange(12 * n_years)
    jitter = np.random.default_rng(seed).normal(0, noise, len(months))
    return (
        np.log(100) + 0.002 * months + np.tile(LOG_SEASONAL_FACTORS, n_years) + jitter
    )


def write_retail_tables(tables, national_logs, eurostat_logs):
    """Write the national and Eurostat retail tables from per-country log series starting in 2012."""

    def build_rows(log_series, **extra_columns):
        return [
            {
                "country_code": code,
                "period": format_period(month_index),
                "index_value": value,
                **extra_columns,
            }
            for code, series in log_series.items()
            for month_index, value in enumerate(np.exp(series), start=2012 * 12)
        ]

    national = build_rows(national_logs, source="SCB")
    eurostat = build_rows(eurostat_logs, **HEADLINE_SERIES)
    return tables(national_retail=national, retail_trade=eurostat)


@pytest.mark.parametrize("is_large", [False, True])
def test_keyword_scales_average_over_all_frame_and_link_pairs(
    spark, rough_dir, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    timeframes = {
        f["frame_id"]: f["timeframe"] for f in read_rows(rough_dir, "search_frames")
    }
    frames = defaultdict(Counter)
    for row in run_duckdb(
        rough_dir, crosscheck_sql("unpivot_search_frames")
    ).to_pylist():
        if row["kind"] == "weekly" and row["keyword"] is not None:
            key = row["country_code"], timeframes[row["frame_id"]], row["keyword"]
            frames[row["frame_id"]][key] += row["search_interest"] or 0
    frames = [+totals for totals in frames.values()]
    calibrated = {
        key: (0, 1.0) for totals in frames for key in totals if key[2] == "ZYN"
    }
    for hops in range(len(frames)):
        estimates = defaultdict(list)
        for totals in frames:
            for link, key in itertools.permutations(totals, 2):
                if (
                    key not in calibrated
                    and link in calibrated
                    and calibrated[link][0] == hops
                ):
                    estimates[key].append(
                        calibrated[link][1] * totals[key] / totals[link]
                    )
        calibrated |= {
            key: (hops + 1, mean(volumes)) for key, volumes in estimates.items()
        }

    expected = [
        (*key, *calibrated.get(key, (None, None))) for key in set().union(*frames)
    ]
    assert {None, 3} <= {row[3] for row in expected}
    assert_rows(calibrate_search_keywords(spark, rough_dir), expected)


def test_balanced_temperatures_match_penalised_least_squares_fit(
    spark, rough_dir, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    readings = defaultdict(lambda: defaultdict(list))
    for day in current_weather(rough_dir):
        if day["temperature_2m_mean"] is not None:
            city_month = day["city"], f"{day['date']:%Y-%m}"
            readings[day["country_code"]][city_month].append(day["temperature_2m_mean"])
    expected = []
    for country, daily_temps in readings.items():
        observed = {
            key: mean(temps) for key, temps in daily_temps.items() if len(temps) >= 20
        }
        cities, months = Counter(key[0] for key in observed), Counter(
            key[1] for key in observed
        )
        equations = [*observed, *((city,) for city in cities)]
        design = [
            [float(name in equation) for name in [*months, *cities]]
            for equation in equations
        ]
        solution = np.linalg.lstsq(design, [*observed.values()] + [0] * len(cities))[
            0
        ].tolist()
        expected += [
            (country, *month, level) for month, level in zip(months.items(), solution)
        ]
    assert_rows(balance_country_temperature(spark, rough_dir), expected)


def test_monthly_share_is_smoothest_series_matching_annual_means(spark, tables):
    shares = {
        "one": {2020: 5.0},
        "gaps": {2010: 9.0, 2011: 70.0, 2014: 0.0, 2015: 99.0, 2017: 3.0},
    }
    rows = [
        {
            "survey": "buying_online",
            "country_code": code,
            "period": str(year),
            "pct_value": value,
        }
        for code, annual_shares in shares.items()
        for year, share in annual_shares.items()
        for value in (share - 1, share + 1, NAN)
    ]
    expected = []
    for code, annual_shares in shares.items():
        years = np.repeat(np.arange(min(annual_shares), max(annual_shares) + 1), 12)
        diff_matrix = np.diff(np.eye(len(years)), axis=0)
        mean_matrix = np.array([years == year for year in annual_shares]) / 12
        system = np.block(
            [
                [diff_matrix.T @ diff_matrix, mean_matrix.T],
                [mean_matrix, np.zeros((len(annual_shares),) * 2)],
            ]
        )
        solution = np.linalg.solve(
            system, [0] * len(years) + [*annual_shares.values()]
        ).tolist()
        for n, year in enumerate(years.tolist()):
            expected.append(
                (code, year, n % 12 + 1, annual_shares.get(year), solution[n])
            )
    invalid_rows = [{**rows[0], "period": "2021-Q1"}, {**rows[0], "country_code": None}]
    assert_rows(
        disaggregate_online_share(spark, tables(consumer_surveys=rows + invalid_rows)),
        expected,
    )


def test_forecasts_beat_prior_year_mean_and_seasonal_naive_baselines(spark, sample_dir):
    actuals = read_national_values(sample_dir)
    errors = []
    for code, month, actual, forecast in collect_rows(
        forecast_retail_index(spark, sample_dir)
    ):
        assert actual == actuals.get((code, month))
        last_year = [
            actuals.get((code, format_period(2024 * 12 + n))) for n in range(12)
        ]
        if actual and (year_ago := last_year[int(month[5:]) - 1]):
            errors.append(
                np.array([forecast, mean(filter(None, last_year)), year_ago]) - actual
            )
    model_mae, mean_mae, naive_mae = np.abs(errors).mean(axis=0)
    assert (
        len(errors) > 500
        and model_mae < 0.5 * mean_mae
        and model_mae < 0.85 * naive_mae
    )


def test_forecasts_are_finite_and_ignore_forecast_year_data(spark, tables):
    history = np.exp(make_log_series(1, n_years=3)).tolist()
    rows = [
        *make_national_series("seen", 2022, history),
        *make_national_series("tempted", 2022, history + [999.0] * 12),
        *make_national_series("zeros", 2023, [0.0] * 23 + [-12.0]),
        *make_national_series("infinite", 2023, [float("inf")] * 24),
        *make_national_series("januaries", 2001, ([100.0] + [None] * 11) * 24),
        *make_national_series("short", 2023, history[:23]),
        *make_national_series("ended", 2021, history),
    ]
    forecasts = defaultdict(list)
    data_dir = tables(national_retail=rows)
    for code, _, _, value in sorted(
        collect_rows(forecast_retail_index(spark, data_dir))
    ):
        forecasts[code].append(value)
    assert set(forecasts) == {"seen", "tempted", "zeros", "infinite", "januaries"}
    assert all(
        len(values) == 12 and np.isfinite(values).all() for values in forecasts.values()
    )
    assert forecasts["seen"] == forecasts["tempted"]


def test_nowcasts_beat_seasonal_naive_baseline_without_lookahead(
    spark, sample_dir, tables
):
    actuals = read_national_values(sample_dir)
    nowcasts = sorted(collect_rows(nowcast_retail_index(spark, sample_dir)))
    assert [row[:4] for row in nowcasts] == sorted(
        (code, f"2025{month[4:]}", value, actuals.get((code, f"2025{month[4:]}")))
        for (code, month), value in actuals.items()
        if month.startswith("2024")
    )
    year_ago, actual, predicted = np.array(
        [row[2:] for row in nowcasts if row[3] is not None]
    ).T
    assert np.abs(predicted - actual).mean() < 0.65 * np.abs(year_ago - actual).mean()

    retail = read_rows(sample_dir, "national_retail")
    for row in retail:
        if row["index_value"] and (row["period"] or "").replace("M", "-") >= "2025-06":
            row["index_value"] *= 1.3
    unchanged_names = "consumer_surveys", "weather_daily", "cities"
    other_tables = {name: read_rows(sample_dir, name) for name in unchanged_names}
    perturbed = sorted(
        collect_rows(
            nowcast_retail_index(spark, tables(national_retail=retail, **other_tables))
        )
    )
    changed_months = {
        old[1]
        for old, new in zip(nowcasts, perturbed, strict=True)
        if abs(old[4] - new[4]) > 1e-9
    }
    assert min(changed_months) == "2025-07"


def test_nowcast_falls_back_to_prior_year_without_history_or_features(spark, tables):
    retail = make_national_series("SE", 2024, [100.0, 0.0])
    data_dir = tables(
        national_retail=retail, consumer_surveys=[], weather_daily=[], cities=[]
    )
    expected = [
        ("SE", "2025-01", 100.0, None, 100.0),
        ("SE", "2025-02", 0.0, None, 0.0),
    ]
    assert_rows(nowcast_retail_index(spark, data_dir), expected)


def test_weather_code_model_trains_on_earlier_years_only(spark, rough_dir, tables):
    days = current_weather(rough_dir)
    days_to_predict = [
        day for day in days if day["date"].year >= 2025 or day["weathercode"] is None
    ]
    label_counts = Counter(
        day["weathercode"] for day in days if day["date"].year < 2025
    )
    del label_counts[None]
    predictions = sorted(collect_rows(impute_weather_codes(spark, rough_dir)))
    passed_through = [
        (day["city"], day["date"], day["weathercode"]) for day in days_to_predict
    ]
    assert [row[:3] for row in predictions] == sorted(passed_through)
    assert {row[3] for row in predictions} <= set(label_counts)
    actual, predicted = np.array(
        [row[2:] for row in predictions if row[2] is not None]
    ).T
    assert (actual == predicted).mean() > (
        actual == label_counts.most_common(1)[0][0]
    ).mean() + 0.35

    raw_rows = read_rows(rough_dir, "weather_daily")
    for row in raw_rows:
        if (row["date"] or "") >= "2025":
            row["weathercode"] = 99
    masked_predictions = sorted(
        collect_rows(impute_weather_codes(spark, tables(weather_daily=raw_rows[::-1])))
    )
    assert [row[3] for row in masked_predictions] == [row[3] for row in predictions]


def test_weather_code_model_predicts_rarest_of_over_100_classes(spark, tables):
    def make_row(city, year, code, precipitation):
        weather = {"weathercode": code, "precipitation_sum": precipitation}
        return {"city": city, "date": f"{year}-01-01", **weather}

    dry_days = [
        make_row(f"city {code}", year, code, 0.0)
        for code in range(100)
        for year in (2020, 2021)
    ]
    data_dir = tables(
        weather_daily=[
            *dry_days,
            make_row("wet", 2020, 100, 9.0),
            make_row("wet", 2025, None, 9.0),
        ]
    )
    assert_rows(
        impute_weather_codes(spark, data_dir).select("predicted_code"), [(100,)]
    )


def test_each_city_is_assigned_to_nearest_centroid(spark, sample_dir):
    readings = defaultdict(lambda: defaultdict(list))
    for day in current_weather(sample_dir):
        if day["temperature_2m_mean"] is not None:
            readings[day["city"]][day["date"].month].append(day["temperature_2m_mean"])
    assignments = sorted(collect_rows(cluster_city_climates(spark, sample_dir)))
    cities, annual_means, zones, distances = map(
        np.array, zip(*assignments, strict=True)
    )
    assert set(cities) == {
        city for city, months in readings.items() if len(months) == 12
    }

    profiles = np.array(
        [[mean(readings[city][m]) for m in range(1, 13)] for city in cities]
    )
    centroids = np.array([profiles[zones == zone].mean(axis=0) for zone in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert annual_means == pytest.approx(profiles.mean(axis=1))
    assert (zones == centroid_distances.argmin(axis=1)).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)
    assert (np.diff(centroids.mean(axis=1)) > 0).all()


@pytest.mark.parametrize(
    "climates", [[1.0], [1.0] * 40 + [1.1, 1.2, 30.0]], ids=["one", "four"]
)
def test_few_distinct_climates_each_get_their_own_cluster(spark, tables, climates):
    days = [
        {
            "city": f"city {n}",
            "date": f"2020-{month:02d}-01",
            "temperature_2m_mean": temp,
        }
        for n, temp in enumerate(climates)
        for month in range(1, 13)
    ]
    zones_df = cluster_city_climates(spark, tables(weather_daily=days)).drop("city")
    assert_rows(
        zones_df, [(temp, sorted(set(climates)).index(temp), 0.0) for temp in climates]
    )

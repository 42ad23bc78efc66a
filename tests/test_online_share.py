"""Test monthly disaggregation of the online-buying share against a reference solution."""

import numpy as np

from statloom.models.online_share import disaggregate_online_share
from tests.support import assert_rows, physical_plan


def reference_disaggregation(country, shares):
    years = np.repeat(np.arange(min(shares), max(shares) + 1), 12)
    diff_matrix = np.diff(np.eye(len(years)), axis=0)
    mean_matrix = np.array([(years == year) / 12 for year in shares])
    system = np.block(
        [
            [diff_matrix.T @ diff_matrix, mean_matrix.T],
            [mean_matrix, np.zeros((len(shares),) * 2)],
        ]
    )
    solution = np.linalg.solve(system, [*np.zeros(len(years)), *shares.values()])
    return [
        (country, y, n % 12 + 1, shares.get(y), solution[n])
        for n, y in enumerate(years.tolist())
    ]


def test_disaggregation_handles_gaps_and_single_years_without_python_workers(
    spark, tables
):
    shares = {
        "SE": {2010: 40.0, 2011: 47.5, 2015: 44.0, 2016: 70.0, 2018: 71.0},
        "NO": {2012: 55.0, 2013: 50.0},
        "DK": {2020: 80.0},
    }
    survey_rows = [
        {
            "survey": "buying_online",
            "country_code": country,
            "period": str(year),
            "pct_value": share,
        }
        for country, annual_shares in shares.items()
        for year, share in annual_shares.items()
    ]
    monthly_df = disaggregate_online_share(spark, tables(consumer_surveys=survey_rows))
    assert_rows(
        monthly_df,
        [row for item in shares.items() for row in reference_disaggregation(*item)],
    )
    assert "Python" not in physical_plan(monthly_df)

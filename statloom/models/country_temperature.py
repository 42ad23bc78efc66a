"""Monthly country temperatures, adjusted for cities entering or leaving the data.

Each city-month is modelled as the country's level in that month plus a city offset, fitted by least
squares with an L2 penalty on the offsets. Given the levels, a city's offset is the sum of its
residuals divided by their count plus one. Substituting this back leaves one normal equation per
month, to which each city contributes additively. Spark sums the contributions, so the size of the
resulting linear system depends only on the number of months.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.periods import period_of
from statloom.plans.figures import aggregate_monthly_temperatures
from statloom.sources.tables import read_table

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EQUATIONS_SCHEMA = "country_code string, month_no int, other_no int, weight double, target double, n long"
_LEVELS_SCHEMA = "country_code string, month_no int, n_cities long, level_c double"


def balance_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's monthly temperature, correcting for changes in city coverage."""
    city_months = aggregate_monthly_temperatures(
        read_table(spark, data_dir, "weather_daily"), "country_code"
    )
    return estimate_balanced_levels(city_months).select(
        "country_code", period_of(), "n_cities", "level_c"
    )


def estimate_balanced_levels(city_months: DataFrame) -> DataFrame:
    """Solve exactly for ``level_c`` per country and month, given each city's ``avg_temp_c``."""
    return (
        city_months.groupBy("country_code", "city")
        .agg(F.collect_list(F.struct("month_no", "avg_temp_c")).alias("months"))
        .select("country_code", "months.month_no", "months.avg_temp_c")
        .mapInPandas(_build_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("country_code", "month_no", "other_no")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "target", "n")))
        .groupBy("country_code")
        .applyInPandas(_solve_levels, _LEVELS_SCHEMA)
    )


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's contribution to the normal equations of its countries.

    The matrix is symmetric, so only the upper triangle is emitted. Diagonal entries also carry the
    equation's right-hand side and the month's city count.
    """
    for batch in batches:
        for country, cities in batch.groupby("country_code"):
            observed_months = np.concatenate(cities.month_no.values)
            months, month_idx = np.unique(observed_months, return_inverse=True)
            city_idx = np.repeat(np.arange(len(cities)), cities.month_no.map(len))
            indicator, temps = np.zeros((2, len(cities), len(months)))
            indicator[city_idx, month_idx] = 1
            temps[city_idx, month_idx] = np.concatenate(cities.avg_temp_c.values)

            offset_weights = indicator / (indicator.sum(axis=1, keepdims=True) + 1)
            normal_matrix = (
                np.diag(indicator.sum(axis=0)) - offset_weights.T @ indicator
            )
            rhs = temps.sum(axis=0) - offset_weights.T @ temps.sum(axis=1)
            row, column = np.nonzero(np.triu(normal_matrix))
            yield pd.DataFrame(
                {
                    "country_code": country,
                    "month_no": months[row],
                    "other_no": months[column],
                    "weight": normal_matrix[row, column],
                    "target": np.where(row == column, rhs[row], 0),
                    "n": np.where(row == column, indicator.sum(axis=0)[row], 0).astype(
                        "int64"
                    ),
                }
            )


def _solve_levels(entries: pd.DataFrame) -> pd.DataFrame:
    diagonal = entries[entries.month_no == entries.other_no].sort_values("month_no")
    row, column = (
        diagonal.month_no.searchsorted(entries[c]) for c in ("month_no", "other_no")
    )
    normal_matrix = np.zeros((len(diagonal), len(diagonal)))
    normal_matrix[row, column] = normal_matrix[column, row] = entries.weight
    levels = np.linalg.solve(normal_matrix, diagonal.target)
    return diagonal[["country_code", "month_no"]].assign(
        n_cities=diagonal.n, level_c=levels
    )

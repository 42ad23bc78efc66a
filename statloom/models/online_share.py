"""Temporal disaggregation of yearly values to monthly (Boot, Feibes and Lisman, 1967)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.periods import month_of, year_of
from statloom.functions.variants import bind
from statloom.plans.figures import COUNTRY_KEYS, aggregate_online_shares
from statloom.sources.tables import read_table

# Fraction of the year elapsed at each of its eleven month-to-month steps.
_YEAR_FRACTIONS = [step / 12 for step in range(1, 12)]
# Within-year contributions to the difference between two observed years' means: the slope between
# those years (diagonal) and each neighbouring slope (off-diagonal).
_DIAGONAL_WEIGHT = 2 * sum(fraction**2 for fraction in _YEAR_FRACTIONS)
_OFF_DIAGONAL_WEIGHT = sum(fraction * (1 - fraction) for fraction in _YEAR_FRACTIONS)


def disaggregate_online_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's smoothest monthly e-commerce share that preserves the yearly means.

    Missing years are interpolated. Values are not clipped to the range 0 to 100.
    """
    # Cumulative effect of a unit slope change at each step, centred on its mean over the year.
    curvature_sql = "if(step < 12, step * (step + 1) / 24, step - 5.5D) - 143 / 72"
    return (
        aggregate_online_shares(read_table(spark, data_dir, "consumer_surveys"))
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(year, ecommerce_pct AS share))) AS known"
            )
        )
        .select(*COUNTRY_KEYS, F.inline(_build_segments(F.col("known"))))
        .selectExpr("*", "explode(sequence(0, n_months - 1)) AS step")
        .selectExpr("*", "start + step AS month_no")
        .select(
            *COUNTRY_KEYS,
            year_of(),
            month_of(),
            F.expr("if(step < 12, share, NULL) AS yearly_pct"),
            F.expr(
                f"share + before * (step - 5.5D) + (after - before) * ({curvature_sql}) AS monthly_pct"
            ),
        )
    )


def _build_segments(observations: Column) -> Column:
    """Build a segment from each observed year to the next, with the slopes before and after it."""

    def build_segment(slopes: Column, obs: Column, i: Column) -> Column:
        n_years = F.coalesce(F.get(observations, i + 1)["year"] - obs["year"], F.lit(1))
        return F.struct(
            (12 * obs["year"]).alias("start"),
            (12 * n_years).alias("n_months"),
            obs["share"].alias("share"),
            slopes[i].alias("before"),
            slopes[i + 1].alias("after"),
        )

    return bind(
        _solve_slopes(observations),
        lambda slopes: F.transform(
            observations, lambda obs, i: build_segment(slopes, obs, i)
        ),
    )


def _solve_slopes(observations: Column) -> Column:
    """Solve for the slopes around observed years that minimize the squared first differences.

    At the minimum, the slope is constant between two observed years and zero outside the observed
    range. Within an observed year, it changes linearly from the preceding slope to the following
    one. The differences between yearly means then define a tridiagonal system, solved with the
    Thomas algorithm: forward elimination followed by back substitution.
    """

    def pack_coefficients(offset: Column, factor: Column) -> Column:
        return F.array(F.struct(offset.alias("base"), factor.alias("pull")))

    def forward_eliminate(acc: Column, obs: Column) -> Column:
        prev_coeffs = acc[0]
        prev_obs = observations[F.size(acc) - 1]
        steps_between = 12 * (obs["year"] - prev_obs["year"] - 1) + 1
        pivot = (
            steps_between
            + _DIAGONAL_WEIGHT
            - _OFF_DIAGONAL_WEIGHT * prev_coeffs["pull"]
        )
        rhs = (
            obs["share"]
            - prev_obs["share"]
            - _OFF_DIAGONAL_WEIGHT * prev_coeffs["base"]
        )
        return F.concat(
            pack_coefficients(rhs / pivot, _OFF_DIAGONAL_WEIGHT / pivot), acc
        )

    def back_substitute(slopes: Column, coeffs: Column) -> Column:
        return F.concat(F.array(coeffs["base"] - coeffs["pull"] * slopes[0]), slopes)

    zero = F.lit(0.0)
    remaining_obs = F.slice(observations, 2, F.size(observations))
    reversed_coeffs = F.aggregate(
        remaining_obs, pack_coefficients(zero, zero), forward_eliminate
    )
    return F.aggregate(reversed_coeffs, F.array(zero), back_substitute)

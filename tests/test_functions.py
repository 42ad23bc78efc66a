"""Tests for period, date and label expressions."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statloom.functions import labels, periods, rules
from tests.support import at, local_table, collect_rows


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over column ``x`` for each value, in order."""

    def evaluate(expression, values, data_type="string"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        df = local_table(spark, f"x {data_type}", zip(values))
        return [result for (result,) in collect_rows(df.select(column))]

    return evaluate


@pytest.mark.parametrize("ansi", [True, False])
def test_valid_date_accepts_only_strict_iso_calendar_dates(apply, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_dates = [None, "", "2023-02-29", "2024-2-1", "2024", "0000-01-01"]
    invalid_dates += ["2024-02-01\n", "2024-02-01T00"]
    actual = apply(periods.valid_date("x"), ["2024-02-29", *invalid_dates])
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_both_period_formats_parse_to_same_month(apply):
    raw_periods = [
        "2020-03",
        "2020M03",
        "2020m03",
        "2020-13",
        "2020-00",
        "2020",
        "2020-03 ",
        None,
    ]
    assert apply(periods.valid_month("x"), raw_periods) == [24242, 24242] + [None] * 6
    assert apply(periods.period_of("x"), [24242, 11, None], "int") == [
        "2020-03",
        "0000-12",
        None,
    ]


def test_period_year_and_month_use_first_four_and_last_two_characters(apply):
    raw_periods = ["2020-08", "2020", "2020-Q1", "n/a", "", None]
    assert apply(rules.period_year("x"), raw_periods) == [
        2020,
        2020,
        2020,
        None,
        None,
        None,
    ]
    assert apply(rules.period_month("x"), raw_periods) == [
        8,
        20,
        None,
        None,
        None,
        None,
    ]


def test_sunday_week_matches_strftime_over_full_calendar_cycle(apply):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(28 * 366)]
    assert apply(rules.sunday_week("x"), days, "date") == [
        int(f"{day:%U}") for day in days
    ]


def test_local_date_ignores_daylight_saving_time(apply):
    timestamps = [
        at("2025-07-01 22:59:59.9"),
        at("2025-07-01 23:00"),
        at("1969-12-31 22:59:59.5"),
    ]
    actual = apply(periods.local_date("x"), timestamps, "timestamp")
    assert actual == [date(2025, 7, 1), date(2025, 7, 2), date(1969, 12, 31)]


def test_keywords_are_classified_by_exact_match(apply):
    keywords = ["nuuska", "nikotinpåsar", "ZYN", "zyn", "nikotinpa\u030asar", None]
    categories = ["Snus", "Nicotine Pouches", "Nicotine Pouches", None, None, None]
    assert apply(labels.product_category(F.col("x")), keywords) == categories
    search_types = [
        "ZYN Brand" if keyword == "ZYN" else "Category Search" for keyword in keywords
    ]
    assert apply(labels.search_type(F.col("x")), keywords) == search_types


def test_has_codes_handles_special_characters(apply):
    codes = ["it's", "a\\b", "${spark.app.name}", "å\n"]
    assert apply(labels.has_codes(x=codes), [*codes, "ab"]) == [True] * 4 + [False]


def test_recode_unknown_code_returns_default_or_raises_when_strict(apply, spark):
    assert apply(labels.recode(F.col("x"), {"1": "a"}, "b"), ["1", "9", None]) == [
        "a",
        "b",
        "b",
    ]
    assert apply(labels.recode(F.col("x"), {"1": "a"}, strict=True), ["1"]) == ["a"]
    with pytest.raises(PySparkException, match="Unknown code: 9"):
        spark.range(1).select(
            labels.recode(F.lit("9"), {"1": "a"}, strict=True)
        ).collect()

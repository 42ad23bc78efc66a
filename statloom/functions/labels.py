"""Filter and label codes. Matching is sensitive to case, whitespace and Unicode normalization."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom import codes
from statloom.functions import rules

ANY_CODE = None

CodeFilter = str | Collection[str] | Column | None


def has_codes(**wanted: CodeFilter) -> Column:
    """Check that each column matches its filter, as in ``has_codes(geo=["SE"], unit="I15")``.

    A filter is a single code, a collection of codes, a column to compare with, or ``ANY_CODE``.
    """

    def matches(column: str, code_filter: CodeFilter) -> Column:
        if code_filter is ANY_CODE:
            return F.isnotnull(column)
        if isinstance(code_filter, Column):
            return F.col(column) == code_filter
        return F.expr(
            rules.is_one_of(
                column, [code_filter] if isinstance(code_filter, str) else code_filter
            )
        )

    return reduce(
        and_,
        (
            matches(rules.quote_identifier(name), code_filter)
            for name, code_filter in wanted.items()
        ),
    )


def recode(
    code: Column,
    labels: Mapping[str, str],
    default: str | None = None,
    strict: bool = False,
) -> Column:
    """Map ``code`` to its label. Unknown or null codes return ``default``, or raise if strict."""
    label = F.coalesce(*(F.when(code == key, value) for key, value in labels.items()))
    if strict:
        return F.coalesce(
            label, F.raise_error(F.format_string("Unknown code: %s", code))
        )
    return label if default is None else F.coalesce(label, F.lit(default))


def country_name(code: Column, countries: Collection[str] = codes.COUNTRIES) -> Column:
    """Map a code in ``countries`` to its English name; other countries and areas map to null."""
    return recode(
        code, {country: codes.COUNTRY_NAMES[country] for country in countries}
    )


def product_category(keyword: Column) -> Column:
    """Map a search keyword to its nicotine product category, or null if it has none."""
    return recode(keyword, codes.KEYWORD_CATEGORIES)


def search_type(keyword: Column) -> Column:
    """Classify a keyword as a brand or category search. Null counts as a category search."""
    return recode(
        keyword, {codes.BRAND_KEYWORD: "ZYN Brand"}, default="Category Search"
    )


def has_tracked_keyword() -> Column:
    """Check whether a row's ``keyword`` is tracked for its ``country_code``."""
    keywords_by_country = codes.TRACKED_KEYWORDS.items()
    return reduce(
        or_,
        (
            has_codes(country_code=code, keyword=keywords)
            for code, keywords in keywords_by_country
        ),
    )

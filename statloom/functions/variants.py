"""Strictly typed access to JSON through Spark's VARIANT type.

Spark's built-in casts are lenient: they coerce ``"2"`` and ``true`` to numbers, and arrays to
strings. Each ``as_*`` function here returns null unless the JSON value has exactly the requested
type. Nulls propagate, so a parser composed of these functions also validates the document's schema.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_OR_NULL = r"(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_strictly(text: Column) -> Column:
    """Parse ``text`` as a variant, or null unless it is exactly one complete JSON value.

    Spark stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel is only parsed as
    the second element if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.format_string(",%d]", sentinel))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "long") == sentinel, get_path(pair, "$[0]")
        ),
    )


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if missing. JSON ``null`` stays a variant null."""
    return F.try_variant_get(value, path, "variant")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants."""
    return value.try_cast("map<string,variant>")


def as_text(value: Column) -> Column:
    """Cast a JSON string to a Spark string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_texts(value: Column) -> Column:
    """Cast a JSON array containing only strings to an array of strings."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return null_if_any_null(F.when(is_string_array, value.try_cast("array<string>")))


def as_numbers(value: Column) -> Column:
    """Cast a JSON array of numbers and nulls to an array of doubles."""
    is_numeric_array = F.schema_of_variant(value).rlike(f"^ARRAY<{_NUMBER_OR_NULL}>$")
    # A JSON round trip is almost twice as fast as a direct cast, which sets up a cast per element.
    return F.when(is_numeric_array, F.from_json(F.to_json(value), "array<double>"))


def as_ids(value: Column) -> Column:
    """Extract the ids from a JSON array of objects that all have a string ``id``."""
    ids = value.try_cast("array<struct<id:variant>>")["id"]
    return bind(F.to_variant_object(ids), as_texts)


def as_doubles(variants: Column) -> Column:
    """Cast an array of numeric or null variants to an array of doubles."""
    return bind(F.to_variant_object(variants), as_numbers)


def transform_or_null(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each array element; return null if any result is null."""
    return null_if_any_null(F.transform(items, lambda item: func(item)))


def null_if_any_null(items: Column) -> Column:
    """Return the array unchanged, or null if it contains a null."""
    return bind(items, lambda array: F.when(F.forall(array, F.isnotnull), array))


def all_digits(strings: Column) -> Column:
    """Check that every string in an array is non-empty and contains only digits."""
    return ~F.array_contains(strings, "") & ~F.array_join(strings, "").rlike(r"\D")

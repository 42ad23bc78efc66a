"""Prevent corruption of non-ASCII text in variants.

Spark 4.1 decodes a variant's keys and strings with the JVM's default charset. Java 17 derives that
from the locale, so an executor without a UTF-8 locale silently corrupts ``Ålder``. On those
executors only, JSON is escaped to ASCII before parsing and the parsed result is unescaped. Most
responses are already plain ASCII and skip both steps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The lambda prevents constant folding, so each executor checks its own charset.
GARBLES_TEXT = """exists(array('"å"'), probe -> string(parse_json(probe)) <> 'å')"""

_UNSAFE_BYTE_PATTERN = "%(?=[89A-F]|25)"
_UNSAFE_ESCAPE_PATTERN = r"\\u(?=0025|(?!00[0-7])\p{XDigit}{4})"


def escape_non_ascii(column: str) -> Column:
    """Escape non-ASCII characters and percent signs in a JSON string column, if necessary."""
    encoded = f"url_decode(regexp_replace(url_encode({column}), r'{_UNSAFE_BYTE_PATTERN}', '%25'))"
    # Rewrite escaped backslashes so that every remaining backslash starts an escape sequence.
    normalized = rf"replace({encoded}, r'\\', r'\u005c')"
    escaped = f"regexp_replace({normalized}, r'{_UNSAFE_ESCAPE_PATTERN}', '%u')"
    return F.expr(f"if({_needs_escaping(column)}, {escaped}, {column})")


def unescape_non_ascii(column: str, kind: DataType, source: str) -> Column:
    """Unescape the strings in a column parsed from ``escape_non_ascii(source)``.

    Must run in the same task as the escaping.
    """
    unescaped = F.expr(
        rf"url_decode(replace(replace(to_json({column}), '%u', r'\u'), '+', '%2B'))"
    )
    was_escaped = F.expr(_needs_escaping(source))
    return F.when(was_escaped, F.from_json(unescaped, kind)).otherwise(F.col(column))


def _needs_escaping(column: str) -> str:
    """Build a predicate for JSON this JVM could corrupt: non-ASCII text or Unicode escapes."""
    may_contain_non_ascii = (
        rf"octet_length({column}) > length({column}) OR contains({column}, r'\u')"
    )
    return f"({GARBLES_TEXT}) AND ({may_contain_non_ascii})"

"""Format-independent parsing and validation of landed JSON documents.

A document is a row with a ``kind`` and a ``body``. Parsing adds a ``status`` and, if the document
is valid, its typed ``content``. It runs in the JVM and never raises on an invalid body.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import variants as V
from statloom.functions.charset import escape_non_ascii, unescape_non_ascii
from statloom.session import DECODE_TASKS, DUPLICATE_KEYS_SETTING, get_setting

log = logging.getLogger(__name__)

VALID = "sound"
EMPTY = "empty"
MALFORMED = "malformed"
WRONG_SHAPE = "wrong_shape"
TOO_LARGE = "too_large"

# Spark's parser rejects strings over 20 million characters and values over 128 MiB the same way it
# rejects invalid JSON, so a parse failure only proves a body is malformed up to this size.
MAX_VALIDATED_BYTES = 20_000_000


@dataclass(frozen=True)
class DocumentFormat:
    """The parser and value counter for a set of document kinds."""

    kinds: tuple[str, ...]
    read: Callable[[Column], Column]
    """Converts the parsed body to typed content, or to null on a schema mismatch."""
    count: Callable[[Column], Column]
    """Returns the number of values in the content."""


def with_json(documents_df: DataFrame) -> DataFrame:
    """Add ``json``: the body as a variant, or null unless it is one complete JSON value.

    Strings extracted from it must be passed through ``charset.unescape_non_ascii``.
    """
    _allow_duplicate_json_keys(documents_df.sparkSession)
    if n_tasks := get_setting(documents_df.sparkSession, DECODE_TASKS):
        documents_df = documents_df.repartition(n_tasks)
    json = V.bind(escape_non_ascii("body"), V.parse_json_strictly)
    return _with_column_evaluated_once(documents_df, "json", json)


def parse_documents(documents_df: DataFrame, doc_format: DocumentFormat) -> DataFrame:
    """Parse the documents of one format, replacing ``body`` with ``status`` and ``content``."""
    json_df = with_json(documents_df.filter(F.col("kind").isin(*doc_format.kinds)))
    parsed_df = _with_column_evaluated_once(
        json_df, "_read", _parse_content(doc_format.read)
    )
    checked_df = parsed_df.withColumn("status", _parse_status("_read")).drop("json")
    content = unescape_non_ascii(
        "_read", checked_df.schema["_read"].dataType, source="body"
    )
    return _with_column_evaluated_once(checked_df, "content", content).drop(
        "_read", "body"
    )


def check_documents(
    documents_df: DataFrame, doc_formats: Sequence[DocumentFormat]
) -> DataFrame:
    """Validate documents of all kinds in a single pass, adding ``status`` and ``n_values``.

    A kind that none of ``doc_formats`` supports is reported as ``WRONG_SHAPE``.
    """
    counts = (
        F.when(
            F.col("kind").isin(*fmt.kinds), V.bind(_parse_content(fmt.read), fmt.count)
        )
        for fmt in doc_formats
    )
    counted_df = _with_column_evaluated_once(
        with_json(documents_df), "n_values", F.coalesce(*counts).cast("long")
    )
    return counted_df.withColumn("status", _parse_status("n_values")).drop("json")


def filter_valid(checked: DataFrame) -> DataFrame:
    """Return the responses that passed validation, without the ``status`` column."""
    return checked.filter(F.col("status") == VALID).drop("status")


def reject_unless(checked: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``status`` to ``reason`` for otherwise valid responses where ``condition`` is false."""
    should_reject = (F.col("status") == VALID) & ~condition
    return checked.withColumn(
        "status", F.when(should_reject, reason).otherwise(F.col("status"))
    )


def rejects(checked: DataFrame, *id_cols: str) -> DataFrame:
    """Return ``id_cols`` and the rejection ``reason`` for responses that failed validation."""
    invalid_df = checked.filter(F.col("status") != VALID)
    return invalid_df.select(*id_cols, F.col("status").alias("reason"))


def rejected_documents(checked: DataFrame) -> DataFrame:
    """Return the id, request metadata and ``reason`` for documents that failed validation."""
    return rejects(checked, "doc_id", "dataset", "kind", "subject", "fetched_at")


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, as ``build_session`` does, unless explicitly configured."""
    configured_value = spark.conf.get(DUPLICATE_KEYS_SETTING, None)
    if configured_value is None:
        log.info("Turning on %s in this session", DUPLICATE_KEYS_SETTING)
        spark.conf.set(DUPLICATE_KEYS_SETTING, "true")
    elif configured_value.lower() != "true":
        log.warning(
            "%s is off, so JSON with a repeated key is malformed",
            DUPLICATE_KEYS_SETTING,
        )


@cache
def _parse_content(read: Callable[[Column], Column]) -> Column:
    # Cached because the expression takes thousands of JVM calls to build and is the same for every
    # table.
    return read(F.col("json"))


def _parse_status(result_col: str) -> Column:
    return (
        F.when(F.col(result_col).isNotNull(), VALID)
        .when(F.col("json").isNotNull(), WRONG_SHAPE)
        .when(F.col("body").isNull() | ~F.col("body").rlike(r"[^ \t\r\n]"), EMPTY)
        .when(F.octet_length(escape_non_ascii("body")) > MAX_VALIDATED_BYTES, TOO_LARGE)
        .otherwise(MALFORMED)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Predicate pushdown inlines a projected expression into every filter that uses it, which would
    # parse each body several times. A generator acts as an optimization barrier.
    return df.select("*", F.explode(F.array(value)).alias(name))

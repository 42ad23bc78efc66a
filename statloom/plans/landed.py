"""Jobs that process landed responses across all providers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.decoders.catalogs import CATALOGS, resolve_selection
from statloom.decoders.cubes import CUBES, DENSE_CUBES, SPARSE_CUBES, explode_cube_cells
from statloom.decoders.daily import DAILY, daily_readings
from statloom.decoders.documents import (
    VALID,
    TOO_LARGE,
    check_documents,
    parse_documents,
)
from statloom.decoders.frames import check_frames, frame_scores
from statloom.decoders.sdmx import SDMX, sdmx_observations
from statloom.operators.reshape import unpivot_periods
from statloom.operators.skew import lookup_join
from statloom.plans.feeds import FINNISH_PREFERRED_CODES, parse_finnish_catalogs
from statloom.session import materialize, new_scratch_path
from statloom.sources.landing import scan_bundles, write_bundles
from statloom.sources.tables import BULK_DIMENSIONS, read_bulk_series, read_table
from statloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORMATS = (CUBES, SDMX, DAILY, CATALOGS)
QUARANTINE_TABLE = "quarantined_documents"
LAST_GOOD_TABLE = "last_good_documents"

_CELL_COLUMNS = ("doc_id", "cell_offset", "dataset", "coordinates", "cell_value")
_REQUEST_KEYS = ("dataset", "kind", "subject")


def scan_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed documents to a new landing directory and fingerprint its contents."""
    landing_dir = new_scratch_path(spark, "landing")
    write_bundles(_read_documents(spark, data_dir), landing_dir)
    return compute_fingerprints(scan_bundles(spark, landing_dir))


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Compute the length and SHA-256 checksum of every non-null, non-empty document body."""
    return documents.filter("body <> ''").selectExpr(
        "doc_id",
        "dataset",
        "bigint(char_length(body)) AS n_chars",
        "bigint(octet_length(body)) AS n_bytes",
        "sha2(body, 256) AS checksum",
    )


def validate_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign a validation status to every landed document and quarantine the invalid ones.

    The status is ``empty``, ``malformed`` (not JSON), ``wrong_shape`` (schema mismatch for its
    kind) or ``sound`` (valid). For valid documents, ``n_values`` counts the cells, observations,
    days or entries. A body over 20 MB that Spark can't parse may still be valid, so it is marked
    ``too_large`` and a warning is logged.
    """
    validated_df = check_documents(_read_documents(spark, data_dir), FORMATS)
    is_invalid = F.col("status") != VALID
    status_df = materialize(
        validated_df.withColumn("body", F.when(is_invalid, F.col("body"))), "statuses"
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(QUARANTINE_TABLE, status_df.filter(is_invalid))
    if (
        n_too_large := warehouse.register(QUARANTINE_TABLE)
        .filter(F.col("status") == TOO_LARGE)
        .count()
    ):
        log.warning(
            "%d documents are too large to parse, see %s", n_too_large, QUARANTINE_TABLE
        )
    return status_df.select("doc_id", "dataset", "kind", "status", "n_values")


def last_good_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the last known good response per request and report the number of failures since.

    A response is good if it is valid and contains at least one value. The stored table has the same
    schema as the landed documents, so feeds can use it as a drop-in replacement.
    """
    documents = _read_documents(spark, data_dir)
    validated_df = check_documents(documents, FORMATS).selectExpr(
        *_REQUEST_KEYS, "struct(fetched_at, doc_id) AS arrival", "n_values"
    )
    responses_df = materialize(validated_df, "arrivals")
    last_good_df = (
        responses_df.filter("n_values > 0")
        .groupBy(*_REQUEST_KEYS)
        .agg(F.max("arrival").alias("good"))
    )
    report_df = (
        lookup_join(responses_df, last_good_df, _REQUEST_KEYS, "left", nulls_match=True)
        .groupBy(*_REQUEST_KEYS, "good.doc_id", "good.fetched_at")
        .agg(
            F.count("*").alias("n_documents"),
            F.expr("count_if(good IS NULL OR arrival > good) AS n_failed_since"),
        )
    )
    report_df = materialize(report_df, "last-good")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(LAST_GOOD_TABLE, documents.join(report_df, "doc_id", "left_semi"))
    warehouse.register(LAST_GOOD_TABLE)
    return report_df


def decode_sparse_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid sparse JSON-stat cube into one row per cell."""
    cubes = parse_documents(_read_documents(spark, data_dir), SPARSE_CUBES)
    return explode_cube_cells(cubes).select(*_CELL_COLUMNS)


def decode_dense_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid dense JSON-stat cube or single series into one row per cell."""
    cubes = parse_documents(_read_documents(spark, data_dir), DENSE_CUBES)
    return explode_cube_cells(cubes).select(*_CELL_COLUMNS)


def decode_sdmx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid SDMX-JSON document into one row per observation."""
    return sdmx_observations(
        parse_documents(_read_documents(spark, data_dir), SDMX)
    ).selectExpr(
        "doc_id",
        "series_key",
        "obs_position",
        "array_join(codes, '.') AS series_codes",
        "period",
        "obs_value",
    )


def decode_daily_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid column-array document into one row per variable and day."""
    return daily_readings(
        parse_documents(_read_documents(spark, data_dir), DAILY)
    ).selectExpr(
        "doc_id",
        "variable",
        "bigint(day_position) AS day_position",
        "subject",
        "date",
        "reading",
    )


def resolve_table_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Finnish retail table and codes selected for each collection run."""
    catalogs = parse_finnish_catalogs(_read_documents(spark, data_dir))
    return (
        resolve_selection(catalogs, FINNISH_PREFERRED_CODES)
        .unpivot(
            ["run_id", "table_id"], list(FINNISH_PREFERRED_CODES), "variable", "code"
        )
        .dropna(subset="code")
        .select("run_id", "variable", "table_id", "code")
    )


def unpivot_bulk_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all wide bulk downloads into one long-format table of observations."""
    return unpivot_periods(read_bulk_series(spark, data_dir), "obs_value").selectExpr(
        "dataset",
        "fetched_at",
        *BULK_DIMENSIONS,
        "geo AS country_code",
        "period",
        "obs_value",
    )


def unpivot_search_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all valid search-interest frames into one long-format table of scores."""
    return frame_scores(
        check_frames(read_table(spark, data_dir, "search_frames"))
    ).selectExpr(
        "frame_id",
        "bigint(entry_position) AS entry_position",
        "bigint(keyword_position) AS keyword_position",
        "kind",
        "country_code",
        "label",
        "keyword",
        "search_interest",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_documents")

"""Schemas and readers for the input tables.

Table ``name`` is the Parquet file or directory ``<data_dir>/<name>.parquet``.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from statloom.codes import RETAIL_DIMENSIONS, WEATHER_MEASURES
from statloom.functions.rules import quote_identifier

# Non-geographic dimensions of the bulk datasets; each dataset uses a subset of them.
BULK_DIMENSIONS = (
    "freq",
    "indic_bt",
    "indic_is",
    "indic",
    "nace_r2",
    "size_emp",
    "s_adj",
    "unit",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "landed_documents": {
        "doc_id": "bigint",
        "run_id": "bigint",
        "dataset": "string",
        "kind": "string",
        "subject": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "search_frames": {
        "frame_id": "bigint",
        "kind": "string",
        "country_code": "string",
        "timeframe": "string",
        "keywords": "array<string>",
        "entries": "array<struct<label:string,scores:array<bigint>,is_partial:boolean>>",
        "fetched_at": "timestamp",
    },
    "cities": {
        "city": "string",
        "country_code": "string",
        "area_code": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "weather_daily": {
        "date": "string",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
        "weathercode": "bigint",
        "city": "string",
        "country_code": "string",
        "ingested_at": "timestamp",
    },
    "retail_trade": {
        **dict.fromkeys(RETAIL_DIMENSIONS, "string"),
        "country_code": "string",
        "period": "string",
        "index_value": "double",
        "ingested_at": "timestamp",
    },
    "national_retail": {
        "country_code": "string",
        "period": "string",
        "index_value": "double",
        "source": "string",
        "ingested_at": "timestamp",
    },
    "branch_retail": {
        "country_code": "string",
        "nace_r2": "string",
        "period": "string",
        "index_value": "double",
        "ingested_at": "timestamp",
    },
    "consumer_surveys": {
        "survey": "string",
        "indic": "string",
        "country_code": "string",
        "period": "string",
        "pct_value": "double",
        "ingested_at": "timestamp",
    },
    "nicotine_surveys": {
        "country_code": "string",
        "year": "bigint",
        "age_group": "string",
        "gender": "string",
        "product": "string",
        "pct_users": "double",
        "source": "string",
        "ingested_at": "timestamp",
    },
    "search_weekly": {
        "date": "timestamp_ntz",
        "keyword": "string",
        "search_interest": "bigint",
        "country_code": "string",
        "ingested_at": "timestamp",
    },
    "search_regional": {
        "region": "string",
        "search_interest": "bigint",
        "country_code": "string",
        "keyword": "string",
        "ingested_at": "timestamp",
    },
    "search_top_terms": {
        "week": "string",
        "country_code": "string",
        "term": "string",
        "rank": "bigint",
        "score": "bigint",
        "ingested_at": "timestamp",
    },
}


class InputError(Exception):
    """Raised when an input table or one of its required columns is missing."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_schema_ddl(name: str) -> str:
    """Return the schema of table ``name`` as a DDL string."""
    return ", ".join(
        f"{quote_identifier(column)} {dtype}" for column, dtype in SCHEMAS[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The stored columns are validated first. Otherwise Spark would fill a missing column with nulls,
    and downstream jobs would silently drop rows.
    """
    _read_validated(spark.read, data_dir, name, required=SCHEMAS[name])
    return spark.read.schema(get_schema_ddl(name)).parquet(table_path(data_dir, name))


def list_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List each table file's ``path``, ``length`` and ``modified_at`` without reading its rows."""
    _read_validated(spark.read, data_dir, name, required=SCHEMAS[name])
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return files_df.selectExpr("path", "length", "modificationTime AS modified_at")


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Iterable[str]
) -> DataFrame:
    """Read a subset of a table's files with its declared schema."""
    reader, paths = spark.read.schema(get_schema_ddl(name)), list(paths)
    if not any(path.endswith(f"/{name}.parquet") for path in paths):
        reader = reader.option("basePath", table_path(data_dir, name))
    return reader.parquet(*paths)


def read_columns(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str]
) -> DataFrame:
    """Read the ``required`` columns of a table with no declared schema, using the stored types."""
    return _read_validated(spark.read, data_dir, name, required).select(*required)


def read_bulk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table of bulk downloads, merging the schemas of all its files.

    The schema can't be declared up front, because each download may add a new period column.
    """
    reader = spark.read.option("mergeSchema", True)
    return _read_validated(
        reader, data_dir, "bulk_series", required=("dataset", "fetched_at", "geo")
    )


def table_sql(data_dir: str, name: str) -> str:
    """Return a SQL subquery that casts an input table to its declared schema."""
    cast_exprs = (
        f"CAST({quote_identifier(column)} AS {dtype}) AS {quote_identifier(column)}"
        for column, dtype in SCHEMAS[name].items()
    )
    return f"(SELECT {', '.join(cast_exprs)} FROM parquet.{quote_identifier(table_path(data_dir, name))})"


def _read_validated(
    reader: DataFrameReader, data_dir: str, name: str, required: Iterable[str]
) -> DataFrame:
    path = table_path(data_dir, name)
    try:
        df = reader.parquet(path)
    except AnalysisException as error:
        raise InputError(f"Table {name} can't be read at {path}") from error
    if missing_columns := [column for column in required if column not in df.columns]:
        raise InputError(
            f"Table {name} at {path} lacks column {', '.join(missing_columns)}"
        )
    return df

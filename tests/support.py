"""Helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.sources.tables import BULK_DIMENSIONS, SCHEMAS

NAN = float("nan")

_ENTRY_TYPE = pa.struct(
    {"label": pa.string(), "scores": pa.list_(pa.int64()), "is_partial": pa.bool_()}
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    SCHEMAS["search_frames"]["entries"]: pa.list_(_ENTRY_TYPE),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


LOADED_AT = at("2026-01-15 12:00")


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table. Omitted columns are null, except load timestamps."""
    if table_name == "bulk_series":
        types = dict.fromkeys(["dataset", *BULK_DIMENSIONS, "geo"], "string")
        types["fetched_at"] = "timestamp"
        types |= {
            column: "double" for row in rows for column in row if column not in types
        }
    else:
        types = SCHEMAS[table_name]
    assert {column for row in rows for column in row} <= set(types)
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in types.items()}
    )
    records = [
        {"ingested_at": LOADED_AT, "fetched_at": LOADED_AT, **row} for row in rows
    ]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), file_path)


def local_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and tuples, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_document(
    doc_id: int, kind: str, body, dataset: str = "any", **extra_fields
) -> dict:
    """Build a landed document, serializing the body as JSON unless it is a string or ``None``."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "doc_id": doc_id,
        "run_id": 1,
        "dataset": dataset,
        "kind": kind,
        "body": text,
        **extra_fields,
    }


def make_cube(dimensions: dict[str, list[str]], value) -> dict:
    """Build a JSON-stat cube with the given codes for each dimension."""
    return {
        "id": list(dimensions),
        "size": [len(codes) for codes in dimensions.values()],
        "dimension": {
            name: {
                "category": {
                    "index": {code: position for position, code in enumerate(codes)}
                }
            }
            for name, codes in dimensions.items()
        },
        "value": value,
    }


def format_period(month_index: int) -> str:
    """Format a count of months since year 0 as ``YYYY-MM``."""
    return f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"


def make_national_series(
    code: str, first_year: int, values: Iterable, **extra_fields
) -> list[dict]:
    """Build monthly raw national retail rows, starting in January of ``first_year``."""
    return [
        {
            "country_code": code,
            "period": format_period(n),
            "index_value": value,
            "source": "SCB",
            **extra_fields,
        }
        for n, value in enumerate(values, start=first_year * 12)
    ]


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan of ``rows`` as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples. Zoned timestamps use UTC, regardless of the session time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(_column_to_list(column) for column in table.columns), strict=True)
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple] | pa.Table
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, pa.Table)
        else map(tuple, expected)
    )
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type) and column.type.tz:
        column = column.cast(pa.timestamp("us", "UTC"))
    return column.to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(own, other) -> bool:
    if isinstance(own, float) and isinstance(other, float):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-9)
    return own == other

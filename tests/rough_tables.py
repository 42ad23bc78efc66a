"""Generate copies of the sample tables with synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_documents import DOCUMENTS
from tests.support import LOADED_AT, NAN

# Non-nullable columns of each table.
_NON_NULL_COLUMNS = {
    "landed_documents": {"doc_id", "run_id", "dataset", "kind", "fetched_at"},
    "bulk_series": {"dataset", "fetched_at", "geo"},
    "search_frames": {
        "frame_id",
        "kind",
        "country_code",
        "timeframe",
        "keywords",
        "fetched_at",
    },
    "cities": {"city", "country_code"},
    "weather_daily": {"city", "country_code", "ingested_at"},
    "retail_trade": {"ingested_at"},
    "national_retail": {"source", "ingested_at"},
    "consumer_surveys": {"survey", "ingested_at"},
    "nicotine_surveys": {"source", "ingested_at"},
    "search_weekly": {"ingested_at"},
    "search_regional": {"country_code", "ingested_at"},
    "search_top_terms": set(),
}
_TABLES_WITH_UNIQUE_IDS = {"landed_documents", "search_frames", "cities"}
_INVALID_DATES = [
    "2020-1-1",
    "2020-01-01 ",
    "2020-01-01\n",
    "2023-02-29",
    "0000-01-01",
    "2020-01-1T",
]
_INVALID_MONTHS = [
    "2020-13",
    "2020M00",
    "2020-01\n",
    "٢٠٢٠-01",
    "7",
    "20",
    "+202-01",
    "2020-1",
    "2020",
]
_INVALID_VALUES_BY_COLUMN = {
    "period": _INVALID_MONTHS,
    "date": _INVALID_DATES,
    "week": _INVALID_DATES,
    "age_group": ["34-25", "10-99", "16-", "5-9", "29-30", "85-90"],
}
_SCORE_COLUMNS = ("search_interest", "score")
_CORRUPTION_RATE = 0.02


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, injecting corrupt values, duplicate rows and conflicting records."""
    rng = random.Random(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [_corrupt_row(row, non_null_columns, rng) for row in table.to_pylist()]
        if name not in _TABLES_WITH_UNIQUE_IDS:
            rows += rng.choices(rows, k=len(rows) // 20)
            rows += [
                _make_conflicting_row(row)
                for row in rng.choices(rows, k=len(rows) // 20)
            ]
        if name == "landed_documents":
            rows += [{**doc, "fetched_at": LOADED_AT} for doc in DOCUMENTS]
        if name == "weather_daily":
            # Weather rows with the same city, date and ingestion time are always exact duplicates.
            first_by_key = {}
            rows = [
                first_by_key.setdefault((r["city"], r["date"], r["ingested_at"]), r)
                for r in rows
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(row: dict, non_null_columns: set[str], rng: random.Random) -> dict:
    for column, value in row.items():
        if column not in non_null_columns and rng.random() < _CORRUPTION_RATE:
            if isinstance(value, float):
                row[column] = rng.choice([None, NAN, 0.0, -value])
            elif isinstance(value, str):
                row[column] = rng.choice(
                    [None, *_INVALID_VALUES_BY_COLUMN.get(column, [])]
                )
            else:
                row[column] = None
    return row


def _make_conflicting_row(row: dict) -> dict:
    """Return a row with the same key and ingestion time but different measure values."""
    return row | {
        column: value + 1
        for column, value in row.items()
        if isinstance(value, float)
        or (isinstance(value, int) and column in _SCORE_COLUMNS)
    }

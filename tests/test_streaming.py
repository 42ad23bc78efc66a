"""Test streaming job results and checkpoint recovery after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from statloom import session
from statloom.crosscheck import crosscheck_sql
from statloom.sources.tables import InputError
from statloom.streaming import ingest, marts
from statloom.streaming.runner import DEFAULT_BATCHES, StreamJob
from tests import plain_decoders as plain
from tests.support import assert_rows, at, make_document, run_duckdb, read_rows

EARLY, LATE = at("2024-01-01"), at("2026-01-01")


@pytest.fixture(scope="module")
def decoded(rough_dir):
    return plain.decode(read_rows(rough_dir, "landed_documents"))


@pytest.fixture
def stop_and_resume(spark, warehouse_dir, monkeypatch):
    """Return a runner that fails a job and then restarts it.

    The failure is injected after the second micro-batch is written but before it is committed.
    """
    original_drain = StreamJob.drain

    def drain_until_failure(job, stream, sink, **options):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        original_drain(job, stream, failing_sink, **options)

    def run(job, data_dir, **options):
        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "drain", drain_until_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, data_dir, warehouse_dir, **options)
        return job(spark, data_dir, warehouse_dir, **options)

    return run


def test_cube_ingest(stop_and_resume, rough_dir, decoded, warehouse, as_if_large):
    latest_by_key, kinds = {}, ["sparse", "dense"]
    for document in sorted(
        plain.filter_valid_documents(decoded, kinds),
        key=lambda d: (d["fetched_at"], d["doc_id"]),
    ):
        for _, codes, value in document["content"].cells:
            coordinates = "|".join(f"{name}={codes[name]}" for name in sorted(codes))
            key = document["dataset"], document["subject"], coordinates
            latest_by_key[key] = (
                *key,
                value,
                document["doc_id"],
                document["fetched_at"],
            )

    assert_rows(
        stop_and_resume(ingest.stream_cube_ingest, rough_dir), latest_by_key.values()
    )
    assert_rows(
        warehouse.read("live_cube_cells_rejects").select("doc_id", "reason"),
        [
            (d["doc_id"], d["status"])
            for d in decoded
            if d["kind"] in kinds and "content" not in d
        ],
    )
    commits = Path(warehouse.root.path, "streams/cube_ingest/checkpoint/commits").glob(
        "[0-9]"
    )
    assert len(list(commits)) == DEFAULT_BATCHES


def test_weather_ingest(stop_and_resume, rough_dir, decoded, as_if_large, configure):
    configure({session.ROWS_PER_TASK: 100})
    candidates = plain.weather_daily(decoded, read_rows(rough_dir, "cities"))
    latest_by_key = {
        (city, day): (city, date.fromisoformat(day), country, *measures, fetched_at)
        for day, *measures, city, country, fetched_at in candidates
    }
    assert_rows(
        stop_and_resume(ingest.stream_weather_ingest, rough_dir), latest_by_key.values()
    )


def test_feed_health_counts_late_documents_once_and_picks_up_new_files(
    spark, stop_and_resume, tables, warehouse_dir
):
    tables(
        landed_documents=[make_document(1, "daily", {"error": None}, fetched_at=LATE)]
    )
    tables(landed_documents=[make_document(2, "daily", None, fetched_at=LATE)])
    data_dir = tables(
        landed_documents=[make_document(3, "daily", '["å"]', fetched_at=EARLY)]
    )
    latest_day_row = ("any", date(2026, 1, 1), 2, 2, 15, LATE)
    health_df = stop_and_resume(ingest.stream_feed_health, data_dir)
    assert_rows(health_df, [latest_day_row, ("any", date(2024, 1, 1), 1, 0, 6, EARLY)])

    tables(
        landed_documents=[
            make_document(4, "daily", "1 x", fetched_at=at("2023-12-31 23:00"))
        ]
    )
    health_df = ingest.stream_feed_health(spark, data_dir, warehouse_dir)
    assert_rows(health_df, [latest_day_row, ("any", date(2024, 1, 1), 2, 1, 9, EARLY)])


def test_revision_replaces_previous_record_in_monthly_aggregate(
    stop_and_resume, tables, as_if_large
):
    def make_row(date_str, temp, ingested_at, country="SE"):
        location = {"city": "Haparanda", "country_code": country}
        return {
            **location,
            "date": date_str,
            "temperature_2m_mean": temp,
            "ingested_at": ingested_at,
        }

    tables(
        weather_daily=[
            make_row("2020-01-01", 1.0, EARLY, "FI"),
            make_row("2020-02-01", 2.0, EARLY),
        ]
    )
    tables(
        weather_daily=[
            make_row("2020-01-01", None, LATE),
            make_row("2020-03-01", 3.0, LATE),
        ]
    )
    tables(weather_daily=[make_row("2013-12-31", 4.0, LATE)])
    data_dir = tables(
        weather_daily=[
            make_row("2020-03-01", 5.0, EARLY),
            make_row("2020-03-02", 7.0, EARLY),
        ]
    )
    monthly_df = stop_and_resume(
        marts.stream_weather_monthly, data_dir, files_per_batch=1
    )
    assert_rows(
        monthly_df.select("country_code", "month", "n_city_days", "avg_temp_c"),
        [("SE", 1, 1, None), ("SE", 2, 1, 2.0), ("SE", 3, 2, 5.0)],
    )


def test_redelivered_search_rows_are_deduplicated_across_batches(
    stop_and_resume, tables, as_if_large
):
    row = {"date": datetime(2021, 1, 3), "keyword": "ZYN", "search_interest": 0}
    null_key_row = {"search_interest": 1, "ingested_at": EARLY}
    tables(search_weekly=[row, row, null_key_row])
    tables(
        search_weekly=[
            {**row, "date": datetime(2021, 1, 3, 23)},
            {**row, "ingested_at": EARLY},
        ]
    )
    data_dir = tables(
        search_weekly=[row, null_key_row, {**row, "search_interest": None}]
    )
    mart_df = stop_and_resume(marts.stream_search_mart, data_dir)
    assert mart_df.count() == 4
    assert_rows(mart_df, run_duckdb(data_dir, crosscheck_sql("stream_search_mart")))


def test_retail_index_resumes_both_streams(stop_and_resume, small_dir):
    index_df = stop_and_resume(marts.stream_retail_index, small_dir)
    assert_rows(index_df, run_duckdb(small_dir, crosscheck_sql("area_retail_index")))


def test_micro_batch_size_respects_byte_limit(spark, tables, configure, warehouse):
    configure({session.BATCH_BYTES: 1})
    for n in range(4):
        data_dir = tables(search_weekly=[{"search_interest": n}])
    assert marts.stream_search_mart(spark, data_dir, warehouse.root.path).count() == 4
    assert marts.SEARCH_MART.n_merges(warehouse) == 4


def test_stream_rejects_changed_single_file_source(
    spark, small_dir, sample_dir, warehouse_dir
):
    StreamJob("job", spark, small_dir, warehouse_dir).read("national_retail")
    with pytest.raises(InputError, match="no longer the file"):
        StreamJob("job", spark, sample_dir, warehouse_dir).read("national_retail")

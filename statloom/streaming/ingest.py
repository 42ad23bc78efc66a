"""Streaming ingestion of raw API responses from the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.codes import WEATHER_VARIABLES
from statloom.decoders.cubes import CUBES, explode_cube_cells
from statloom.decoders.daily import DAILY
from statloom.decoders.documents import parse_documents, rejected_documents, with_json
from statloom.functions.labels import has_codes
from statloom.functions.periods import local_date
from statloom.functions.variants import get_path
from statloom.plans import feeds
from statloom.plans.figures import clean_weather
from statloom.session import cached
from statloom.sources.merges import KeyedTable
from statloom.sources.tables import read_table
from statloom.sources.warehouse import Warehouse
from statloom.streaming.runner import StreamJob

CELLS = KeyedTable(
    "live_cube_cells",
    keys=("dataset", "subject", "coordinates"),
    bucket_by="dataset, subject, coordinates",
    order=("fetched_at", "doc_id"),
)
WEATHER = KeyedTable(
    "live_weather_daily",
    keys=("city", "date"),
    bucket_by="city",
    order=("ingested_at", "doc_id", "day_position"),
)
# Daily counts increase monotonically, so the highest count identifies the latest row.
HEALTH = KeyedTable(
    "live_feed_health",
    keys=("dataset", "fetch_date"),
    bucket_by="year(fetch_date)",
    order=("n_documents",),
)
# Every state store partition writes files in every micro-batch, so use fewer partitions for this
# small state than the cluster's shuffle partition count.
HEALTH_STATE_PARTITIONS = 4


def stream_cube_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode incoming cubes and upsert the latest value of each cell.

    Cells missing from a newer cube keep their existing value. Invalid cubes are quarantined.
    """
    job = StreamJob("cube_ingest", spark, data_dir, warehouse_dir, files_per_batch)
    output_columns = [*CELLS.keys, "cell_value", "doc_id", "fetched_at"]

    def upsert_batch(cubes_df: DataFrame, batch_id: int) -> None:
        with cached(cubes_df):
            _quarantine(job.warehouse, CELLS, rejected_documents(cubes_df), batch_id)
            CELLS.upsert(
                job.warehouse,
                explode_cube_cells(cubes_df, sort_dimensions=True).select(
                    *output_columns
                ),
            )

    job.drain(parse_documents(job.read("landed_documents"), CUBES), upsert_batch)
    return job.warehouse.register(CELLS.name)


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode incoming weather responses and upsert the latest row for each city and date.

    Invalid responses and responses for unknown cities are quarantined.
    """
    job = StreamJob("weather_ingest", spark, data_dir, warehouse_dir, files_per_batch)
    cities_df = read_table(spark, data_dir, "cities")

    def upsert_batch(documents_df: DataFrame, batch_id: int) -> None:
        feed = feeds.weather_daily(documents_df, cities_df)
        with cached(feed.parsed):
            daily_df = clean_weather(
                feed.rows, ["country_code", *WEATHER_VARIABLES, *feed.provenance]
            )
            _quarantine(job.warehouse, WEATHER, feed.rejects, batch_id)
            WEATHER.upsert(job.warehouse, daily_df)

    job.drain(
        job.read("landed_documents").filter(has_codes(kind=DAILY.kinds)), upsert_batch
    )
    return job.warehouse.register(WEATHER.name).drop("doc_id", "day_position")


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate fetch, failure and byte counts per dataset and day (UTC+1) as responses arrive.

    A fetch counts as failed if its body is invalid JSON or an error object. The running counts are
    held in Spark's state store, with one small row per dataset and day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", HEALTH_STATE_PARTITIONS)
    job = StreamJob(
        "feed_health", isolated_session, data_dir, warehouse.root.path, files_per_batch
    )
    has_failed = F.col("json").isNull() | get_path(F.col("json"), "$.error").isNotNull()
    counts_df = (
        with_json(job.read("landed_documents"))
        .groupBy("dataset", local_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(has_failed).alias("n_failed"),
            F.expr("sum(coalesce(octet_length(body), 0)) AS n_bytes"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    job.drain(
        counts_df,
        lambda updates_df, _batch_id: HEALTH.upsert(warehouse, updates_df),
        mode="update",
    )
    return warehouse.register(HEALTH.name)


def _quarantine(
    warehouse: Warehouse, table: KeyedTable, rejects_df: DataFrame, batch_id: int
) -> None:
    # Partition by batch ID so that a replayed batch overwrites its previous output.
    warehouse.write_partitions(f"{table.name}_rejects", rejects_df, F.lit(batch_id))

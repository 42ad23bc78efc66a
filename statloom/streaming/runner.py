"""Run a streaming query over input tables until all available data is processed.

Checkpoints are stored alongside the tables, under ``<warehouse>/streams/<job>``. When rerun on the
same warehouse, a job resumes from its checkpoint and reads only new files. An interrupted
micro-batch is replayed, which is safe because every sink here is idempotent.

No job sets a watermark: statistics are revised years later, so late data must never be dropped.
"""

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statloom.session import BATCH_BYTES, estimate_input_bytes, get_setting
from statloom.sources.files import Folder
from statloom.sources.tables import InputError, get_schema_ddl, read_table, table_path
from statloom.sources.warehouse import Warehouse

# Unless ``files_per_batch`` is set, micro-batches are capped at ``BATCH_BYTES`` and a table is split
# into at least roughly this many, so that an interruption loses only part of the work.
DEFAULT_BATCHES = 3


class StreamJob:
    """A single run of a streaming job."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._progress = Folder(spark, f"{self.warehouse.root.path}/streams/{name}")

    def read(self, table: str) -> DataFrame:
        """Read an input table as a file stream, oldest file first. Input files must be immutable.

        A directory is read in place. A single file can't span micro-batches, so it is split once
        into a job-specific directory; the job fails if the source file changes afterwards.
        """
        df = read_table(self._spark, self._data_dir, table)
        input_path = table_path(self._data_dir, table)
        if Folder(self._spark, input_path).has_file(""):
            input_path = self._split(table, df)
            df = self._spark.read.schema(df.schema).parquet(input_path)
        reader = self._spark.readStream.schema(get_schema_ddl(table))
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        else:
            target_bytes = estimate_input_bytes(df) // DEFAULT_BATCHES + 1
            max_bytes = min(target_bytes, get_setting(self._spark, BATCH_BYTES))
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # By default Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(input_path)

    def drain(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Call ``sink`` with each available micro-batch and its batch ID, then stop the query."""
        query = (
            stream_df.writeStream.foreachBatch(sink)
            .outputMode(mode)
            .option("checkpointLocation", f"{self._progress.path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _split(self, table: str, df: DataFrame) -> str:
        manifest_file = f"{table}.json"
        source = Folder(self._spark, table_path(self._data_dir, table))
        if not self._progress.has_file(manifest_file):
            manifest = {
                "source": source.describe(),
                "parts": f"{table}-{uuid.uuid4().hex}",
            }
            rows_per_file = math.ceil(df.count() / DEFAULT_BATCHES)
            writer = df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(f"{self._progress.path}/{manifest['parts']}")
            self._progress.create_text(manifest_file, json.dumps(manifest))
        manifest = json.loads(self._progress.read_text(manifest_file))
        if manifest["source"] != source.describe():
            raise InputError(
                f"Table {table} is no longer the file that this stream began with. Add new rows as "
                "files in a folder, or start again in a new warehouse"
            )
        return f"{self._progress.path}/{manifest['parts']}"

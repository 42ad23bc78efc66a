"""Versioned Parquet tables with atomic commits and snapshot reads.

Spark's ``overwrite`` mode deletes the old data before the new data is written. Here every write
goes to a new directory and is committed by a small version file listing the table's directories::

    <root>/<table>/data/<write id>/[part=<n>/]*.parquet
    <root>/<table>/versions/0000000007.json

A failed or interrupted write is never committed, so readers keep seeing the previous version. Each
table supports one writer at a time. Data is deleted only on request, and only from directories
that the same run wrote.
"""

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.revisions import keep_latest
from statloom.session import new_scratch_path
from statloom.sources.files import Folder

log = logging.getLogger(__name__)

ROOT_SETTING = "spark.statloom.warehouse.dir"

LATEST_BY = "latest_by"
"""The metadata entry holding a table's key and ordering columns. When set, reads deduplicate across
writes, keeping the row with the greatest ordering values for each key."""

_PARTITION_COLUMN = "part"
_WHOLE_TABLE_PARTITION = "all"


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot: its schema, metadata and the data directories of each partition."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Warehouse:
    """A directory of versioned tables.

    The location is ``root``, falling back to ``ROOT_SETTING`` and then to a new shared scratch path.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = (
            root
            or spark.conf.get(ROOT_SETTING, None)
            or new_scratch_path(spark, "warehouse")
        )
        self.root = Folder(spark, str(root))
        self._seen: dict[str, _TableVersion] = {}

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(filter(self.has, self.root.names()))

    def has(self, name: str) -> bool:
        """Return whether table ``name`` has a committed version."""
        return self._current(name).number > 0

    def notes(self, name: str) -> dict:
        """Return the metadata that writers have stored with the table."""
        return dict(self._current(name).notes)

    def folders(self, name: str) -> list[str]:
        """Return the data directories of the current version."""
        partitions = self._current(name).folders.values()
        return [
            self._data(name, folder)
            for part_folders in partitions
            for folder in part_folders
        ]

    def writes(self, name: str) -> list[str]:
        """Return the write IDs referenced by the current version, oldest first."""
        partitions = self._current(name).folders.values()
        return sorted(
            {
                _get_write_id(folder)
                for part_folders in partitions
                for folder in part_folders
            }
        )

    def read(
        self,
        name: str,
        partitions: Iterable[int] | None = None,
        writes: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to the given partitions or writes."""
        version = self._current(name)
        if version.schema is None:
            raise LookupError(f"There is no table {name} in {self.root.path}")
        direct_paths, dedup_paths = [], []
        for part in version.folders if partitions is None else map(str, partitions):
            folders = version.folders.get(part, [])
            folders = [
                folder
                for folder in folders
                if writes is None or _get_write_id(folder) in writes
            ]
            needs_dedup = len(folders) > 1 and LATEST_BY in version.notes
            (dedup_paths if needs_dedup else direct_paths).extend(
                self._data(name, folder) for folder in folders
            )
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        df = reader.parquet(*direct_paths)
        if dedup_paths:
            df = df.union(
                keep_latest(reader.parquet(*dedup_paths), *version.notes[LATEST_BY])
            )
        return df

    def register(self, name: str) -> DataFrame:
        """Read the table and register it as a temporary view with the same name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def replace(self, name: str, rows: DataFrame, keep_if_empty: bool = False) -> int:
        """Replace the table's rows and schema, and return the number of rows written.

        With ``keep_if_empty``, an existing table is left unchanged if ``rows`` is empty.
        """
        version = self._current(name)
        write_id = self._new_write(name, version)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("n")).write.parquet(
            self._data(name, write_id)
        )
        n_rows = observation.get["n"]
        if n_rows == 0 and keep_if_empty and version.number:
            log.warning("%s: no rows arrived, so the previous table stays", name)
        else:
            self._publish(
                name, version, rows.schema, {_WHOLE_TABLE_PARTITION: [write_id]}, {}
            )
            log.info("%s: wrote %d rows in %s", name, n_rows, self.root.path)
        return n_rows

    def write_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        append: bool = False,
        superseding: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite, or append to, the partitions present in ``rows``.

        ``partition_expr`` must evaluate to a non-null integer for every row. The same commit removes
        the writes listed in ``superseding`` and merges ``notes`` into the table metadata. An
        unpartitioned table is replaced entirely.
        """
        version = self._current(name)
        if append and _WHOLE_TABLE_PARTITION in version.folders:
            raise ValueError(f"Table {name} has no partitions to append to")
        write_id = self._new_write(name, version)
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._data(name, write_id)
        )

        folders = {
            part: [
                folder
                for folder in existing_folders
                if _get_write_id(folder) not in superseding
            ]
            for part, existing_folders in version.folders.items()
            if part != _WHOLE_TABLE_PARTITION
        }
        for entry in self.root.names(f"{name}/data/{write_id}"):
            column, _, part = entry.partition("=")
            if column == _PARTITION_COLUMN:
                retained_folders = folders.get(part, []) if append else []
                folders[part] = [*retained_folders, f"{write_id}/{entry}"]
        self._publish(
            name, version, rows.schema, folders, {**version.notes, **(notes or {})}
        )

    def free_superseded(self, name: str) -> list[str]:
        """Delete this run's superseded writes, and return the paths of those from other runs.

        Writes from other runs are left to the warehouse owner's retention policy. Active data and
        in-progress writes are never deleted, but a DataFrame read before the last write may now fail.
        """
        active_ids = set(self.writes(name))
        pending_prefix = _write_prefix(self._current(name))
        stored_ids = self.root.names(f"{name}/data")
        stale_ids = [
            write_id
            for write_id in stored_ids
            if write_id not in active_ids and not write_id.startswith(pending_prefix)
        ]
        remaining_ids = [
            write_id
            for write_id in stale_ids
            if not self.root.remove_own(f"{name}/data/{write_id}")
        ]
        return [self._data(name, write_id) for write_id in remaining_ids]

    def _new_write(self, name: str, version: _TableVersion) -> str:
        return self.root.new_folder(f"{name}/data", _write_prefix(version))

    def _data(self, name: str, folder: str) -> str:
        return f"{self.root.path}/{name}/data/{folder}"

    def _current(self, name: str) -> _TableVersion:
        """Return the latest version, listing the directory only on a missing or stale cache entry."""
        cached_version = self._seen.get(name)
        if cached_version is None or self.root.has_file(
            _version_file_path(name, cached_version.number + 1)
        ):
            files = [
                file
                for file in self.root.names(f"{name}/versions")
                if file.endswith(".json")
            ]
            version_json = (
                self.root.read_text(f"{name}/versions/{files[-1]}") if files else "{}"
            )
            self._seen[name] = _TableVersion(**json.loads(version_json))
        return self._seen[name]

    def _publish(
        self,
        name: str,
        previous: _TableVersion,
        schema: StructType,
        folders: dict,
        notes: dict,
    ) -> None:
        version = _TableVersion(previous.number + 1, schema.jsonValue(), folders, notes)
        self.root.create_text(
            _version_file_path(name, version.number), json.dumps(vars(version))
        )
        self._seen[name] = version


def _version_file_path(table: str, version_number: int) -> str:
    return f"{table}/versions/{version_number:010d}.json"


def _write_prefix(previous: _TableVersion) -> str:
    return f"{previous.number + 1:010d}"


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]

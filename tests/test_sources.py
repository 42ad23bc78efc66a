"""Test input table reads, scratch storage and warehouse writes."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statloom import session
from statloom.sources import files
from statloom.sources.merges import FAN_IN, KeyedTable
from statloom.sources.tables import InputError, read_table
from statloom.sources.warehouse import ROOT_SETTING, Warehouse
from tests.support import assert_rows, at, make_document, collect_rows

KEYED_TABLE = KeyedTable("figures", keys=("key",), bucket_by="key", order=("load",))


def make_failing_df(spark):
    return spark.range(0, 100, numPartitions=4).filter(
        "assert_true(id < 99, 'lost') IS NULL"
    )


def make_keyed_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t (key, load, value)"
    )


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="Table cities can't be read"):
        read_table(spark, str(tmp_path), "cities")
    spark.sql("SELECT 'Oslo' AS city").write.parquet(f"{tmp_path}/cities.parquet")
    with pytest.raises(InputError, match="lacks column country_code, area_code"):
        read_table(spark, str(tmp_path), "cities")


def test_dataset_partition_column_is_read_as_string(spark, tables, tmp_path):
    data_dir = tables(landed_documents=[make_document(1, "dense", "{}", "07129")])
    writer = read_table(spark, data_dir, "landed_documents").write.partitionBy(
        "dataset"
    )
    writer.parquet(f"{tmp_path}/landed_documents.parquet")
    partitioned_df = read_table(spark, str(tmp_path), "landed_documents")
    assert collect_rows(partitioned_df.select("dataset")) == [("07129",)]


def test_scratch_data_is_written_to_shared_dir(spark):
    (file,) = session.materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert session.get_shared_dir(spark).removeprefix("file:") in file
    assert Warehouse(spark).root.path.startswith(session.get_shared_dir(spark))


def test_warehouse_root_defaults_to_session_config(spark, configure, warehouse):
    configure({ROOT_SETTING: warehouse.root.path})
    Warehouse(spark).replace("t", spark.range(2))
    assert warehouse.read("t").count() == 2


def test_replace_updates_rows_and_schema_without_affecting_earlier_snapshot(
    spark, warehouse
):
    assert warehouse.replace("t", spark.range(3)) == 3
    snapshot_df = warehouse.read("t")
    assert warehouse.replace("t", spark.sql("SELECT 'x' AS text")) == 1
    assert collect_rows(Warehouse(spark, warehouse.root.path).read("t")) == [("x",)]
    assert snapshot_df.count() == 3
    assert warehouse.tables() == ["t"]


def test_empty_result_replaces_table_unless_keep_if_empty(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    assert warehouse.replace("t", spark.range(0), keep_if_empty=True) == 0
    assert warehouse.read("t").count() == 3
    warehouse.replace("t", spark.range(0))
    assert warehouse.read("t").count() == 0


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("t", make_failing_df(spark))
    with pytest.raises(LookupError):
        warehouse.read("t")
    warehouse.write_partitions("t", spark.range(3), F.col("id"))
    with pytest.raises(Exception, match="lost"):
        warehouse.write_partitions("t", make_failing_df(spark), F.col("id") % 2)
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("t", make_failing_df(spark))
    assert_rows(warehouse.read("t"), [(0,), (1,), (2,)])


def test_create_text_does_not_overwrite_existing_file(warehouse):
    warehouse.root.create_text("note", "first")
    with pytest.raises(FileExistsError):
        warehouse.root.create_text("note", "second")
    assert warehouse.root.read_text("note") == "first"


def test_cleanup_preserves_live_rows_and_dirs_from_other_runs(
    spark, warehouse, monkeypatch
):
    warehouse.replace("t", spark.range(1))
    previous_run_dirs = warehouse.folders("t")
    monkeypatch.setattr(files, "_MADE_IN_THIS_RUN", set())
    warehouse.replace("t", spark.range(2))
    (superseded_dir,) = warehouse.folders("t")
    warehouse.write_partitions("t", spark.range(3), F.col("id"))
    warehouse.write_partitions("t", spark.range(1), F.col("id"))
    assert warehouse.free_superseded("t") == previous_run_dirs
    assert Path(*previous_run_dirs).exists() and not Path(superseded_dir).exists()
    assert_rows(warehouse.read("t"), [(0,), (1,), (2,)])


def test_upsert_is_idempotent_and_preserves_existing_files(spark, warehouse):
    KEYED_TABLE.upsert(
        warehouse, make_keyed_df(spark, (1, 5, "kept"), (2, 5, "old"), (11, 5, "apart"))
    )
    dirs_before = set(warehouse.folders(KEYED_TABLE.name))
    batch_df = make_keyed_df(spark, (1, 4, "late"), (2, 6, "revised"), (21, 1, "new"))
    for _ in range(2):
        KEYED_TABLE.upsert(warehouse, batch_df)
    expected = [(1, 5, "kept"), (2, 6, "revised"), (11, 5, "apart"), (21, 1, "new")]
    assert_rows(warehouse.read(KEYED_TABLE.name), expected)
    assert dirs_before < set(warehouse.folders(KEYED_TABLE.name))


@pytest.mark.parametrize(
    ("merge", "winner"),
    [
        (KEYED_TABLE.upsert, (1, 5, "first")),
        (KEYED_TABLE.overwrite, (1, 4, "second")),
        (
            lambda warehouse, batch_df: KEYED_TABLE.append_new(
                warehouse, batch_df, lambda df: df
            ),
            (1, 5, "first"),
        ),
    ],
    ids=["upsert", "overwrite", "append_new"],
)
def test_compaction_preserves_rows_and_buckets(
    spark, warehouse, configure, merge, winner
):
    merge(warehouse, make_keyed_df(spark, (1, 5, "first"), (11, 5, "apart")))
    configure({session.MERGE_BUCKETS: 3})
    merge(warehouse, make_keyed_df(spark, (1, 4, "second")))
    expected = [winner, (11, 5, "apart")]
    for key in range(2, FAN_IN):
        assert_rows(
            warehouse.read(KEYED_TABLE.name).select("key", "load", "value"), expected
        )
        expected.append((key, 1, "later"))
        merge(warehouse, make_keyed_df(spark, expected[-1]))
    assert len(warehouse.writes(KEYED_TABLE.name)) == 1
    assert_rows(
        warehouse.read(KEYED_TABLE.name).select("key", "load", "value"), expected
    )

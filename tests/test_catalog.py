"""Tests for publishing views and marts as persistent catalog objects."""

import uuid

import pytest
from statloom.plans import marts, staging
from statloom.plans.catalog import publish_table, publish_warehouse_catalog
from tests.support import collect_rows, write_table

TYPE_NAMES = {"int64": "bigint", "bool": "boolean", "date32": "date"}


@pytest.fixture
def schemas():
    """Return unique staging and marts schema names to keep tests isolated."""
    return tuple(f"{layer}_{uuid.uuid4().hex}" for layer in ("staging", "marts"))


def test_publish_table_handles_schema_change_and_refuses_to_replace_managed_table(
    spark, warehouse, schemas
):
    spark.sql(f"CREATE SCHEMA {schemas[1]}")
    for query in ("SELECT 1 AS n", "SELECT 'x' AS text"):
        warehouse.replace("t", spark.sql(query))
        publish_table(warehouse, "t", schemas[1])
    assert collect_rows(spark.table(f"{schemas[1]}.t")) == [("x",)]

    spark.range(2).write.saveAsTable(f"{schemas[1]}.owned")
    warehouse.replace("owned", spark.range(1))
    with pytest.raises(ValueError, match="left alone"):
        publish_table(warehouse, "owned", schemas[1])

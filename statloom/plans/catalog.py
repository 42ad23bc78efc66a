"""Publish the staging views and marts to the Spark catalog, for consumers without this library.

Entries live as long as the catalog: permanently with a metastore, and across all sessions of the
application with Spark's in-memory catalog. A mart is an external table over its current warehouse
directory. A rebuild writes a new directory and then updates the table location, so a table never
mixes rows from two builds, and dropping it deletes no data.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.rules import is_present, literal, quote_identifier
from statloom.operators.panel import union_sources
from statloom.plans import marts, staging
from statloom.plans.build import attempt_marts
from statloom.plans.steps import StepsFailed, attempt_all
from statloom.sources.files import Folder
from statloom.sources.tables import read_table, table_sql
from statloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CATALOG_REPORT = "catalog_report"


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    staging_schema: str = "staging",
    marts_schema: str = "marts",
    free_superseded: bool = False,
) -> DataFrame:
    """Register all staging views and marts in the catalog and return a profile of their columns.

    The profile is computed in a new session, which resolves the entries by name only. If a model
    fails, its previous entry stays readable, the rest are published, and ``StepsFailed`` is raised.

    With ``free_superseded``, a mart's superseded directories are deleted after its location is
    updated, provided this run wrote them. Directories from earlier runs are only logged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    input_path = Folder(spark, data_dir).absolute_path()
    for schema in (staging_schema, marts_schema):
        location = literal(f"{warehouse.root.absolute_path()}/schemas/{schema}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {location}"
        )
    raw_tables = {}

    def publish_view(model: staging.StagingModel) -> None:
        raw_df = read_table(spark, input_path, model.source)
        query = model.query(table_sql(input_path, model.source))
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(staging_schema)}.{model.name} AS {query}"
        )
        raw_tables[model] = raw_df

    def publish_mart(mart: marts.Mart) -> None:
        publish_table(warehouse, mart.name, marts_schema)
        if free_superseded and (stale_dirs := warehouse.free_superseded(mart.name)):
            log.warning(
                "%s: earlier runs left these superseded folders: %s",
                mart.name,
                stale_dirs,
            )

    errors = attempt_all(
        spark, {model.name: partial(publish_view, model) for model in staging.MODELS}
    )
    errors |= attempt_marts(warehouse, raw_tables, publish_mart)
    if errors:
        raise StepsFailed(errors) from next(iter(errors.values()))

    new_session = spark.newSession()
    profiles = [
        _profile_columns(new_session, "staging", staging_schema, model.name)
        for model in staging.MODELS
    ]
    profiles += [
        _profile_columns(new_session, "marts", marts_schema, mart.name)
        for mart in marts.MARTS
    ]
    Warehouse(new_session, warehouse.root.path).replace(
        CATALOG_REPORT, union_sources(profiles)
    )
    return warehouse.register(CATALOG_REPORT)


def publish_table(warehouse: Warehouse, name: str, schema: str) -> None:
    """Create or update external table ``schema.name`` over a full-refresh warehouse table."""
    spark = warehouse.spark
    table_name = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    df = warehouse.read(name)
    (table_dir,) = warehouse.folders(name)
    location = literal(Folder(spark, table_dir).absolute_path())
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} exists and isn't an external table, so it is left alone"
            )
        if spark.table(table_name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {table_name}")
    columns_ddl = ", ".join(
        f"{quote_identifier(column)} {dtype}" for column, dtype in df.dtypes
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet LOCATION {location}"
    )


def _profile_columns(
    spark: SparkSession, layer: str, schema: str, model_name: str
) -> DataFrame:
    """Return the row and missing-value counts for each column of a table or view, in one scan."""
    table_name = f"{quote_identifier(schema)}.{model_name}"
    df = spark.table(table_name)
    is_view = spark.catalog.getTable(table_name).tableType == "VIEW"

    def build_stats_expr(position: int, name: str, dtype: str) -> str:
        has_value = (
            is_present(quote_identifier(name))
            if dtype == "double"
            else f"{quote_identifier(name)} IS NOT NULL"
        )
        return f"""struct(
            {literal(name)} AS column_name, {position}L AS position, {literal(dtype)} AS data_type,
            count(*) AS row_count, count_if(NOT ({has_value})) AS n_missing)"""

    stats_sql = ", ".join(
        build_stats_expr(i, *column) for i, column in enumerate(df.dtypes)
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").select(
        F.lit(layer).alias("layer"),
        F.lit(model_name).alias("model"),
        F.lit("view" if is_view else "table").alias("kind"),
        F.inline("columns"),
    )

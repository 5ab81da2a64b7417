"""Making a lakehouse available to Spark SQL under its own names, such as ``gold.mart_hourly_demand``.

The names are views in Spark's catalog that point at the files and own no data. They are derived from the folders
alone, so any later session can have them without a metastore.
"""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.contract import YELLOW_CONTRACT
from farehouse.plans.build import BRONZE_TRIPS
from farehouse.session import NANOS_AS_LONG_KEY
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.parquet import (
    DATA_FILES,
    list_data_files,
    literal_path,
    collapse_paths,
    plan_scans,
    sql_name,
    sql_string,
)
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse

# Sessions in a Spark application share a catalog, so a view name can refer to only one lakehouse at a time.
_CATALOG_LOCK = threading.Lock()


def run_sql(lake: Lakehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the lakehouse's tables, views and currently landed raw files."""
    with _CATALOG_LOCK:
        register_views(lake)
        return lake.spark.sql(statement)


def describe_catalog(lake: Lakehouse) -> DataFrame:
    """List every queryable relation with its row count and, for trip data, its pickup time range."""

    def build_summary_sql(name: str) -> str:
        layer, _, relation = name.partition(".")
        columns = {column.lower() for column in lake.spark.table(name).columns}
        pickup_expr = next(
            iter(columns & {"pickup_at", YELLOW_CONTRACT.pickup}),
            "CAST(NULL AS timestamp_ntz)",
        )
        return f"""SELECT '{layer}' AS layer, '{relation}' AS relation, count(*) AS row_count,
            min({pickup_expr}) AS first_pickup_at, max({pickup_expr}) AS last_pickup_at FROM {name}"""

    with _CATALOG_LOCK:
        view_names = register_views(lake)
        if not view_names:
            raise FileNotFoundError(
                f"There is nothing in {lake.raw.root} or {lake.warehouse.root}"
            )
        return lake.spark.sql(" UNION ALL ".join(map(build_summary_sql, view_names)))


def register_views(lake: Lakehouse) -> list[str]:
    """Register catalog views for the raw yellow trips and every stored table and view, and return their names.

    Call again after landing or building. Also configures the session to read the nanosecond timestamps that raw
    files may contain.
    """
    spark, warehouse = lake.spark, lake.warehouse
    spark.conf.set(NANOS_AS_LONG_KEY, "true")
    view_queries = {
        table: _select_table_sql(warehouse, table) for table in warehouse.tables()
    }
    if lake.raw.has_feed("yellow"):
        bronze_sql = _select_files_sql(
            spark, lake.raw.paths("yellow"), lake.raw.path("yellow")
        )
        view_queries[BRONZE_TRIPS] = bronze_sql or _select_empty_sql(
            lake.raw.scan("yellow")
        )
    for view, definition in warehouse.views().items():
        view_queries[view] = (
            f"SELECT {', '.join(map(sql_name, definition['columns']))} FROM {definition['source']}"
        )
    for name, query in view_queries.items():
        layer = name.partition(".")[0]
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {sql_string(f'{warehouse.root}/_catalog/{layer}')}"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return list(view_queries)


def _select_table_sql(warehouse: Warehouse, table: str) -> str:
    spark = warehouse.spark
    table_dir = warehouse.location(table)
    df = warehouse.read(table)
    if not Storage(spark).holds_parquet(table_dir):
        return _select_empty_sql(df)
    if warehouse.read_tag(table, "drifted"):
        return _select_files_sql(
            spark, collapse_paths(spark, list_data_files(spark, table_dir)), table_dir
        )
    return f"SELECT {', '.join(map(sql_name, df.columns))} FROM parquet.{sql_name(table_dir)}"


def _select_empty_sql(df: DataFrame) -> str:
    return f"SELECT inline(CAST(array() AS array<struct<{df.schema.toNullable().toDDL()}>>))"


def _select_files_sql(spark: SparkSession, paths: Sequence[str], root: str) -> str:
    """Return the SQL equivalent of ``scan_union_by_name``, or an empty string if there are no paths."""
    columns_by_source = {}
    for scan in plan_scans(spark, paths, root):
        relative_paths = (
            literal_path(path.removeprefix(f"{scan.base}/")).replace(",", "\\,")
            for path in scan.paths
        )
        pattern = f"{literal_path(scan.base)}/{{{','.join(relative_paths)}}}"
        options = f"pathGlobFilter = '{DATA_FILES}', mergeSchema = 'true', basePath = {sql_string(scan.base)}"
        source = f"parquet.{sql_name(pattern)} WITH ({options})"
        columns = scan.columns(spark.sql(f"FROM {source}").dtypes)
        columns_by_source[source] = {
            name.lower(): expr for name, expr in columns.items()
        }
    column_names = dict.fromkeys(
        name for columns in columns_by_source.values() for name in columns
    )

    def align_columns(columns: dict[str, str]) -> str:
        return ", ".join(
            f"{columns.get(name, 'NULL')} AS {sql_name(name)}" for name in column_names
        )

    return " UNION ALL ".join(
        f"SELECT {align_columns(columns)} FROM {source}"
        for source, columns in columns_by_source.items()
    )

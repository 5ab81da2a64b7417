"""The warehouse: named Parquet tables in layers, such as ``silver.yellow_trips_clean``."""

import json
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.operators.combine import overlay
from farehouse.session import run_concurrently, unsorted_writes
from farehouse.sources.parquet import scan_partitioned_parquet, sql_name
from farehouse.sources.storage import Storage

MAX_ROWS_PER_FILE = 10_000_000

SCHEMA_FILE = "_schema.json"
VIEW_FILE = "_view.json"


class Warehouse:
    """Stores each table ``layer.name`` as plain Parquet in the directory ``root/layer/name``.

    The schema is saved in a sidecar file so that empty tables can be read. New tables are written to a staging
    directory and renamed into place, and previous versions are archived under ``_superseded``. Only one job at a
    time may write to a table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark)
        self._lock = threading.Lock()

    def path(self, table: str) -> str:
        """Return a table's directory, validating the name to prevent path traversal."""
        if not re.fullmatch(r"[^\W_]\w*\.\w+", table):
            raise ValueError(f"A table is named layer.name, not {table!r}")
        return f"{self.root}/{table.replace('.', '/')}"

    def location(self, table: str) -> str:
        """Return a table's current location: its directory, or its ``_ready`` path after an interrupted publish."""
        return next(iter(self._waiting(table)), self.path(table))

    def exists(self, table: str) -> bool:
        return self._schema(self.location(table)) is not None

    def tables(self) -> list[str]:
        """Return the names of all stored tables."""
        return self._names(SCHEMA_FILE)

    def views(self) -> dict[str, dict]:
        """Return each view's definition (``source`` table and ``columns``), keyed by view name."""
        return {
            view: self._view(self.location(view)) for view in self._names(VIEW_FILE)
        }

    def read(self, table: str) -> DataFrame:
        """Read a table or view. Raises ``FileNotFoundError`` if it does not exist."""
        table_dir = self.location(table)
        schema = self._schema(table_dir)
        if schema is None:
            if view := self._view(table_dir):
                return self.read(view["source"]).select(*view["columns"])
            raise FileNotFoundError(
                f"The warehouse at {self.root} has no table {table}"
            )
        if self._storage.exists(
            f"{table_dir}/_tag-drifted"
        ) and self._storage.holds_parquet(table_dir):
            return scan_partitioned_parquet(self.spark, table_dir)
        return (
            self.spark.read.schema(schema)
            .parquet(table_dir)
            .selectExpr(*map(sql_name, schema.names))
        )

    @contextmanager
    def replacing(self) -> Iterator["Warehouse"]:
        """Yield an empty staging warehouse whose tables are committed atomically on exit, or discarded on error.

        Existing tables remain readable in the meantime. A single rename into ``_ready`` commits all staged tables.
        """
        with self._storage.temporary_path(self.root) as temp_dir:
            staging = _StagingWarehouse(self.spark, f"{temp_dir}/draft")
            yield staging
            if staged_tables := staging._names(f"{{{SCHEMA_FILE},{VIEW_FILE}}}"):
                # Finish any interrupted publish first, so that a table never has two pending versions.
                self._move_into_place(staged_tables)
                with self._storage.handed_over(staging.root, f"{self.root}/_ready"):
                    self._move_into_place(staged_tables)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        presorted: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may be derived from that table, and return the stored result.

        If each task's rows are ``presorted`` by the partition columns, they are written one file at a time.
        """
        with self.replacing() as staging:
            staging._create(table, df, partition_by, presorted)
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically overwrite several independent tables and return the stored results."""
        with self.replacing() as staging:
            run_concurrently(
                self.spark,
                (partial(staging._create, table, df) for table, df in tables.items()),
            )
        return {table: self.read(table) for table in tables}

    def define_view(self, view: str, source: str, columns: Sequence[str]) -> None:
        """Save a view of selected columns of a table. It persists across sessions and reflects the current data."""
        with self.replacing() as staging:
            definition = json.dumps({"source": source, "columns": list(columns)})
            self._storage.write_text(f"{staging.path(view)}/{VIEW_FILE}", definition)

    def materialize(
        self, table: str, df: DataFrame, materialization: Literal["table", "view"]
    ) -> DataFrame:
        """Materialize ``df`` as a stored table, or as a temporary view named without the layer prefix."""
        if materialization == "table":
            return self.replace(table, df)
        if materialization != "view":
            raise ValueError(f"A model is a table or a view, not {materialization!r}")
        df.createOrReplaceTempView(table.partition(".")[2])
        return df

    def replace_partition(
        self,
        table: str,
        df: DataFrame,
        partition: Mapping[str, int],
        partition_by: Sequence[str] = (),
        presorted: bool = False,
    ) -> DataFrame:
        """Idempotently overwrite one partition with ``df`` and return the stored partition.

        Partitions may have different schemas, in which case :meth:`read` unions them by column name.
        """
        self._move_into_place([table])
        partition_dir = self._partition_path(table, partition)
        partition_columns = {name: F.lit(value) for name, value in partition.items()}
        data_df = df.drop(*partition)
        schema = df.withColumns(partition_columns).schema
        self._write(data_df, partition_dir, partition_by, presorted)
        with self._lock:
            stored_schema = self._schema(self.path(table))
            if stored_schema is None:
                self._save_schema(table, schema)
            elif stored_schema.simpleString() != schema.simpleString():
                self.write_tag(table, "drifted", "yes")
        return (
            self.spark.read.schema(data_df.schema)
            .parquet(partition_dir)
            .withColumns(partition_columns)
        )

    def partition_values(
        self, table: str, column: str, parent_partition: Mapping[str, int] | None = None
    ) -> list[int]:
        """List the existing values of the top-level partition column, or of the one below ``parent_partition``."""
        partition_dirs = self._storage.matching(
            self._partition_path(table, parent_partition or {}), f"{column}=*"
        )
        return [
            int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
        ]

    def set_aside(self, table: str, partition: Mapping[str, int]) -> None:
        """Remove a partition from a table and archive it under ``_set_aside`` for investigation."""
        archive_dir = f"{self.root}/_set_aside/{table}-{uuid.uuid4().hex}"
        self._storage.move_folder(self._partition_path(table, partition), archive_dir)

    def upsert(self, table: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert rows by key. This rewrites the whole table, so use it for marts and lookups, not trip tables."""
        return self.replace(
            table,
            overlay(self.read(table), updates, keys) if self.exists(table) else updates,
        )

    def read_tag(self, table: str, name: str) -> str:
        """Read a metadata tag, returning an empty string if it is unset. Replacing a table clears its tags."""
        return self._storage.read_text(f"{self.location(table)}/_tag-{name}")

    def write_tag(self, table: str, name: str, value: str) -> None:
        """Write a short metadata tag alongside the table's data files; see :meth:`read_tag`."""
        self._storage.write_text(f"{self.location(table)}/_tag-{name}", value)

    def _waiting(self, table: str) -> list[str]:
        return self._storage.matching(
            self.root, "_ready/*" + self.path(table).removeprefix(self.root)
        )

    def _move_into_place(self, tables: Sequence[str]) -> None:
        with self._lock:
            for table in tables:
                for pending_dir in self._waiting(table):
                    if self._storage.exists(target := self.path(table)):
                        self._storage.move_folder(
                            target,
                            f"{self.root}/_superseded/{table}-{uuid.uuid4().hex}",
                        )
                    self._storage.move_folder(pending_dir, target)

    def _names(self, marker: str) -> list[str]:
        files = self._storage.matching(self.root, f"{{[^_]*,_ready/*/*}}/*/{marker}")
        return sorted({".".join(file.split("/")[-3:-1]) for file in files})

    def _partition_path(self, table: str, partition: Mapping[str, int]) -> str:
        return "/".join(
            [
                self.location(table),
                *(f"{name}={value:d}" for name, value in partition.items()),
            ]
        )

    def _schema(self, table_dir: str) -> StructType | None:
        schema_json = self._storage.read_text(f"{table_dir}/{SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _view(self, view_dir: str) -> dict:
        return json.loads(self._storage.read_text(f"{view_dir}/{VIEW_FILE}") or "{}")

    def _create(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        presorted: bool = False,
    ) -> None:
        self._write(df, self.path(table), partition_by, presorted)
        self._save_schema(table, df.schema)

    def _save_schema(self, table: str, schema: StructType) -> None:
        self._storage.write_text(f"{self.path(table)}/{SCHEMA_FILE}", schema.json())

    @staticmethod
    def _write(
        df: DataFrame, path: str, partition_by: Sequence[str], presorted: bool
    ) -> None:
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        with (
            unsorted_writes(df.sparkSession)
            if partition_by and not presorted
            else nullcontext()
        ):
            writer.options(
                partitionOverwriteMode="static", maxRecordsPerFile=MAX_ROWS_PER_FILE
            ).parquet(path)


class _StagingWarehouse(Warehouse):
    """A warehouse that is not yet visible to readers, so its tables are written without further staging."""

    @contextmanager
    def replacing(self) -> Iterator[Warehouse]:
        yield self

    def _waiting(self, table: str) -> list[str]:
        return []

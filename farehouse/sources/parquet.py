"""Readers for nested Parquet directories with schema drift."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from farehouse.operators.combine import union_by_name
from farehouse.session import run_concurrently
from farehouse.sources.storage import Storage

DATA_FILES = "*.parquet"


class Scan(NamedTuple):
    """A group of paths that can be read in a single Spark scan.

    Spark discovers the ``name=value`` partitions between ``base`` and the files. Partition discovery stops at a
    non-partition directory, so any partition values above it are supplied in ``labels``.
    """

    paths: list[str]
    schema: StructType
    base: str
    labels: tuple[str, ...]

    def columns(self, dtypes: Iterable[tuple[str, str]]) -> dict[str, str]:
        """Return the SQL expression for each output column, given the ``dtypes`` of the scanned DataFrame."""
        pairs = (label.split("=", 1) for label in self.labels)
        literals = {
            name: str(int(value)) if value.isdecimal() else sql_string(value)
            for name, value in pairs
        }
        return {
            name: _timestamp_ntz_sql(name, dtype) for name, dtype in dtypes
        } | literals


def scan_partitioned_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Read all ``*.parquet`` files under ``root`` into one DataFrame, with the partition columns last.

    Other files, such as partial downloads, are ignored. Raises ``FileNotFoundError`` if there are no data files.
    """
    return scan_union_by_name(
        spark, collapse_paths(spark, list_data_files(spark, root)), root
    )


def scan_union_by_name(
    spark: SparkSession, paths: Sequence[str], root: str
) -> DataFrame:
    """Union files or directories under ``root`` by column name, filling missing columns with null and widening types.

    Spark's ``mergeSchema`` cannot reconcile a column that is an integer in one file and a double in another, so
    this runs one scan per distinct schema and partition layout, regardless of how many directories share it.
    """
    if not paths:
        raise FileNotFoundError(f"No Parquet files to read below {root}")

    def read_scan(scan: Scan) -> DataFrame:
        df = (
            _reader(spark)
            .schema(scan.schema)
            .option("basePath", scan.base)
            .parquet(*map(literal_path, scan.paths))
        )
        return df.selectExpr(
            *(
                f"{expr} AS {sql_name(name)}"
                for name, expr in scan.columns(df.dtypes).items()
            )
        )

    scans = plan_scans(spark, paths, root)
    df = union_by_name(map(read_scan, scans))
    data_columns = {name.lower() for scan in scans for name in scan.schema.names}
    return df.select(
        *map(
            sql_name,
            sorted(df.columns, key=lambda name: name.lower() not in data_columns),
        )
    )


def unread_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """Return one placeholder row per record in the Parquet files matching a glob, searching directories recursively.

    No columns are read, so rows can be counted regardless of schema. Use ``dirs/**/name`` to filter by file name.
    """
    dirs, _, name = pattern.partition("/**/")
    return spark.read.schema("unread int").parquet(
        dirs, pathGlobFilter=name or DATA_FILES, recursiveFileLookup=True
    )


def list_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted input files of :func:`unread_rows`. Spark skips names starting with ``_`` or ``.``."""
    try:
        files = unread_rows(spark, pattern).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(
        unquote(file).replace(":///", ":/", 1)
        for file in files
        if file.endswith(".parquet")
    )


def collapse_paths(
    spark: SparkSession,
    selected_files: Sequence[str],
    excluded_files: Iterable[str] = (),
) -> list[str]:
    """Collapse selected files to their parent directory when it has no excluded files and no nested data files."""
    files_by_dir = defaultdict(list)
    for file in selected_files:
        files_by_dir[posixpath.dirname(file)].append(file)
    mixed_dirs = {
        path[: slash.start()]
        for path in (*files_by_dir, *excluded_files)
        for slash in re.finditer("/", path)
    }
    data_dirs = filter(Storage(spark).holds_parquet, files_by_dir)
    return [
        path
        for parent in data_dirs
        for path in (files_by_dir[parent] if parent in mixed_dirs else [parent])
    ]


def plan_scans(spark: SparkSession, paths: Sequence[str], root: str) -> list[Scan]:
    """Group paths into scans by schema and partition layout. Parquet footers are read on the executors."""
    storage = Storage(spark)
    root = storage.qualified(root)
    paths_by_dir = defaultdict(list)
    for path in paths:
        path = path if path.startswith(root) else storage.qualified(path)
        paths_by_dir[
            posixpath.dirname(path) if path.endswith(".parquet") else path
        ].append(path)

    scans: dict[tuple, Scan] = {}
    dir_schemas = run_concurrently(
        spark,
        (partial(_infer_schemas, spark, group) for group in paths_by_dir.values()),
    )
    for directory, schemas in zip(paths_by_dir, dir_schemas, strict=True):
        base, labels, partition_columns = _parse_partition_layout(directory, root)
        for path, schema in schemas.items():
            scans.setdefault(
                (schema, base, partition_columns), Scan([], schema, base, labels)
            ).paths.append(path)
    return list(scans.values())


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition_layout(
    directory: str, root: str
) -> tuple[str, tuple[str, ...], tuple[str, ...]]:
    """Return the base path, the ``name=value`` segments within it, and the partition column names below it.

    The base path ends where the last contiguous sequence of ``name=value`` segments begins.
    """
    matches = list(re.finditer(r"(/[^/=]+=[^/]*)+", directory.removeprefix(root)))
    if not matches:
        return directory, (), ()
    prefix = matches[-1].string[: matches[-1].start()]
    labels = tuple(segment for segment in prefix.split("/") if "=" in segment)
    return root + prefix, labels, tuple(re.findall(r"/([^/=]+)=", matches[-1][0]))


def _infer_schemas(
    spark: SparkSession, paths: Sequence[str]
) -> Mapping[str, StructType]:
    """Infer a merged schema for one directory's paths, falling back to per-file schemas if their types conflict."""
    try:
        return dict.fromkeys(
            paths,
            _reader(spark).parquet(*map(literal_path, paths), mergeSchema=True).schema,
        )
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = paths if len(paths) > 1 else list_data_files(spark, literal_path(paths[0]))
    return {
        path: schema
        for file in files
        for path, schema in _infer_schemas(spark, [file]).items()
    }


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", DATA_FILES)


def _timestamp_ntz_sql(name: str, dtype: str) -> str:
    """Return SQL that normalizes a ``*_datetime`` column to ``TIMESTAMP_NTZ``. Other columns pass through.

    Some writers annotate wall-clock times as UTC instants. Others store nanoseconds, which Spark reads as integers
    when ``spark.sql.legacy.parquet.nanosAsLong`` is enabled.
    """
    micros = {
        "timestamp": f"unix_micros({sql_name(name)})",
        "bigint": f"({sql_name(name)} div 1000)",
    }
    if name.lower().endswith("_datetime") and dtype in micros:
        return (
            f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {micros[dtype]}"
        )
    return sql_name(name)

"""Single-file CSV and JSON exports.

Each file is written by one task, so use these for marts, lookups and reports, whose size scales with the date range
and the number of zones rather than the number of trips. Each file is published atomically.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from farehouse.sources.months import FILE_MONTH, Month
from farehouse.sources.storage import Storage

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and only an unquoted empty field is null.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
WRITE_OPTIONS = {
    "csv": CSV_DIALECT,
    "json": {"ignoreNullFields": False, "timeZone": "UTC"},
}


def export_csv(
    rows: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write a single UTF-8 CSV file with a header, sorted by ``order_by``, overwriting any existing export."""
    sorted_df = (
        rows.repartition(1).sortWithinPartitions(*order_by)
        if order_by
        else rows.repartition(1)
    )
    _export_file(sorted_df, "csv", path)


def export_json(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a JSON document, including null fields and overwriting any existing export."""
    _export_file(df.repartition(1), "json", path)


def export_by_month(
    rows: DataFrame, root: str, file_name: str, order_by: Sequence[Column | str] = ()
) -> list[str]:
    """Write ``root/year=YYYY/month=MM/file_name`` for each file month, all in one job, and return the paths.

    The file extension, ``.csv`` or ``.json``, determines the format.
    """
    storage = Storage(rows.sparkSession)
    file_format = file_name.rpartition(".")[2]
    sorted_df = rows.repartition(*FILE_MONTH).sortWithinPartitions(
        *FILE_MONTH, *order_by
    )
    published_paths = []
    with storage.temporary_path(root) as staging_dir:
        _writer(sorted_df, file_format).partitionBy(*FILE_MONTH).save(staging_dir)
        for part_file in storage.matching(staging_dir, "*/*/part-*"):
            target_path = f"{root}/{Month.of_folder(posixpath.dirname(part_file)).folder}/{file_name}"
            storage.publish_file(part_file, target_path)
            published_paths.append(target_path)
    return published_paths


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema unless one is given. Each file is read in line order."""
    reader = spark.read.options(
        **CSV_DIALECT, **options, multiLine=True, nullValue="\0"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def _export_file(rows: DataFrame, file_format: str, path: str) -> None:
    storage = Storage(rows.sparkSession)
    with storage.temporary_path(posixpath.dirname(path) or ".") as staging_dir:
        _writer(rows, file_format).save(staging_dir)
        (part_file,) = storage.matching(staging_dir, "part-*")
        storage.publish_file(part_file, path)


def _writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    return rows.write.format(file_format).options(
        **WRITE_OPTIONS[file_format], maxRecordsPerFile=0
    )

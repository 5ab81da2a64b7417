"""The raw zone: unmodified source trip files, partitioned as ``TYPE/year=YYYY/month=MM``."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.session import unsorted_writes
from farehouse.sources.months import FILE_MONTH, Month, file_month_filter
from farehouse.sources.parquet import (
    DATA_FILES,
    list_data_files,
    collapse_paths,
    scan_union_by_name,
    unread_rows,
)
from farehouse.sources.storage import Storage

TRIP_TYPES = ("yellow", "green", "fhvhv")

MONTH_FOLDERS = "year=[0-9]*/month=[0-9]*"
EDITION_FILE = "_edition"


class InvalidLandingError(ValueError):
    """Raised when a landing has an invalid trip type or month."""


class MisplacedFileError(ValueError):
    """Raised when a feed has a Parquet file outside any month partition."""


class LandingResult(NamedTuple):
    """The landing status (``landed``, ``replaced``, ``skipped`` or ``empty``) and the month's resulting row count."""

    status: str
    rows: int


class RawZone:
    """Lands month partitions without exposing partial writes, and reads them back as one table.

    Each month is written to a staging directory, renamed into ``_ready`` once complete, then renamed to its final
    path. The previous version is archived under ``_superseded``, which scans ignore. A landing interrupted between
    the renames is completed by the next one. This requires atomic directory renames, which plain object stores lack.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark)

    def path(self, trip_type: str, month: Month | None = None) -> str:
        """Return the directory of a trip type, or of one of its month partitions."""
        _validate_trip_type(trip_type)
        return f"{self.root}/{trip_type}" + (f"/{month.folder}" if month else "")

    def has_feed(self, trip_type: str) -> bool:
        """Return whether a trip type has landed data or a schema-only placeholder."""
        return self._storage.holds_parquet(
            self.path(trip_type)
        ) or self._storage.exists(self._columns_path(trip_type))

    def months(self, trip_type: str) -> list[Month]:
        """Return the landed months, oldest first."""
        month_dirs = self._storage.matching(self.path(trip_type), MONTH_FOLDERS)
        return sorted(
            Month.of_folder(month_dir)
            for month_dir in month_dirs
            if self._storage.holds_parquet(month_dir)
        )

    def land(
        self, trips: DataFrame, trip_type: str, month: Month, force: bool = False
    ) -> LandingResult:
        """Write trips as one month partition. Overwriting an existing month requires ``force`` and non-empty input."""
        validate_landing(trip_type, month)
        target = self.path(trip_type, month)
        self._publish(trip_type, month)
        already_landed = self._storage.holds_parquet(target)
        if already_landed and not force:
            return LandingResult("skipped", unread_rows(self.spark, target).count())
        with self._storage.temporary_path(self.root) as temp_dir:
            staging_dir = f"{temp_dir}/month"
            trips.drop(*FILE_MONTH).write.parquet(staging_dir)
            row_count = unread_rows(self.spark, staging_dir).count()
            if not row_count:
                return LandingResult(
                    "empty",
                    unread_rows(self.spark, target).count() if already_landed else 0,
                )
            self.commit(staging_dir, trip_type, month)
        return LandingResult("replaced" if already_landed else "landed", row_count)

    def land_months(
        self, trips: DataFrame, trip_type: str, force: bool = False
    ) -> list[Month]:
        """Land trips partitioned by ``file_year`` and ``file_month`` in one pass, and return the months written.

        An empty initial load writes only the schema, so that the feed reads as empty rather than missing.
        """
        for month_dir in self._storage.matching(
            f"{self.root}/_ready/{trip_type}", MONTH_FOLDERS
        ):
            self._publish(trip_type, Month.of_folder(month_dir))
        landed_months = self.months(trip_type)
        with self.staged_months(
            trips if force else trips.filter(~file_month_filter(landed_months))
        ) as staged:
            for month in staged:
                validate_landing(trip_type, month)
            for month, month_dir in staged.items():
                self.commit(month_dir, trip_type, month)
        if not landed_months and not staged:
            trips.limit(0).drop(*FILE_MONTH).write.mode("ignore").parquet(
                self._columns_path(trip_type)
            )
        return list(staged)

    @contextmanager
    def staged_months(
        self, trips: DataFrame, options: Mapping[str, int] | None = None
    ) -> Iterator[dict[Month, str]]:
        """Stage all file months in one pass and yield their directories. Uncommitted ones are deleted on exit."""
        with self._storage.temporary_path(self.root) as temp_dir:
            with unsorted_writes(trips.sparkSession):
                trips.write.options(**options or {}).partitionBy(*FILE_MONTH).parquet(
                    temp_dir
                )
            yield {
                Month.of_folder(month_dir): month_dir
                for month_dir in self._storage.matching(temp_dir, "*=*/*=*")
            }

    def commit(self, staging_dir: str, trip_type: str, month: Month) -> None:
        """Publish a fully written staging directory as the month's partition."""
        if self._storage.exists(self.path(trip_type, month)):
            self._storage.write_text(
                f"{staging_dir}/{EDITION_FILE}", str(self.edition(trip_type, month) + 1)
            )
        self._storage.move_folder(staging_dir, self._ready_path(trip_type, month))
        self._publish(trip_type, month)

    def edition(self, trip_type: str, month: Month) -> int:
        """Return the month's version: the number of times it has been replaced."""
        return int(
            self._storage.read_text(f"{self.path(trip_type, month)}/{EDITION_FILE}")
            or 0
        )

    @staticmethod
    def month_of(trip_type: str, file: str) -> Month:
        """Parse the month partition from a file path at any depth. Raises :class:`MisplacedFileError` if absent."""
        match = re.search(rf"/{trip_type}/year=(\d+)/month=(0?[1-9]|1[0-2])/", file)
        if not match:
            raise MisplacedFileError(
                f"{file} lies in no {trip_type}/year=YYYY/month=MM folder"
            )
        return Month(int(match[1]), int(match[2]))

    def paths(self, trip_type: str, pattern: str | None = None) -> list[str]:
        """Return the input paths for all landed files, or for those found recursively under a glob ``pattern``.

        The pattern may be relative to the trip type's directory, as in ``year=2024``. Raises
        :class:`MisplacedFileError` rather than silently skipping a file outside any month partition.
        """
        landed_files = list_data_files(self.spark, self.path(trip_type))
        selected_files = (
            list_data_files(self.spark, self._glob(trip_type, pattern))
            if pattern
            else landed_files
        )
        for file in selected_files:
            self.month_of(trip_type, file)
        return collapse_paths(
            self.spark, selected_files, set(landed_files) - set(selected_files)
        )

    def scan(self, trip_type: str, pattern: str | None = None) -> DataFrame:
        """Read and union :meth:`paths` by column name, including the ``year`` and ``month`` partition columns."""
        paths = self.paths(trip_type, pattern)
        if (
            not paths
            and not pattern
            and self._storage.exists(self._columns_path(trip_type))
        ):
            null_partition_columns = dict.fromkeys(
                ("year", "month"), F.lit(None).cast("int")
            )
            return self.spark.read.parquet(self._columns_path(trip_type)).withColumns(
                null_partition_columns
            )
        return scan_union_by_name(self.spark, paths, self.path(trip_type))

    def read(self, trip_type: str, pattern: str | None = None) -> DataFrame:
        """Read the bronze table: :meth:`scan` with partition columns renamed to ``file_year`` and ``file_month``."""
        return self.scan(trip_type, pattern).withColumnsRenamed(
            {"year": "file_year", "month": "file_month"}
        )

    def unread_rows(self, trip_type: str, pattern: str | None = None) -> DataFrame:
        """Return one placeholder row per record, including misplaced files, to reconcile counts with :meth:`read`."""
        if not self._storage.exists(self.path(trip_type)):
            return self.read(trip_type)
        return unread_rows(self.spark, self._glob(trip_type, pattern))

    def fingerprint(self, trip_type: str) -> str:
        """Return a digest of the landed files' paths, sizes and modification times, for change detection."""
        if not self._storage.exists(self.path(trip_type)):
            return "no files"
        reader = self.spark.read.format("binaryFile").options(
            pathGlobFilter=DATA_FILES, recursiveFileLookup=True
        )
        files = reader.load(self.path(trip_type))
        count, digest = files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"

    def _glob(self, trip_type: str, pattern: str | None) -> str:
        feed_dir = self.path(trip_type)
        return (
            f"{feed_dir}/{pattern.removeprefix(feed_dir + '/')}"
            if pattern
            else feed_dir
        )

    def _columns_path(self, trip_type: str) -> str:
        return f"{self.root}/_columns/{trip_type}"

    def _ready_path(self, trip_type: str, month: Month) -> str:
        return f"{self.root}/_ready/{trip_type}/{month.folder}"

    def _publish(self, trip_type: str, month: Month) -> None:
        ready_dir = self._ready_path(trip_type, month)
        target = self.path(trip_type, month)
        if not self._storage.exists(ready_dir):
            return
        if self._storage.exists(target):
            self._storage.move_folder(
                target,
                f"{self.root}/_superseded/{trip_type}/{month}-{uuid.uuid4().hex}",
            )
        self._storage.move_folder(ready_dir, target)


def validate_landing(trip_type: str | None, month: Month) -> None:
    """Raise :class:`InvalidLandingError` unless the trip type (matched exactly) and calendar month are valid."""
    _validate_trip_type(trip_type)
    if month.file_year is None or month.file_month not in range(1, 13):
        raise InvalidLandingError(
            f"Year {month.file_year} and month {month.file_month} do not name a calendar month"
        )


def _validate_trip_type(trip_type: str | None) -> None:
    if trip_type not in TRIP_TYPES:
        raise InvalidLandingError(
            f"Trip type must be one of {', '.join(TRIP_TYPES)}, not {trip_type!r}"
        )

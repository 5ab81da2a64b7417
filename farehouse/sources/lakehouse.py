"""Storage layout of a lakehouse."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.lock import exclusive_run
from farehouse.sources.raw_zone import RawZone
from farehouse.sources.scratch import run_folder
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse
from farehouse.sources.zone_lookup import read_zone_csv


@dataclass(frozen=True)
class Lakehouse:
    """Locations of job inputs (raw zone and lookup) and outputs (tables, CSV exports and reports)."""

    raw: RawZone
    lookup_csv: str
    warehouse: Warehouse
    export_dir: str
    report_dir: str

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        raw: str | None = None,
        lookup: str | None = None,
        warehouse: str | None = None,
        exports: str | None = None,
        reports: str | None = None,
    ) -> "Lakehouse":
        """Build the default layout under ``root``, with optional overrides for individual paths."""
        return cls(
            raw=RawZone(spark, raw or f"{root}/raw"),
            lookup_csv=lookup or f"{root}/lookup/zones.csv",
            warehouse=Warehouse(spark, warehouse or f"{root}/warehouse"),
            export_dir=exports or f"{root}/exports",
            report_dir=reports or f"{root}/reports",
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def exclusive(self) -> AbstractContextManager[None]:
        """Return the exclusive lock that a job holds while it modifies the warehouse."""
        return exclusive_run(Storage(self.spark), f"{self.warehouse.root}/_runs")

    def zones(self) -> DataFrame:
        """Read the zone lookup from its CSV file."""
        return read_zone_csv(self.spark, self.lookup_csv)


def create_scratch_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """Create an empty lakehouse in the cluster's shared directory, for runs that must be isolated from real data."""
    return Lakehouse.under(spark, run_folder(spark, label))


def create_scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create a lakehouse with :func:`create_scratch_lakehouse` and return its warehouse."""
    return create_scratch_lakehouse(spark, label).warehouse

"""Helpers for file months, the partitions in which trips are delivered, replaced and released."""

import calendar
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import any_of

FILE_MONTH = ("file_year", "file_month")


class Month(NamedTuple):
    """The year and month that a source file covers. Instances sort chronologically."""

    file_year: int
    file_month: int

    def __str__(self) -> str:
        return f"{self.file_year:04d}-{self.file_month:02d}"

    @property
    def folder(self) -> str:
        return f"year={self.file_year:04d}/month={self.file_month:02d}"

    @property
    def first_day(self) -> date:
        return date(self.file_year, self.file_month, 1)

    @property
    def days(self) -> list[date]:
        _, num_days = calendar.monthrange(*self)
        return [date(*self, day) for day in range(1, num_days + 1)]

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a month in ``YYYY-MM`` format."""
        first_day = date.fromisoformat(f"{text}-01")
        return cls(first_day.year, first_day.month)

    @classmethod
    def of_folder(cls, path: str) -> "Month":
        """Parse a month from the last two ``name=number`` segments of a partition path."""
        return cls(
            *(int(segment.partition("=")[2]) for segment in path.split("/")[-2:])
        )


def file_months(trips: DataFrame) -> list[Month]:
    """Return the distinct file months, oldest first. At most twelve small rows per year are collected to the driver."""
    return sorted(Month(*row) for row in trips.select(*FILE_MONTH).distinct().collect())


def file_month_filter(months: Iterable[Month]) -> Column:
    """Build a predicate for the given file months that supports partition and Parquet row group pruning."""
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    return any_of(
        (F.col("file_year") == year) & F.col("file_month").isin(month_nums)
        for year, month_nums in by_year.items()
    )


def folder_pattern(months: Iterable[Month]) -> str:
    """Build a glob pattern for the raw partition directories of one or more months, with or without zero padding."""
    return (
        "{"
        + ",".join(
            f"year={year:04d}/month={{{month},{month:02d}}}" for year, month in months
        )
        + "}"
    )


def pickup_month_filter(months: Iterable[Month]) -> Column:
    """Build a predicate for trips whose ``pickup_month`` is in ``months``, regardless of their file month."""
    return F.col("pickup_month").isin([month.first_day for month in months])


def calendar_dates(months: Iterable[Month]) -> Column:
    """Return an array column of every date in the given months."""
    first_days = F.lit([month.first_day for month in months]).cast("array<date>")
    return F.flatten(
        F.transform(
            first_days, lambda first_day: F.sequence(first_day, F.last_day(first_day))
        )
    )

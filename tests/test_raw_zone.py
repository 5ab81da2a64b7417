"""Tests for landing and scanning monthly files in the raw zone."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farehouse.audits.deliveries import summarise_month_partitions
from farehouse.plans.landing import Feed, apply_landing_requests
from farehouse.session import create_local_df
from farehouse.sources.months import Month
from farehouse.sources.parquet import scan_partitioned_parquet
from farehouse.sources.raw_zone import InvalidLandingError, MisplacedFileError, RawZone
from farehouse.sources.storage import Storage
from tests.rows import crashing, make_trip, values, yellow

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


def write_raw_file(
    raw: RawZone, month: Month | None, relative_path: str, **columns
) -> None:
    file_path = Path(raw.path("yellow", month), relative_path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), file_path)


def test_overwriting_month_requires_force_and_non_empty_input(spark, raw):
    one_trip_df = yellow(spark, [make_trip()])
    two_trips_df = yellow(spark, [make_trip(None), make_trip(None)])
    assert raw.land(one_trip_df.limit(0), "yellow", JANUARY) == ("empty", 0)
    assert raw.months("yellow") == []
    assert raw.land(one_trip_df, "yellow", JANUARY) == ("landed", 1)
    assert raw.land(two_trips_df, "yellow", JANUARY) == ("skipped", 1)
    assert raw.land(two_trips_df, "yellow", JANUARY, force=True) == ("replaced", 2)
    assert raw.land(one_trip_df.limit(0), "yellow", JANUARY, force=True) == ("empty", 2)
    assert values(raw.read("yellow")) == values(two_trips_df)
    assert list(Path(raw.root).glob("yellow/year=2024/month=01/*.parquet"))
    assert not list(Path(raw.root).glob("_work*"))


@pytest.mark.parametrize(
    ("trip_type", "month"),
    [
        ("Yellow", JANUARY),
        ("../yellow", JANUARY),
        ("green", Month(2024, 13)),
        ("green", Month(None, 1)),
    ],
)
def test_land_rejects_invalid_arguments_before_writing(spark, raw, trip_type, month):
    with pytest.raises(InvalidLandingError):
        raw.land(yellow(spark, [make_trip()]), trip_type, month)
    assert not Path(raw.root).exists()


def test_failed_write_preserves_existing_partition(spark, raw):
    raw.land(spark.range(3), "yellow", JANUARY)
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        raw.land(failing_df, "yellow", JANUARY, force=True)
    assert raw.read("yellow").count() == 3


def test_next_landing_recovers_from_crash_between_renames(spark, raw):
    raw.land(yellow(spark, [make_trip()]), "yellow", JANUARY)
    with crashing(Storage, "move_folder", lambda _, source, target: "_ready" in source):
        raw.land(yellow(spark, [make_trip()] * 2), "yellow", JANUARY, force=True)
    assert raw.land_months(
        yellow(spark, [make_trip(), make_trip(file_month=2)]), "yellow"
    ) == [FEBRUARY]
    assert values(raw.read("yellow"), "file_month") == [1, 1, 2]


def test_batched_landing_requests_match_sequential_execution(spark, raw, tmp_path):
    published_df = yellow(
        spark, [make_trip(file_month=month) for month in (1, 2, 2, 3)]
    )
    reissued_df = yellow(
        spark, [make_trip(file_month=month, tip_amount=9) for month in (2, 2, 2, 4)]
    )
    sequential_raw = RawZone(spark, str(tmp_path / "one-by-one"))
    for zone in (raw, sequential_raw):
        zone.land(yellow(spark, [make_trip()] * 5), "yellow", JANUARY)

    def land_month(month: int, forced: bool | None) -> tuple:
        df = reissued_df if forced and month in (2, 4) else published_df
        return sequential_raw.land(
            df.filter(F.col("file_month") == month),
            "yellow",
            Month(2024, month),
            bool(forced),
        )

    requests = [
        (month, forced) for forced in (None, True, False) for month in (1, 2, 4, 5)
    ] + [(3, True)] * 3
    expected = [
        (request_id, *land_month(*request))
        for request_id, request in enumerate(requests)
    ]
    requests_df = create_local_df(
        spark,
        [
            (request_id, "yellow", 2024, *request)
            for request_id, request in enumerate(requests)
        ][::-1],
        "request_id bigint, trip_type string, file_year int, file_month int, forced boolean",
    )
    assert (
        values(
            apply_landing_requests(
                raw, requests_df, {"yellow": Feed(published_df, reissued_df)}
            )
        )
        == expected
    )
    assert values(raw.read("yellow")) == values(sequential_raw.read("yellow"))


def test_partial_downloads_are_excluded_from_rows_and_landed_months(spark, raw):
    raw.land(
        yellow(spark, [make_trip(), make_trip("2003-01-01", total_amount=None)]),
        "yellow",
        JANUARY,
    )
    for month in (JANUARY, FEBRUARY):
        # Simulate an interrupted download with dummy bytes.
        Storage(spark).write_text(
            f"{raw.path('yellow', month)}/file.parquet.part", "PAR1"
        )
    assert raw.months("yellow") == [JANUARY]
    expected = (2024, 1, 2, datetime(2003, 1, 1), datetime(2024, 1, 15, 10), 10.0)
    assert values(summarise_month_partitions(raw.scan("yellow"))) == [expected]


@pytest.mark.parametrize("second_month", [JANUARY, FEBRUARY])
def test_read_merges_schemas_by_name_and_widens_types(raw, second_month):
    write_raw_file(raw, JANUARY, "a.parquet", party=[1], Airport_fee=[1.5])
    write_raw_file(
        raw, second_month, "b.parquet", new_fee=[0.75], airport_fee=[2.5], party=[2.5]
    )
    trips_df = raw.read("yellow")
    assert trips_df.columns == [
        "party",
        "Airport_fee",
        "new_fee",
        "file_year",
        "file_month",
    ]
    assert values(trips_df) == [
        (1.0, 1.5, None, *JANUARY),
        (2.5, 2.5, 0.75, *second_month),
    ]


NESTED_FILES = [
    (JANUARY, "a.parquet"),
    (JANUARY, "vendor2/a.parquet"),
    (JANUARY, "resent [2], final/export.parquet/part-0.parquet"),
    (FEBRUARY, "delivery1/b.parquet"),
    (FEBRUARY, "day=3/a.parquet"),
    (Month(2023, 12), "delivery2/day=4/a.parquet"),
]


def test_nested_files_are_read_exactly_once(raw):
    for i, (month, name) in enumerate(NESTED_FILES):
        write_raw_file(raw, month, name, number=[i + 0.5 if i == 1 else i])
    write_raw_file(raw, JANUARY, "_unfinished/a.parquet", number=[-1])
    expected = [
        (0, 1, None),
        (1.5, 1, None),
        (2, 1, None),
        (3, 2, None),
        (4, 2, 3),
        (5, 12, 4),
    ]
    assert values(raw.read("yellow"), "number", "file_month", "day") == expected
    assert raw.months("yellow") == [(2023, 12), JANUARY, FEBRUARY]
    assert raw.land(raw.spark.range(1), "yellow", FEBRUARY) == ("skipped", 2)


def test_glob_pattern_selects_only_matching_files(raw):
    for i, (month, name) in enumerate(
        [*NESTED_FILES, (FEBRUARY, "delivery1/c.parquet")]
    ):
        write_raw_file(raw, month, name, number=[i])
    expected = {
        "year=2023": [5],
        "year=*/month=0[2-9]": [3, 4, 6],
        f"{raw.path('yellow')}/year=2024/**/b*.parquet": [3],
        "year=2024/month=01/*.parquet": [0],
        "**/c.parquet": [6],
    }
    assert {
        pattern: values(raw.read("yellow", pattern), "number") for pattern in expected
    } == expected
    with pytest.raises(FileNotFoundError):
        raw.read("yellow", "year=1999")


@pytest.mark.parametrize(
    "name",
    ["stray.parquet", "year=2024/stray.parquet", "year=2024/month=13/stray.parquet"],
)
def test_file_outside_month_partition_is_reported_not_skipped(spark, raw, name):
    write_raw_file(raw, JANUARY, "a.parquet", number=[1])
    write_raw_file(raw, None, name, number=[2])
    with pytest.raises(MisplacedFileError, match=name):
        raw.read("yellow")
    assert raw.unread_rows("yellow").count() == 2
    assert values(scan_partitioned_parquet(spark, raw.path("yellow")), "number") == [
        1,
        2,
    ]


def test_read_normalises_parquet_timestamp_types(raw):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    write_raw_file(
        raw,
        Month(2024, 1),
        "a.parquet",
        pickup_datetime=pa.array([dst_gap_time], pa.timestamp("us")),
    )
    write_raw_file(
        raw,
        Month(2024, 2),
        "a.parquet",
        pickup_datetime=pa.array([dst_gap_time], pa.timestamp("ns")),
    )
    write_raw_file(
        raw,
        Month(2024, 3),
        "a.parquet",
        pickup_datetime=[dst_gap_time.replace(tzinfo=UTC)],
    )
    assert values(raw.read("yellow"), "pickup_datetime") == [dst_gap_time] * 3


def test_read_raises_when_feed_has_no_files(raw):
    with pytest.raises(FileNotFoundError):
        raw.read("green")


def test_empty_initial_load_does_not_affect_later_loads(spark, raw):
    trips_df = yellow(spark, [make_trip()])
    raw.land_months(trips_df.limit(0), "yellow")
    empty_fingerprint = raw.fingerprint("yellow")
    assert raw.read("yellow").dtypes == trips_df.dtypes
    raw.land_months(trips_df, "yellow")
    assert values(raw.read("yellow")) == values(trips_df)
    assert raw.fingerprint("yellow") != empty_fingerprint

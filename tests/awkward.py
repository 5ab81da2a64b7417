"""Synthetic tables with a high density of edge cases.

Trips cover only a few days and zones, so ties, chains and overlaps are common. Timestamps fall on or near hour
boundaries, month ends and DST transitions, some with fractional seconds. Any field may be null, a boundary value or
NaN. A third of the yellow rows are duplicates of one trip, and one month has no file.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_TABLES = ("yellow_trips", "yellow_late_files", "green_trips", "fhvhv_trips")

NAN = float("nan")
MONTHS = [(2023, 10), (2023, 11), (2024, 1), (2024, 2), (2024, 3)]
EDGE_TIMESTAMPS = [
    datetime(2023, 10, 1),
    datetime(2023, 10, 8),
    datetime(2023, 10, 25),
    datetime(2023, 10, 31, 23),
    datetime(2023, 11, 5),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 3, 1),
    datetime(2024, 3, 10, 1),
]
LOCATION_IDS = [1, 1, 2, 3, 4, 5, 6, 7, 132, 132, 132, 138, 999]
EDGE_SECONDS = [0, -600, 21600, 21659, 21660, 43200, 2e7]

ZONES = [
    (1, "North", "Old Town", "Inner"),
    (2, "North", "Old Town", "Inner"),
    (3, "North", " old town ", None),
    (4, "Île", 'Quay, "East"', ""),
    (5, None, "Line\nbreak \\ and slash", "Outer"),
    (6, "South", None, "Outer"),
    (7, "", "Unknown", "N/A"),
    (132, "South", "Airport", "Airfield"),
    (138, "South", "", "Airfield"),
]
RELEASE_LINES = [
    "id,borough,zone,service",
    "1,North,Old Town,Inner",
    '"2","North","New, ""Old"" Town",""',
    "",
    '3,North,Stray"Quote,Inner',
    '3,North,"Unclosed,Inner',
    '3,North,"Closed"early,Inner',
    "6,South,First,Outer",
    "006,South,Second ,",
    "999,,N/A,",
    "8,Too,Few",
    "8,Too,Many,Fields,",
    " 8,Padded,Id,Outer",
    "٨,Other,Digit,Outer",
    "1234567890123456789,Long,Id,Outer",
    '9,"""",""",""",Outer',
    "id,borough,zone,service",
]
LANDING_REQUESTS = [
    ("yellow", 2024, 1, True),
    ("yellow", 2024, 1, None),
    ("yellow", 2023, 10, None),
    ("yellow", 2023, 10, True),
    ("yellow", 2023, 12, True),
    ("yellow", 2024, 4, False),
    ("green", 2024, 1, True),
    ("fhvhv", -5, 1, False),
    ("Green", 2024, 1, False),
    (None, 2024, 1, False),
    ("fhvhv", 2024, None, False),
    ("fhvhv", 2024, 13, True),
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    yellow = _generate_taxi_trips(rng, 900, MONTHS)
    hot_key_trip = _generate_taxi_trip(rng, MONTHS) | {
        "pulocationid": 132,
        "passenger_count": 1,
    }
    yellow += [hot_key_trip] * (len(yellow) // 2)
    rng.shuffle(yellow)

    late = [trip for trip in yellow if trip["file_month"] == 1 and rng.random() < 0.9]
    for trip in _generate_taxi_trips(rng, 100, [(2024, 1), (2024, 4)]):
        drifted = {
            "passenger_count": rng.choice([0.5, 1.5, 2.5, 2.7]),
            "ratecodeid": rng.choice([1, 1.5, 2.5, 2.6]),
        }
        late.append(trip | drifted | {"cordon_fee": 0.75})
    green = [
        {name.replace("tpep", "lpep"): value for name, value in trip.items()}
        | {"trip_type": rng.choice([1, 2, None])}
        for trip in _generate_taxi_trips(rng, 150, MONTHS)
    ]
    request_fields = ("trip_type", "file_year", "file_month", "forced")
    return {
        "yellow_trips": yellow,
        "yellow_late_files": late,
        "green_trips": green,
        "fhvhv_trips": [_generate_fhvhv_trip(rng) for _ in range(400)],
        "taxi_zones": [
            dict(zip(("locationid", "borough", "zone", "service_zone"), zone))
            for zone in ZONES
        ],
        "zone_lookup_lines": [
            {"line_no": 5 + 2 * n, "line_text": text}
            for n, text in enumerate(RELEASE_LINES)
        ][::-1],
        "landing_requests": [
            {
                "request_id": n,
                "requested_at": EDGE_TIMESTAMPS[0],
                **dict(zip(request_fields, request)),
            }
            for n, request in enumerate(LANDING_REQUESTS)
        ][::-1],
    }


def write_tables(
    output_dir: Path, schema_dir: str, records_by_table: dict[str, list[dict]]
) -> str:
    for name, records in records_by_table.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def _generate_taxi_trip(rng: random.Random, months: list[tuple[int, int]]) -> dict:
    base_time = (
        rng.choice(EDGE_TIMESTAMPS)
        if rng.random() < 0.99
        else datetime(1969, 12, 31, 23)
    )
    pickup = base_time + timedelta(
        minutes=5 * rng.randrange(30), seconds=rng.choice([0, 0, 0, 1, -1, 0.25, -1e-6])
    )
    pickup_month = (pickup.year, pickup.month)
    year, month = (
        pickup_month
        if pickup_month in months and rng.random() < 0.8
        else rng.choice(months)
    )
    fare = (
        rng.choice([0.0, 7.5, 8.05, 9.35, 10.005, 11.0])
        if rng.random() < 0.97
        else 250.0
    )
    tip = rng.choice([0.0, -0.0, 1.0, 2.47, 3.333])
    return {
        "vendorid": rng.choice([1, 2, 2, 6]),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup
        + timedelta(seconds=rng.choice([0.5, 30, 300, 600, 601.75, 900, 3600, 7200])),
        "passenger_count": rng.choice([0, 1, 1, 2, 5]),
        "trip_distance": rng.choice([0.1, 1.0, 1.005, 2.35, 19.0, 100.0]),
        "ratecodeid": rng.choice([1, 1, 1, 2, 99]),
        "store_and_fwd_flag": rng.choice(["N", "N", "n", "Y ", ""]),
        "pulocationid": rng.choice(LOCATION_IDS),
        "dolocationid": rng.choice(LOCATION_IDS),
        "payment_type": rng.choice([0, 1, 1, 1, 2]),
        "fare_amount": fare,
        "extra": rng.choice([0.0, 0.0, 1.005, NAN, float("inf")]),
        "mta_tax": 0.5,
        "tip_amount": tip,
        "total_amount": round(fare + tip + rng.choice([0, 0.5, 0.5, 3]), 3) + 0.0,
        "file_year": year,
        "file_month": month,
    }


def _generate_taxi_trips(
    rng: random.Random, count: int, months: list[tuple[int, int]]
) -> list[dict]:
    trips = []
    for _ in range(count):
        trip = _generate_taxi_trip(rng, months)
        pickup = trip["tpep_pickup_datetime"]
        total = trip["total_amount"]
        faults = [
            {
                "tpep_dropoff_datetime": pickup
                + timedelta(seconds=rng.choice(EDGE_SECONDS))
            },
            {"trip_distance": rng.choice([0.0, 0.09, 100.01, -1.0, NAN])},
            {"total_amount": rng.choice([0.0, 1000.0, 1000.01, NAN])},
            {rng.choice(["fare_amount", "tip_amount"]): rng.choice([-0.01, NAN])},
            *({name: None} for name in trip if not name.startswith("file_")),
        ]
        for fault, probability in zip(
            faults, [0.08, 0.04, 0.03, 0.02] + [0.015] * len(faults)
        ):
            trip |= fault if rng.random() < probability else {}
        resend_month = dict(zip(("file_year", "file_month"), rng.choice(months)))
        variants = [
            {},
            resend_month,
            {"tip_amount": 9.0},
            {"total_amount": -total},
            {"total_amount": -1.0} | resend_month,
        ]
        trips += [
            trip,
            *(trip | variant for variant in variants * 2 if rng.random() < 0.03),
        ]
    return trips


def _generate_fhvhv_trip(rng: random.Random) -> dict:
    taxi_trip = _generate_taxi_trip(rng, MONTHS)
    pickup = taxi_trip["tpep_pickup_datetime"] + timedelta(days=rng.choice([0, 0, 1]))
    trip = {
        "hvfhs_license_num": rng.choice(["ZL1", "ZL1", "zl1", "ZL2"]),
        "dispatching_base_num": rng.choice(["QX1", " qx1 ", "QX2", "", "  "]),
        "request_datetime": pickup
        - timedelta(seconds=rng.choice([-5, 0, 59.5, 60, 61, 240, 1000])),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup
        + timedelta(minutes=rng.choice([0, 5, 20, 20, 360, 361])),
        "pulocationid": taxi_trip["pulocationid"],
        "dolocationid": taxi_trip["dolocationid"],
        "trip_miles": rng.choice([0.0, 0.1, 3.0, 3.0, 100.0]),
        "base_passenger_fare": rng.choice([-2.0, 0.0, 7.5, 8.05, 20.1, 1000.0, 1000.5]),
        "bcf": 0.27,
        "tips": rng.choice([0.0, 2.0]),
        "driver_pay": rng.choice([-1.0, 5.55, 14.2]),
        "shared_match_flag": rng.choice(["N", "Y", " y", ""]),
        "wav_request_flag": rng.choice(["N", "N", "Y", "y "]),
    }
    partition_values = {name: taxi_trip[name] for name in ("file_year", "file_month")}
    return {
        name: value for name, value in trip.items() if rng.random() > 0.03
    } | partition_values

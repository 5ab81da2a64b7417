"""Individual build steps exposed as named queries, for inspecting or benchmarking them in isolation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions import amounts, clock
from farehouse.operators import column_tests, contract, enrich, gates, marts, silver
from farehouse.operators.contract import YELLOW_CONTRACT
from farehouse.operators.services import YELLOW_COLUMNS
from farehouse.plans import build, drill, quality
from farehouse.session import create_local_df
from farehouse.sources import exports, parquet, zone_lookup
from farehouse.sources.lakehouse import (
    create_scratch_lakehouse,
    create_scratch_warehouse,
)
from farehouse.sources.months import file_months, file_month_filter
from farehouse.sources.scratch import materialize, run_folder
from farehouse.sources.tables import (
    curated_trips,
    read_table,
    table_path,
    taxi_zones,
    yellow_trips,
)


def land_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the green feed one month at a time, and return each month's status and row count."""
    raw = create_scratch_lakehouse(spark, "landing").raw
    trips = read_table(spark, data_dir, "green_trips")
    results = [
        (*month, *raw.land(trips.filter(file_month_filter([month])), "green", month))
        for month in file_months(trips)
    ]
    return create_local_df(
        spark,
        results,
        "file_year int, file_month int, status string, landed_rows bigint",
    )


def scan_partitioned_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the yellow trips and read them back from the raw zone's monthly partitions."""
    raw = create_scratch_lakehouse(spark, "scan").raw
    raw.land_months(yellow_trips(spark, data_dir), "yellow")
    return raw.scan("yellow")


def scan_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and late-arriving yellow files by column name, handling schema drift."""
    paths = [
        table_path(data_dir, table) for table in ("yellow_trips", "yellow_late_files")
    ]
    return parquet.scan_union_by_name(spark, paths, data_dir)


def scan_csv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the zone lookup through CSV with schema inference, and join each zone's raw pickup count."""
    path = create_scratch_lakehouse(spark, "lookup").lookup_csv
    exports.export_csv(taxi_zones(spark, data_dir), path)
    pickup_counts = (
        yellow_trips(spark, data_dir)
        .groupBy("pulocationid")
        .count()
        .toDF("locationid", "pickups")
    )
    return (
        zone_lookup.scan_csv_lookup(spark, path)
        .join(pickup_counts, "locationid", "left")
        .fillna(0, "pickups")
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the clean trips as a table and read them through a view."""
    warehouse = create_scratch_warehouse(spark, "materialized")
    clean = warehouse.materialize(
        build.CLEAN, _build_clean_trips(spark, data_dir), "table"
    )
    return warehouse.materialize("silver.clean_trips", clean, "view")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly mart as CSV and read it back."""
    mart = marts.hourly_demand(curated_trips(spark, data_dir))
    path = f"{run_folder(spark, 'export')}/hourly.csv"
    exports.export_csv(mart, path, marts.export_sort_order(mart))
    return exports.read_csv(spark, path, mart.schema)


def export_quality_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quality report as JSON and read back its status and metrics."""
    report = _build_quality_report(spark, data_dir)
    path = f"{run_folder(spark, 'export')}/{quality.JSON_REPORT}"
    exports.export_json(report, path)
    return spark.read.schema(report.schema).json(path).select("status", "metrics.*")


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted trips in chronological order, with faults injected into 1% of them."""
    accepted = filter_valid_trips(spark, data_dir)
    return drill.inject_earliest_faults(accepted, math.ceil(accepted.count() / 100))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw trip with the validation rules it violates."""
    return contract.add_rejection_reasons(
        yellow_trips(spark, data_dir), YELLOW_CONTRACT.rules()
    )


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that pass all validation rules."""
    return contract.filter_valid_trips(
        yellow_trips(spark, data_dir), YELLOW_CONTRACT.rules()
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving rows that would be quarantined, with their rejection reasons."""
    return contract.quarantine_trips(
        read_table(spark, data_dir, "yellow_late_files"), YELLOW_CONTRACT.rules()
    )


def conform_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw trips to the curated column names and types."""
    return silver.conform_trip_types(yellow_trips(spark, data_dir))


def flag_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the airport flag to each conformed trip."""
    return silver.flag_airport_trips(conform_trip_types(spark, data_dir))


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff times and its duration, counted as minute boundaries crossed."""
    timestamps = conform_trip_types(spark, data_dir).select("pickup_at", "dropoff_at")
    return timestamps.withColumn(
        "duration_minutes", clock.trip_duration_minutes(*timestamps.columns)
    )


def pickup_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup timestamp with its date, hour and weekday."""
    return (
        conform_trip_types(spark, data_dir)
        .select("pickup_at")
        .withColumns(clock.pickup_calendar_parts("pickup_at"))
    )


def tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's tip as an unrounded fraction of its total amount."""
    return yellow_trips(spark, data_dir).select(
        "tip_amount", "total_amount", amounts.tip_rate().alias("tip_rate")
    )


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each trip's tip rate to four decimal places, matching the enriched table."""
    return tip_rate(spark, data_dir).withColumn(
        "tip_rate", amounts.round_measure("tip_rate", 4)
    )


def assign_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the accepted trips and assign surrogate keys in chronological order."""
    return silver.assign_trip_key(
        silver.conform_trip_types(filter_valid_trips(spark, data_dir))
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the clean trips for the model layer."""
    return silver.stage_trips(_build_clean_trips(spark, data_dir))


def label_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a payment method label to each conformed trip."""
    return enrich.label_payment_method(conform_trip_types(spark, data_dir))


def join_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the conformed trips to the zone lookup on pickup location."""
    trips = conform_trip_types(spark, data_dir)
    return enrich.join_zone(
        trips, taxi_zones(spark, data_dir), "pickup_location_id", "pickup"
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the trips without assigning surrogate keys, so no shuffle is needed."""
    return enrich.enrich_trips(
        curated_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def mart_hourly_demand_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model layer's hourly demand mart."""
    return marts.hourly_demand(enrich_trips(spark, data_dir))


def mart_zone_revenue_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model layer's zone revenue mart."""
    return marts.enriched_zone_revenue(enrich_trips(spark, data_dir))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the hourly mart in export order, oldest first."""
    mart = marts.hourly_demand(curated_trips(spark, data_dir))
    return mart.orderBy(*marts.export_sort_order(mart))


def sort_revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the zone mart in export order, highest revenue first."""
    mart = marts.zone_revenue(
        curated_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
    return mart.orderBy(*marts.export_sort_order(mart))


def count_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct pickup zones among accepted trips."""
    return marts.count_distinct_values(
        curated_trips(spark, data_dir), "pickup_location_id", "pickup_zones"
    )


def pipeline_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run summary metrics without building the warehouse."""
    return marts.run_summary(*_build_layers(spark, data_dir))


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each gold mart."""
    return marts.mart_row_counts(_build_marts(spark, data_dir))


def silver_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: at least one trip was accepted."""
    return _evaluate_row_gate(spark, data_dir, "silver_has_rows")


def no_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: no clean trip has a negative fare or total."""
    return _evaluate_row_gate(spark, data_dir, "no_negative_amounts")


def valid_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: every clean trip lasts 1 to 360 minutes."""
    return _evaluate_row_gate(spark, data_dir, "valid_trip_duration")


def valid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: every clean trip covers more than 0 and at most 100 miles."""
    return _evaluate_row_gate(spark, data_dir, "valid_distance")


def location_keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: every clean trip has non-null pickup and dropoff location IDs."""
    return _evaluate_row_gate(spark, data_dir, "location_keys_present")


def trip_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: every clean trip has a unique surrogate key."""
    return gates.evaluate_gates(
        gates.key_counts(_build_clean_trips(spark, data_dir)), ["trip_key_unique"]
    )


def raw_rows_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: the clean and rejected row counts sum to the raw row count."""
    return gates.evaluate_gates(
        gates.layer_counts(*_build_layers(spark, data_dir)), ["raw_rows_reconciled"]
    )


def pickup_zones_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: the zone mart contains no unknown zones."""
    mart = marts.zone_revenue(
        curated_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
    return gates.evaluate_gates(
        gates.mart_counts({gates.ZONE_MART: mart}), ["pickup_zones_resolved"]
    )


def gold_marts_have_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: no mart is empty."""
    return gates.evaluate_gates(
        gates.mart_counts(_build_marts(spark, data_dir)), ["gold_marts_have_rows"]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on every raw column."""
    return column_tests.check_not_null(
        yellow_trips(spark, data_dir), list(YELLOW_COLUMNS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness test on the pickup timestamp, showing why it cannot serve as the trip key."""
    return column_tests.check_unique(conform_trip_types(spark, data_dir), "pickup_at")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gate result with the overall run status, without writing a warehouse."""
    return gates.explode_report_checks(
        _build_quality_report(spark, data_dir).withColumn(
            "run_status", F.col("status")
        ),
        ["run_status"],
    )


def _build_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_trips(yellow_trips(spark, data_dir))


def _build_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    bronze = yellow_trips(spark, data_dir)
    return (
        bronze,
        silver.curate_trips(bronze),
        contract.quarantine_trips(bronze, YELLOW_CONTRACT.rules()),
    )


def _build_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build.gold_marts(curated_trips(spark, data_dir), taxi_zones(spark, data_dir))


def _evaluate_row_gate(spark: SparkSession, data_dir: str, gate_name: str) -> DataFrame:
    return gates.evaluate_gates(
        gates.row_counts(curated_trips(spark, data_dir)), [gate_name]
    )


def _build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze, _, rejected = _build_layers(spark, data_dir)
    clean = materialize(silver.clean_trips(bronze))
    counts = gates.release_counts(
        bronze, clean, rejected, build.gold_marts(clean, taxi_zones(spark, data_dir))
    )
    return gates.quality_report(counts, marts.run_summary(bronze, clean, rejected))

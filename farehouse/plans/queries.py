"""Batch jobs exposed as named queries.

Each takes a Spark session and a data directory, runs its job end to end in an isolated scratch lakehouse, and returns
the job's output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators import marts
from farehouse.operators.combine import union_by_name
from farehouse.operators.contract import YELLOW_CONTRACT, quarantine_trips
from farehouse.operators.enrich import enrich_trips
from farehouse.operators.gates import (
    AIRPORT_MART,
    HOURLY_MART,
    ZONE_MART,
    explode_report_checks,
)
from farehouse.operators.silver import clean_trips, conform_trip_types, curate_trips
from farehouse.plans import (
    build,
    drill,
    housekeeping,
    landing,
    lineage,
    loads,
    lookup,
    merge,
    models,
    monthly_run,
    other_feeds,
    quality,
    release,
)
from farehouse.session import run_concurrently
from farehouse.sources.exports import export_csv, read_csv
from farehouse.sources.lakehouse import (
    Lakehouse,
    create_scratch_lakehouse,
    create_scratch_warehouse,
)
from farehouse.sources.months import FILE_MONTH, file_months
from farehouse.sources.tables import (
    accepted_trips,
    all_service_trips,
    curated_trips,
    late_yellow_files,
    read_table,
    service_feeds,
    taxi_zones,
    yellow_trips,
)
from farehouse.sources.zone_lookup import parse_zone_lines

# Relaxed thresholds for replaying quarantined trips.
RELAXED_CONTRACT = replace(YELLOW_CONTRACT, min_miles=0, max_minutes=720)


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged landing requests to an empty raw zone."""
    reissued = {"yellow": late_yellow_files(spark, data_dir)}
    feeds = {
        name: landing.Feed(trips, reissued.get(name))
        for name, trips in service_feeds(spark, data_dir).items()
    }
    requests = read_table(spark, data_dir, "landing_requests")
    return landing.apply_landing_requests(
        create_scratch_lakehouse(spark, "landing").raw, requests, feeds
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land original and late-arriving files with different schemas, and read them back as one table."""
    raw = create_scratch_lakehouse(spark, "drift").raw
    raw.land_months(late_yellow_files(spark, data_dir), "yellow")
    raw.land_months(yellow_trips(spark, data_dir), "yellow")
    return raw.scan("yellow")


def bronze_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a zone lookup release into a typed table, quarantining malformed lines."""
    return lookup.load_release(
        create_scratch_warehouse(spark, "lookup"),
        read_table(spark, data_dir, "zone_lookup_lines"),
    )


def silver_conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform late-arriving files with schema drift to the curated column names and types."""
    return conform_trip_types(late_yellow_files(spark, data_dir))


def silver_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted trips with conformed types, derived columns and surrogate keys."""
    clean = clean_trips(yellow_trips(spark, data_dir))
    return build.write_initial_load(
        create_scratch_warehouse(spark, "clean"), build.CLEAN, clean
    )


def silver_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips that violate the row contract to the quarantine table, with all their rejection reasons."""
    rejected = quarantine_trips(yellow_trips(spark, data_dir), YELLOW_CONTRACT.rules())
    return build.write_initial_load(
        create_scratch_warehouse(spark, "rejected"), build.REJECTED, rejected
    )


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips enriched with zone names, payment method and tip rate."""
    clean = clean_trips(yellow_trips(spark, data_dir))
    return models.write_enriched(
        create_scratch_warehouse(spark, "enriched"), clean, taxi_zones(spark, data_dir)
    )


def mart_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export demand and revenue by pickup date and hour."""
    return _publish_mart(
        spark, HOURLY_MART, marts.hourly_demand(curated_trips(spark, data_dir))
    )[0]


def mart_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, tips and averages by pickup borough and zone."""
    mart = marts.zone_revenue(
        curated_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
    return create_scratch_warehouse(spark, "mart").replace(ZONE_MART, mart)


def mart_airport_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and export daily airport trip metrics."""
    return _publish_mart(
        spark, AIRPORT_MART, marts.airport_daily(curated_trips(spark, data_dir))
    )[0]


def mart_airport_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write airport trip metrics by day and pickup zone."""
    enriched = enrich_trips(curated_trips(spark, data_dir), taxi_zones(spark, data_dir))
    return create_scratch_warehouse(spark, "mart").replace(
        f"{models.LAYER}.{models.AIRPORT}", marts.airport_by_zone(enriched)
    )


def export_revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone mart as CSV, highest revenue first, and read it back with each row's position."""
    revenue = marts.zone_revenue(
        curated_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
    mart, path = _publish_mart(spark, ZONE_MART, revenue)
    # A single task reads the file sequentially, so the generated IDs are consecutive and in line order.
    return read_csv(spark, path, mart.schema).select(
        (F.monotonically_increasing_id() + 1).alias("position"), "*"
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver, gold and the CSV exports from monthly files; return the run summary."""
    return build.build(_create_landed_lakehouse(spark, data_dir, "build")).drop(
        "completed_at"
    )


def run_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return all nine gate results, including failures."""
    return explode_report_checks(_run_quality_check(spark, data_dir))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse, then read back the exported JSON report."""
    row_counts = F.map_entries("mart_row_counts").cast(
        "array<struct<table_name: string, row_count: bigint>>"
    )
    return _run_quality_check(spark, data_dir).select(
        "status", "checks", "metrics", row_counts.alias("mart_row_counts")
    )


def build_model_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five analytics models from silver and summarise their coverage."""
    return models.describe_models(_build_scratch_models(spark, data_dir))


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics models and run their declared column tests."""
    return models.check_models(_build_scratch_models(spark, data_dir))


def scheduled_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job through silver, then resume it; return each table's row count and the run status."""
    lake = create_scratch_lakehouse(spark, "monthly")
    export_csv(taxi_zones(spark, data_dir), lake.lookup_csv)
    source_trips = yellow_trips(spark, data_dir)
    monthly_run.run_monthly(lake, source_trips, stop_after="silver", retry_delay=0)
    status = monthly_run.run_monthly(lake, source_trips, retry_delay=0)
    tables = {
        table: lake.warehouse.read(table)
        for table in (build.ZONES, build.CLEAN, build.REJECTED, *build.MARTS)
    }
    row_counts = marts.mart_row_counts(
        {build.BRONZE_TRIPS: lake.raw.read("yellow"), **tables}
    )
    return row_counts.withColumnRenamed("rows", "row_count").withColumn(
        "run_status", F.lit(status)
    )


def reload_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, force-land the late-arriving files, rebuild, and return both run summaries."""
    lake = _create_landed_lakehouse(spark, data_dir, "reload")
    previous_summary = lake.warehouse.replace(
        "ops.previous_run_summary", build.build(lake, export=False)
    )
    lake.raw.land_months(late_yellow_files(spark, data_dir), "yellow", force=True)
    summaries = {"before": previous_summary, "after": build.build(lake, export=False)}
    stage_summaries = (
        summary.select(F.lit(stage).alias("stage"), "*")
        for stage, summary in summaries.items()
    )
    return union_by_name(stage_summaries).drop("completed_at")


def gated_month_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts for each month that passes the release gates, and block the rest."""
    lake = create_scratch_lakehouse(spark, "release")
    return release.release_months(
        lake, yellow_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the months, then resume from the run log; return the log."""
    warehouse = create_scratch_warehouse(spark, "backfill")
    bronze = yellow_trips(spark, data_dir)
    loads.backfill(warehouse, bronze, max_months=len(file_months(bronze)) // 2)
    return loads.backfill(warehouse, bronze).drop("load_no")


def late_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the late-arriving files after building silver, and report which months are stale."""
    lake = create_scratch_lakehouse(spark, "reconciliation")
    lake.raw.land_months(yellow_trips(spark, data_dir), "yellow")
    build.build_silver(lake.warehouse, lake.raw.read("yellow"))
    lake.raw.land_months(late_yellow_files(spark, data_dir), "yellow", force=True)
    return loads.reconcile_months(lake.warehouse, lake.raw.read("yellow"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined trips that pass a relaxed contract allowing very short distances and up to 12 hours."""
    warehouse = create_scratch_warehouse(spark, "replay")
    build.build_silver(warehouse, yellow_trips(spark, data_dir))
    return loads.replay_quarantine(warehouse, RELAXED_CONTRACT)


def quarantine_fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into 1% of valid trips and count the row validation outcomes."""
    return drill.run_fault_drill(yellow_trips(spark, data_dir))


def incremental_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly mart, then merge the late-arriving files into it."""
    warehouse = create_scratch_warehouse(spark, "merge")
    merge.merge_hourly(warehouse, yellow_trips(spark, data_dir))
    return merge.merge_hourly(warehouse, late_yellow_files(spark, data_dir))


def incremental_zone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone revenue mart, then merge the late-arriving files into it."""
    warehouse = create_scratch_warehouse(spark, "merge")
    zones = taxi_zones(spark, data_dir)
    merge.merge_zone_revenue(warehouse, yellow_trips(spark, data_dir), zones)
    return merge.merge_zone_revenue(
        warehouse, late_yellow_files(spark, data_dir), zones
    )


def incremental_airport_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airport mart, then merge the late-arriving files into it."""
    warehouse = create_scratch_warehouse(spark, "merge")
    merge.merge_airport(warehouse, yellow_trips(spark, data_dir))
    return merge.merge_airport(warehouse, late_yellow_files(spark, data_dir))


def incremental_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, then append new months from the late-arriving files with new surrogate keys."""
    warehouse = create_scratch_warehouse(spark, "append")
    loads.append_new_months(warehouse, yellow_trips(spark, data_dir))
    loads.append_new_months(warehouse, late_yellow_files(spark, data_dir))
    return loads.read_committed_trips(warehouse).select(
        "trip_sk",
        "load_no",
        "pickup_at",
        "dropoff_at",
        F.col("pickup_location_id").cast("long").alias("pulocationid"),
        F.col("dropoff_location_id").cast("long").alias("dolocationid"),
        "duration_minutes",
    )


def stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new months to a built warehouse and count the mart rows that become stale."""
    warehouse = create_scratch_warehouse(spark, "stale")
    bronze = yellow_trips(spark, data_dir)
    build.build_silver(warehouse, bronze)
    build.build_gold(warehouse, bronze, taxi_zones(spark, data_dir))
    loads.append_new_months(warehouse, late_yellow_files(spark, data_dir))
    return quality.compare_marts(warehouse)


def trace_mart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lineage records with each monthly file's contribution to each gold mart row."""
    clean = curate_trips(yellow_trips(spark, data_dir), FILE_MONTH)
    return lineage.write_lineage(
        create_scratch_warehouse(spark, "lineage"), clean, taxi_zones(spark, data_dir)
    )


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current zone lookup and upsert the new release into it."""
    warehouse = create_scratch_warehouse(spark, "lookup")
    warehouse.replace(build.ZONES, taxi_zones(spark, data_dir))
    return lookup.upsert_release(
        warehouse, read_table(spark, data_dir, "zone_lookup_lines")
    )


def zone_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the new lookup release would reallocate historical revenue between zone names."""
    zones = taxi_zones(spark, data_dir)
    merged_zones = lookup.merge_release(
        zones, parse_zone_lines(read_table(spark, data_dir, "zone_lookup_lines"))
    )
    return lookup.restate_revenue(accepted_trips(spark, data_dir), zones, merged_zones)


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per trip, dropping redelivered duplicates and superseded versions."""
    return housekeeping.deduplicate(
        create_scratch_warehouse(spark, "deduplicated"), yellow_trips(spark, data_dir)
    )


def compact_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the accepted trips into partitions by actual pickup month, and return a manifest of the new layout."""
    compacted = housekeeping.compact(
        create_scratch_warehouse(spark, "compacted"), yellow_trips(spark, data_dir)
    )
    return housekeeping.compaction_manifest(compacted)


def build_green_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate green taxi trips and aggregate them by file month and borough."""
    green_trips = read_table(spark, data_dir, "green_trips")
    return other_feeds.build_green(
        create_scratch_warehouse(spark, "green"),
        green_trips,
        taxi_zones(spark, data_dir),
    )


def build_hire_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate for-hire trips and aggregate fares and driver pay by day and company."""
    return other_feeds.build_hire(
        create_scratch_warehouse(spark, "hire"),
        read_table(spark, data_dir, "fhvhv_trips"),
    )


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips of all three services to one table, validated against a common contract."""
    return other_feeds.write_unified(
        create_scratch_warehouse(spark, "unified"), all_service_trips(spark, data_dir)
    )


def _publish_mart(
    spark: SparkSession, table: str, mart: DataFrame
) -> tuple[DataFrame, str]:
    lake = create_scratch_lakehouse(spark, "mart")
    return lake.warehouse.replace(table, mart), build.export_table(lake, table)


def _create_landed_lakehouse(
    spark: SparkSession, data_dir: str, label: str
) -> Lakehouse:
    lake = create_scratch_lakehouse(spark, label)
    landing_tasks = [
        lambda: lake.raw.land_months(yellow_trips(spark, data_dir), "yellow"),
        lambda: export_csv(taxi_zones(spark, data_dir), lake.lookup_csv),
    ]
    run_concurrently(spark, landing_tasks)
    return lake


def _run_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _create_landed_lakehouse(spark, data_dir, "gates")
    build.build(lake, export=False)
    return quality.check(lake)


def _build_scratch_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = create_scratch_warehouse(spark, "models")
    load_tasks = [
        lambda: build.write_initial_load(
            warehouse, build.CLEAN, clean_trips(yellow_trips(spark, data_dir))
        ),
        lambda: warehouse.replace(build.ZONES, taxi_zones(spark, data_dir)),
    ]
    run_concurrently(spark, load_tasks)
    return models.build_models(warehouse)

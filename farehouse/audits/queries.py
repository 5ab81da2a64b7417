"""Named queries that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.audits import billing, coverage, deliveries, lateness, quarantine, shifts
from farehouse.functions.clock import file_month_start
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.tables import (
    accepted_trips,
    all_service_trips,
    late_yellow_files,
    read_table,
    taxi_zones,
    yellow_trips,
)


def raw_gate_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each unfiltered monthly file against the four row-level gates."""
    return deliveries.precheck_files(yellow_trips(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct values and duplicates in every raw column."""
    return deliveries.profile_columns(yellow_trips(spark, data_dir).drop(*FILE_MONTH))


def schema_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the late files and the green feed are schema-compatible with the yellow build."""
    names = ("yellow_trips", "yellow_late_files", "green_trips")
    tables = {
        name: read_table(spark, data_dir, name).drop(*FILE_MONTH) for name in names
    }
    return deliveries.compare_schemas(tables.pop("yellow_trips"), tables)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that a republished month removes or adds."""
    return deliveries.diff_reissue(
        yellow_trips(spark, data_dir), late_yellow_files(spark, data_dir)
    )


def out_of_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of trips with a pickup outside the file month, per service and file."""
    return lateness.count_trips_by_filing_lag(all_service_trips(spark, data_dir))


def late_trip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate late-arriving trips per month, so an incomplete recent month is not mistaken for a decline."""
    return lateness.estimate_late_trips(all_service_trips(spark, data_dir))


def hire_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire records whose request time, arrival time or reported duration conflicts with the trip times."""
    return deliveries.count_hire_time_conflicts(
        read_table(spark, data_dir, "fhvhv_trips")
    )


def rejection_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each rule per file and vendor."""
    return quarantine.count_rejections_by_vendor(yellow_trips(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected rows per file and vendor for manual review."""
    return quarantine.sample_rejected_rows(yellow_trips(spark, data_dir))


def distance_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a distance for trips rejected only for an invalid distance."""
    return quarantine.suggest_distances(yellow_trips(spark, data_dir))


def unresolved_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trip location ids that do not resolve to a name in the zone lookup."""
    return coverage.find_unresolved_locations(
        all_service_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in which a vendor reported no trips."""
    return coverage.find_feed_gaps(yellow_trips(spark, data_dir))


def non_finite_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the NaN and infinite amounts excluded from all totals, per file and column."""
    return billing.count_non_finite_amounts(yellow_trips(spark, data_dir))


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile itemised charges with the billed total, per file and vendor."""
    return billing.audit_total_mismatches(accepted_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much daily revenue is overstated because reversals are quarantined."""
    return billing.compute_revenue_net_of_reversals(yellow_trips(spark, data_dir))


def flat_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that flat-rate airport trips have the same fare and start or end at an airport."""
    return billing.summarise_flat_fares(accepted_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trips whose billed total is a high outlier for their route."""
    return billing.find_fare_outliers(accepted_trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in distance, total amount and duration between consecutive monthly files."""
    return shifts.compute_distribution_drift(accepted_trips(spark, data_dir))


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone-hours with demand far above their trailing four-week baseline."""
    first_file_month = (
        yellow_trips(spark, data_dir)
        .select(*FILE_MONTH)
        .distinct()
        .agg(F.min(file_month_start()))
    )
    return shifts.detect_demand_surges(
        accepted_trips(spark, data_dir), first_file_month.scalar()
    )


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that span a daylight-saving change, with their true duration."""
    return shifts.find_trips_spanning_clock_changes(yellow_trips(spark, data_dir))

"""Ingestion of new zone lookup releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import round_money
from farehouse.operators.combine import join_aggregates, union_by_name
from farehouse.operators.enrich import join_zone
from farehouse.operators.marts import ZONE_KEYS, trip_and_revenue_aggs
from farehouse.plans.build import ZONES
from farehouse.sources.warehouse import Warehouse
from farehouse.sources.zone_lookup import (
    ZONE_COLUMNS,
    ZONE_TEXT_COLUMNS,
    parse_zone_lines,
)

RELEASE = "bronze.zone_release"
REJECTED_LINES = "bronze.zone_release_rejected"
CHANGES = "ops.zone_changes"


def load_release(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write a release's valid lines to a typed table and invalid lines to a reject table; return their union."""
    parsed = parse_zone_lines(lines)
    tables = warehouse.replace_all(
        {
            RELEASE: parsed.filter("is_valid").select("line_no", *ZONE_COLUMNS),
            REJECTED_LINES: parsed.filter("NOT is_valid").select(
                "line_no", "line_text"
            ),
        }
    )
    return union_by_name(tables.values()).select(
        "line_no", F.isnotnull("locationid").alias("is_valid"), *ZONE_COLUMNS
    )


def merge_release(zones: DataFrame, release: DataFrame) -> DataFrame:
    """Return the lookup merged with a parsed release, with the ``action`` taken for each location ID.

    The last valid line for an ID overwrites all its text columns, even with nulls. IDs missing from the release are
    retained because historical trips still reference them.
    """
    attributes = F.struct(*ZONE_TEXT_COLUMNS)
    latest = (
        release.filter("is_valid")
        .groupBy("locationid")
        .agg(F.max_by(attributes, "line_no").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = zones.select("locationid", attributes.alias("old")).join(
        latest, "locationid", "full"
    )
    return joined.withColumn("final", F.coalesce(new, old)).select(
        "locationid", "final.*", action.alias("action")
    )


def upsert_release(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert a release into the stored lookup, and return the stored change log with one row per location ID."""
    changes = warehouse.replace(
        CHANGES, merge_release(warehouse.read(ZONES), load_release(warehouse, lines))
    )
    warehouse.replace(ZONES, changes.select(*ZONE_COLUMNS))
    return changes


def restate_revenue(
    trips: DataFrame, old_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Compare trips and revenue per pickup borough and zone name under the old and new lookups."""
    totals = trips.groupBy("pulocationid").agg(*trip_and_revenue_aggs())
    version_totals = (
        join_zone(totals, zones, "pulocationid", "pickup")
        .groupBy(*ZONE_KEYS)
        .agg(
            F.sum("trips").alias(f"{version}_trips"),
            round_money(F.sum("revenue")).alias(f"{version}_revenue"),
        )
        for version, zones in {"old": old_zones, "new": new_zones}.items()
    )
    restated = join_aggregates(version_totals, ZONE_KEYS).fillna(0)
    return restated.select(
        *ZONE_KEYS, "old_trips", "new_trips", "old_revenue", "new_revenue"
    )

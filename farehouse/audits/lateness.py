"""Audits of late-arriving and other trips whose file month differs from their pickup month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import safe_divide
from farehouse.functions.clock import file_month_start, month_start
from farehouse.operators.combine import sum_totals
from farehouse.sources.months import FILE_MONTH


def count_trips_by_filing_lag(trips: DataFrame) -> DataFrame:
    """Count each file's rows by lag in months from pickup to filing. Pickups after the file month have negative lag."""
    file_keys = ["service", *FILE_MONTH]
    counts = trips.groupBy(
        *file_keys, month_start("pickup_at").alias("pickup_month")
    ).count()
    return counts.select(
        *file_keys,
        F.months_between(file_month_start(), "pickup_month")
        .cast("int")
        .alias("months_late"),
        F.col("count").alias("trips"),
        (F.col("count") / F.sum("count").over(Window.partitionBy(*file_keys))).alias(
            "share_of_file"
        ),
    )


def estimate_late_trips(trips: DataFrame) -> DataFrame:
    """Count accepted trips per service and pickup month, and estimate how many more will arrive in later files.

    Uses the chain-ladder method: a month of age ``months_old`` is assumed to grow at the rate that older months did
    from the same age. Pickups outside the date range of a service's files are excluded.
    """
    service_window = Window.partitionBy("service")
    trip_count = F.col("trips")
    age = F.col("age")
    months_old = F.months_between(
        F.max("file").over(service_window), "pickup_month"
    ).cast("int")
    file_counts = (
        trips.withColumns(
            {"file": file_month_start(), "pickup_month": month_start("pickup_at")}
        )
        .groupBy("service", "file", "pickup_month")
        .agg(F.count_if("is_accepted").alias("trips"))
        .withColumns(
            {"months_old": months_old, "first_file": F.min("file").over(service_window)}
        )
        .filter("trips > 0 AND months_old >= 0 AND pickup_month >= first_file")
    )
    age_when_filed = F.greatest(
        F.months_between("file", "pickup_month").cast("int"), F.lit(0)
    )
    counts_by_age = file_counts.withColumn(
        "age", F.explode(F.sequence(age_when_filed, "months_old"))
    )
    cumulative = sum_totals(
        counts_by_age, ["service", "pickup_month", "months_old", "age"], ["trips"]
    )

    age_window = Window.partitionBy("service", "age")
    baseline_trips = F.sum(F.when(F.isnotnull("next_trips"), trip_count)).over(
        age_window
    )
    # The oldest month has a row for every age, so using only its rows includes each growth factor exactly once.
    factor = F.when(
        F.col("months_old") == F.max("months_old").over(service_window), F.col("growth")
    )
    remaining_growth = F.coalesce(
        F.product("factor").over(service_window.orderBy(age.desc())), F.lit(1.0)
    )
    return (
        cumulative.withColumn(
            "next_trips",
            F.lead(trip_count).over(
                Window.partitionBy("service", "pickup_month").orderBy(age)
            ),
        )
        .withColumn(
            "growth", safe_divide(F.sum("next_trips").over(age_window), baseline_trips)
        )
        .withColumn("factor", factor)
        .withColumn("expected_late_trips", trip_count * (remaining_growth - 1))
        .filter(age == F.col("months_old"))
        .select("service", "pickup_month", "months_old", "trips", "expected_late_trips")
    )

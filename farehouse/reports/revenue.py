"""Revenue reports by location and time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money, safe_divide, tip_rate
from farehouse.functions.clock import month_start
from farehouse.functions.columns import zero_if_null
from farehouse.operators.combine import sum_totals, densify
from farehouse.operators.enrich import CARD, CASH, join_zone
from farehouse.operators.marts import trip_and_revenue_aggs
from farehouse.operators.services import ROUTE_KEYS
from farehouse.sources.months import Month, calendar_dates, pickup_month_filter


def rollup_by_location(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue, average ticket and route count by zone, borough and city, monthly and for all time.

    Trips are pre-aggregated by month and route, so only those totals are expanded across the six grouping sets.
    """
    totals = trips.groupBy("pickup_month", *ROUTE_KEYS).agg(*trip_and_revenue_aggs())
    location_levels = [["pickup_borough", "pickup_zone"], ["pickup_borough"], []]
    grouping_sets = [
        period + location
        for period in (["pickup_month"], [])
        for location in location_levels
    ]
    subtotals = (
        join_zone(totals, zones, "pulocationid", "pickup")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("trips").alias("trips"),
            round_money(F.sum("revenue")).alias("gross_revenue"),
            safe_divide(F.sum("revenue"), F.sum("trips")).alias("avg_ticket"),
            F.count_distinct(*ROUTE_KEYS).alias("routes"),
        )
    )
    level = (
        F.when(F.isnull("pickup_borough"), "city")
        .when(F.isnull("pickup_zone"), "borough")
        .otherwise("zone")
    )
    return subtotals.select(level.alias("level"), "*")


def daily_trend(
    trips: DataFrame, zones: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Compute revenue per borough for every date in ``months``, with cumulative, rolling and week-over-week metrics."""
    by_zone = (
        trips.filter(pickup_month_filter(months))
        .groupBy("pickup_date", "pulocationid")
        .agg(*trip_and_revenue_aggs())
    )
    enriched = join_zone(by_zone, zones, "pulocationid", "pickup")
    daily = sum_totals(
        enriched, ["pickup_borough", "pickup_date"], ["trips", "revenue"]
    )

    revenue = zero_if_null("revenue")
    date_window = Window.partitionBy("pickup_borough").orderBy(
        F.unix_date("pickup_date")
    )
    month_to_date_window = Window.partitionBy(
        "pickup_borough", month_start("pickup_date")
    ).orderBy("pickup_date")
    return densify(
        daily, ["pickup_borough"], "pickup_date", calendar_dates(months)
    ).select(
        "pickup_borough",
        "pickup_date",
        zero_if_null("trips").alias("trips"),
        round_money(revenue).alias("gross_revenue"),
        round_money(F.sum(revenue).over(month_to_date_window)).alias("month_to_date"),
        F.avg(round_money(revenue))
        .over(date_window.rangeBetween(-6, 0))
        .alias("avg_7d"),
        safe_divide(
            round_money(revenue),
            F.max(round_money(revenue)).over(date_window.rangeBetween(-7, -7)),
        ).alias("week_ratio"),
    )


def zone_ranking(trips: DataFrame) -> DataFrame:
    """Rank pickup zones by revenue within each month, with cumulative share and month-over-month change."""
    totals = trips.groupBy("pickup_month", "pulocationid").agg(
        F.round(exact_sum("total_amount"), 2).alias("revenue")
    )
    month_window = Window.partitionBy("pickup_month")
    rank_window = month_window.orderBy(F.desc("revenue"))
    ranked = totals.select(
        "pickup_month",
        "pulocationid",
        round_money("revenue").alias("gross_revenue"),
        F.rank().over(rank_window).alias("revenue_rank"),
        safe_divide(
            F.sum("revenue").over(rank_window), F.sum("revenue").over(month_window)
        ).alias("cumulative_share"),
    )
    month_index = F.year("pickup_month") * 12 + F.month("pickup_month")
    previous_month_window = (
        Window.partitionBy("pulocationid").orderBy(month_index).rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "previous_rank": F.max("revenue_rank").over(previous_month_window),
            "growth_ratio": safe_divide(
                "gross_revenue", F.max("gross_revenue").over(previous_month_window)
            ),
        }
    )


def payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips by payment method for each month and borough.

    Tip metrics cover card payments only, because cash tips are not recorded.
    """
    is_card = F.col("payment_type").eqNullSafe(CARD)
    is_cash = F.col("payment_type").eqNullSafe(CASH)
    tip_is_known = is_card & (F.col("total_amount") > 0)
    return (
        join_zone(trips, zones, "pulocationid", "pickup")
        .groupBy("pickup_month", "pickup_borough")
        .agg(
            F.count_if(is_card).alias("card_trips"),
            F.count_if(is_cash).alias("cash_trips"),
            F.count_if(~is_card & ~is_cash).alias("other_trips"),
            F.avg(F.when(tip_is_known, (F.col("tip_amount") > 0).cast("int"))).alias(
                "tipped_share"
            ),
            F.avg(F.when(tip_is_known, tip_rate())).alias("avg_tip_rate"),
        )
    )

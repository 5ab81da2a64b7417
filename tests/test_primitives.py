"""Test ordering, joins and sampling against brute-force results, and check partition balance under key skew."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farehouse.operators import joins, sampling
from farehouse.operators.combine import densify, overlay
from farehouse.operators.joins import lookup_join, asof_join, bloom_prefilter
from farehouse.operators.numbering import (
    add_row_numbers,
    add_row_numbers_by_time,
    range_partition_and_sort,
)
from farehouse.operators.quantiles import quantile_rank, values_at_ranks
from farehouse.operators.sampling import (
    number_duplicates,
    stratified_sample_small,
    stratified_sample_large,
)
from farehouse.session import create_local_df
from tests.rows import values


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing and auto-broadcast disabled, so small data shuffles like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_skewed_df(session, num_rows=16_000):
    return session.range(num_rows, numPartitions=32).select(
        F.expr("if(id % 4 = 0, id, 7)").alias("key")
    )


def get_largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_gapless_and_ordered_across_partitions(uncoalesced):
    df = make_skewed_df(uncoalesced)
    numbered_rows = values(add_row_numbers(df, [F.desc("key")], "number", start=5))
    assert numbered_rows == list(enumerate(reversed(values(df)), start=5))


def make_timestamped_df(session, seconds_expr: str, num_rows: int):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '1969-06-01' + INTERVAL 1 SECOND * ({seconds_expr}) AS at"
    )
    return session.range(num_rows, numPartitions=8).selectExpr(
        timestamp_expr, "if(id % 2 = 0, 0, hash(id)) AS key"
    )


def test_multi_year_row_numbering_is_balanced_without_materializing(uncoalesced):
    num_minutes = 3 * 365 * 24 * 60
    df = make_timestamped_df(
        uncoalesced, f"60 * (id * 7919 % {num_minutes})", num_minutes
    )
    numbered_df = add_row_numbers_by_time(df, "at", ["at", "key"], "number")
    is_misnumbered = F.expr(
        "at != TIMESTAMP_NTZ '1969-06-01' + INTERVAL 1 MINUTE * (number - 1)"
    )
    partition_stats = values(
        numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(is_misnumbered)
        )
    )
    assert sum(size for _, size, _ in partition_stats) == num_minutes
    assert all(
        size < num_minutes / 7 and not misnumbered_count
        for _, size, misnumbered_count in partition_stats
    )
    assert not numbered_df.inputFiles()


def test_range_partition_size_stays_bounded_for_large_input(spark):
    df = make_timestamped_df(spark, "id div 1000", 16_000_000).select("at")
    numbered_df = add_row_numbers_by_time(df, "at", ["at"], "number")
    partition_sizes = values(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 16_000_000
    assert max(partition_sizes) <= 1_500_000


@pytest.mark.parametrize(
    ("second", "stored_rows"),
    [
        ("hash(id) % 9000", 0),
        ("if(id % 3 = 0, -7, id)", 40_000),
        ("if(id % 4 = 0, id * 900, 1 + id % 4 % 2)", 90_000),
    ],
    ids=["two busy days", "a crowded first instant", "two crowded instants in a row"],
)
def test_only_rows_with_skewed_timestamps_are_materialized_for_splitting(
    uncoalesced, second, stored_rows
):
    df = make_timestamped_df(uncoalesced, second, 120_000)
    numbered_df = add_row_numbers_by_time(df, "at", ["at", "key"], "number", start=5)
    assert values(numbered_df) == [
        (number, *row) for number, row in enumerate(values(df), start=5)
    ]
    assert (
        sum(uncoalesced.read.parquet(file).count() for file in numbered_df.inputFiles())
        == stored_rows
    )
    assert (
        max(map(len, numbered_df.select("number").rdd.glom().collect())) < 0.3 * 120_000
    )


def test_row_numbers_are_deterministic_after_shuffle_output_loss(uncoalesced):
    df = make_timestamped_df(uncoalesced, "hash(id) % 5000", 80_000).select("at")
    numbered_df = add_row_numbers_by_time(df, "at", ["at"], "number")
    tracker = uncoalesced.sparkContext._jsc.sc().env().mapOutputTracker()
    host = (
        uncoalesced.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    )
    actual = []
    for row in numbered_df.toLocalIterator():
        if len(actual) % 5000 == 0:
            tracker.removeOutputsOnHost(host)
        actual.append(tuple(row))
    assert actual == list(enumerate(values(df), start=1))


def test_duplicate_rows_are_spread_across_partitions(uncoalesced):
    assert (
        get_largest_partition_fraction(
            range_partition_and_sort(make_skewed_df(uncoalesced), ["key"])
        )
        < 0.25
    )


def test_duplicate_rows_from_single_file_are_spread_across_partitions(
    uncoalesced, tmp_path
):
    make_skewed_df(uncoalesced).coalesce(1).write.parquet(str(tmp_path / "rows"))
    assert (
        get_largest_partition_fraction(
            range_partition_and_sort(
                uncoalesced.read.parquet(str(tmp_path / "rows")), ["key"]
            )
        )
        < 0.25
    )


def test_salted_lookup_join_matches_broadcast_join_and_balances_partitions(uncoalesced):
    facts_df = make_skewed_df(uncoalesced)
    lookup_df = create_local_df(
        uncoalesced, [(7, "hot"), (8, "twice"), (8, "again")], "key bigint, name string"
    )
    salted_df = lookup_join(facts_df, lookup_df, ["key"], broadcast_limit=0)
    assert values(salted_df) == values(lookup_join(facts_df, lookup_df, ["key"]))
    assert get_largest_partition_fraction(salted_df) < 0.35


@pytest.mark.parametrize(
    ("words", "most_kept"), [(joins.FILTER_WORDS, 2010), (2, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("ifnull(key, 0) % 10 = 0")
    filtered_keys = values(bloom_prefilter(df, keys_df, ["key"]))
    assert (
        set(filtered_keys) >= set(values(keys_df)) and len(filtered_keys) <= most_kept
    )


def test_duplicates_are_numbered_without_partition_skew(uncoalesced, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 70)
    numbered_df = number_duplicates(make_skewed_df(uncoalesced))
    assert values(numbered_df.filter("key IN (4, 7)")) == [
        (4, 1),
        *((7, number) for number in range(1, 12_001)),
    ]
    assert get_largest_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("band_width", [0.01, 7, 1e9])
def test_order_statistics_match_full_sort(spark, band_width):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "b"]), rng.choice([None, 7.0, rng.uniform(-50, 50)]))
        for _ in range(600)
    ]
    rows.append(("single", 3.0))
    ranks = {
        "lowest": lambda _: F.lit(1),
        "median": quantile_rank(1, 2),
        "tail": quantile_rank(9, 10),
    }
    actual_df = values_at_ranks(
        create_local_df(spark, rows, "key string, x double"),
        ["key"],
        "x",
        ranks,
        band_width,
    )

    def compute_expected_stats(key):
        sorted_values = sorted(
            x for row_key, x in rows if row_key == key and x is not None
        )
        size = len(sorted_values)
        return (
            key,
            size,
            sorted_values[0],
            sorted_values[math.ceil(size / 2) - 1],
            sorted_values[math.ceil(size * 9 / 10) - 1],
        )

    assert values(actual_df) == [
        compute_expected_stats(key) for key in (None, "a", "b", "single")
    ]


@pytest.mark.parametrize("direction", ["at_or_before", "after"])
def test_asof_join_matches_brute_force_search(spark, direction):
    rng = random.Random(2)
    midnight = datetime(2024, 3, 10)
    probes, events = (
        sorted(
            {
                (rng.randrange(3), midnight + timedelta(minutes=5 * rng.randrange(300)))
                for _ in range(n)
            }
        )
        for n in (400, 60)
    )

    def find_expected_match(key, probe_time):
        candidates = [
            event_time
            for event_key, event_time in events
            if event_key == key
            and abs(event_time - probe_time) <= timedelta(minutes=30)
        ]
        if direction == "after":
            return min(
                (event_time for event_time in candidates if event_time > probe_time),
                default=None,
            )
        return max(
            (event_time for event_time in candidates if event_time <= probe_time),
            default=None,
        )

    probes_df, events_df = (
        create_local_df(spark, rows, "key int, at timestamp_ntz")
        for rows in (probes, events)
    )
    actual = values(
        asof_join(
            probes_df,
            events_df.withColumn("match", F.col("at")),
            ["key"],
            direction,
            30,
        )
    )
    assert [(key, probe_time, match) for key, probe_time, _, match in actual] == [
        (*probe, find_expected_match(*probe)) for probe in probes
    ]
    assert all(
        gap_seconds == (match and abs(match - probe_time).total_seconds())
        for _, probe_time, gap_seconds, match in actual
    )


def test_small_stratified_sample_gives_each_duplicate_equal_probability(spark):
    # Each stratum has ten duplicates of row 0 and ten distinct rows, so the sampled duplicate count is hypergeometric.
    df = spark.range(40_000).selectExpr(
        "id div 20 AS stratum", "if(id % 2 = 0, 0, id) AS row"
    )
    sample = values(stratified_sample_small(df, ["stratum"], 5))
    assert sample == values(stratified_sample_small(df.repartition(7), ["stratum"], 5))
    assert Counter(number for _, _, number in sample) == dict.fromkeys(
        range(1, 6), 2000
    )
    assert max(Counter(row for _, row, _ in sample if row).values()) == 1

    duplicates_by_stratum = Counter(stratum for stratum, row, _ in sample if not row)
    for num_duplicates, num_strata in Counter(
        duplicates_by_stratum[stratum] for stratum in range(2000)
    ).items():
        expected = (
            2000
            * math.comb(10, num_duplicates)
            * math.comb(10, 5 - num_duplicates)
            / math.comb(20, 5)
        )
        assert abs(num_strata - expected) < 4 * math.sqrt(expected)


def test_large_stratified_sample_has_exact_size_and_is_unbiased(spark):
    df = spark.range(300_003).select(
        "id", F.expr("if(id < 3, 'small', 'large')").alias("stratum")
    )
    sample_df = stratified_sample_large(
        df, ["stratum"], ["id"], lambda size: F.greatest(F.ceil(size / 7), F.lit(10))
    )
    large_stats, small_stats = values(
        sample_df.groupBy("stratum").agg(
            F.count_distinct("id"), F.sum("weight"), F.avg("id")
        )
    )
    assert small_stats == ("small", 3, 3, 1)
    assert large_stats == (
        "large",
        42_858,
        pytest.approx(300_000),
        pytest.approx(150_000, rel=0.01),
    )


def test_overlay_upserts_by_key_including_null_keys(spark):
    existing_df = create_local_df(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, value int"
    )
    updates_df = create_local_df(
        spark, [(None, 4), ("b", None), ("c", 6)], "key string, value int"
    )
    assert values(overlay(existing_df, updates_df, ["key"])) == [
        (None, 4),
        ("a", 2),
        ("b", None),
        ("c", 6),
    ]


def test_densify_fills_missing_axis_values_in_every_group(spark):
    totals_df = create_local_df(
        spark, [("a", 1, 5), ("b", 0, 6)], "key string, hour int, trips int"
    )
    dense_df = densify(totals_df, ["key"], "hour", F.lit([0, 1]))
    assert values(dense_df) == [
        ("a", 0, None),
        ("a", 1, 5),
        ("b", 0, 6),
        ("b", 1, None),
    ]

"""Chains of back-to-back trips, estimated without vehicle ids.

Each zone is modelled as a FIFO queue: the k-th dropoff in one 15-minute slot is matched to the k-th pickup in the next.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, safe_divide
from farehouse.functions.clock import QUARTER_HOUR, elapsed_seconds, slot_number
from farehouse.operators.combine import union_by_name
from farehouse.operators.numbering import add_row_numbers
from farehouse.operators.services import ROUTE_KEYS
from farehouse.sources.scratch import materialize

# Keys of a trip's pickup queue, and of the queue that its cab joins after the dropoff.
PICKUP_QUEUE_KEYS = ["pickup_slot", "pulocationid"]
NEXT_QUEUE_KEYS = ["next_slot", "dolocationid"]
ARRIVAL_ORDER = ["dropoff_at", "pickup_at", "pulocationid"]

# Per-task limits: the largest queue sorted in one task, and the number of consecutive trips chained in one task.
MAX_QUEUE_CABS = 1_000_000
BLOCK_TRIPS = 250_000
MERGES_PER_PASS = 3


def link_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips and assign ``trip_no``, ``next_no`` (the cab's next trip) and ``is_first`` (starts a chain).

    Trips are numbered globally in pickup queue order, so each queue's pickups have consecutive numbers.
    A cab's next trip can then be derived from its queue position, which avoids a self-join on trips.
    """
    deduped = trips.select("pickup_at", "dropoff_at", *ROUTE_KEYS).distinct()
    with_slot = deduped.withColumn(
        "pickup_slot", slot_number("pickup_at", QUARTER_HOUR)
    )
    numbered = add_row_numbers(
        with_slot,
        [*PICKUP_QUEUE_KEYS, "pickup_at", "dropoff_at", "dolocationid"],
        "trip_no",
    )
    arrivals = numbered.drop("pickup_slot").withColumn(
        "next_slot", slot_number("dropoff_at", QUARTER_HOUR) + 1
    )

    pickup_stats = numbered.groupBy(*PICKUP_QUEUE_KEYS).agg(
        F.min("trip_no"), F.count("*")
    )
    cab_counts = arrivals.groupBy(*NEXT_QUEUE_KEYS).agg(F.count("*").alias("cabs"))
    queues = materialize(
        cab_counts.join(
            pickup_stats.toDF(*NEXT_QUEUE_KEYS, "first_trip", "passengers"),
            NEXT_QUEUE_KEYS,
            "left",
        )
    )

    next_no = F.when(
        F.col("place") < F.col("passengers"), F.col("first_trip") + F.col("place")
    )
    with_next = _assign_queue_positions(arrivals, queues).select(
        "trip_no", next_no.alias("next_no"), "pickup_at", "dropoff_at"
    )
    linked_trips = _mark_first_trips(
        with_next, queues, numbered.count() // BLOCK_TRIPS + 1
    )
    return linked_trips.select(
        "trip_no", "next_no", "is_first", "pickup_at", "dropoff_at"
    )


def collapse_chains(linked_trips: DataFrame) -> DataFrame:
    """Return one row per chain with its first ``pickup_at``, last ``dropoff_at`` and ``chain_length``.

    Links within a block of consecutive trips are resolved locally. Segments linked across blocks are merged by
    randomised list contraction: each round contracts about a third of the remaining links in one balanced shuffle, so
    the number of rounds is logarithmic in the longest chain and the total work is linear in the number of trips.
    """
    segments = materialize(_merge_within_blocks(linked_trips))
    is_complete = F.col("is_first") & F.isnull("next_no")
    chains, seeds = [], count()
    while not segments.filter(~is_complete).isEmpty():
        chains.append(segments.filter(is_complete))
        segments = segments.filter(~is_complete)
        for _ in range(MERGES_PER_PASS):
            segments = _merge_neighbours(segments, next(seeds))
        segments = materialize(segments)
    return union_by_name([*chains, segments]).select(
        "pickup_at", "dropoff_at", "chain_length"
    )


def summarise_chains(chains: DataFrame) -> DataFrame:
    """Compute the chain count and average duration by start date and chain length."""
    avg_span = safe_divide(
        exact_sum(elapsed_seconds("pickup_at", "dropoff_at")), F.count("*")
    )
    grouped = chains.groupBy(
        F.col("pickup_at").cast("date").alias("start_date"), "chain_length"
    )
    return grouped.agg(F.count("*").alias("chains"), avg_span.alias("avg_span_seconds"))


def _assign_queue_positions(arrivals: DataFrame, queues: DataFrame) -> DataFrame:
    """Add each cab's zero-based position (``place``) and its queue's stats. Skewed queues use a distributed sort."""
    skewed_queues = F.broadcast(queues.filter(F.col("cabs") > MAX_QUEUE_CABS))
    position = (
        F.row_number().over(
            Window.partitionBy(*NEXT_QUEUE_KEYS).orderBy(*ARRIVAL_ORDER)
        )
        - 1
    )
    regular_rows = (
        arrivals.join(skewed_queues, NEXT_QUEUE_KEYS, "left_anti")
        .withColumn("place", position)
        .join(queues, NEXT_QUEUE_KEYS, "left")
    )
    if skewed_queues.isEmpty():
        return regular_rows
    skewed_rows = add_row_numbers(
        arrivals.join(skewed_queues, NEXT_QUEUE_KEYS),
        [*NEXT_QUEUE_KEYS, *ARRIVAL_ORDER],
        "arrival_no",
    )
    offsets = F.broadcast(
        skewed_rows.groupBy(*NEXT_QUEUE_KEYS).agg(
            F.min("arrival_no").alias("first_arrival")
        )
    )
    skewed_position = F.col("arrival_no") - F.col("first_arrival")
    return union_by_name(
        [
            regular_rows,
            skewed_rows.join(offsets, NEXT_QUEUE_KEYS).withColumn(
                "place", skewed_position
            ),
        ]
    )


def _block_id(trip_no: Column | str) -> Column:
    return F.call_function("div", trip_no, F.lit(BLOCK_TRIPS)).cast("int")


def _mark_first_trips(
    trips: DataFrame, queues: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``is_first`` and repartition to one block per partition, as needed by :func:`_merge_within_blocks`.

    A queue's cabs serve a range of trip numbers. In each block, a marker row at the start of the range records its end.
    """
    served = queues.filter(F.isnotnull("first_trip"))
    last_served = F.col("first_trip") + F.least("cabs", "passengers") - 1
    queue_blocks = served.withColumn(
        "block", F.explode(F.sequence(_block_id("first_trip"), _block_id(last_served)))
    )
    range_start = F.greatest("first_trip", F.col("block").cast("long") * BLOCK_TRIPS)
    markers = queue_blocks.select(
        range_start.alias("trip_no"), last_served.alias("last_served")
    )

    partitioned = union_by_name([trips, markers]).repartitionById(
        num_blocks, _block_id("trip_no")
    )
    served_until = F.max("last_served").over(
        Window.partitionBy(_block_id("trip_no")).orderBy("trip_no")
    )
    is_first = F.coalesce(F.col("trip_no") > served_until, F.lit(True))
    return partitioned.withColumn("is_first", is_first).filter(F.isnull("last_served"))


def _merge_within_blocks(linked_trips: DataFrame) -> DataFrame:
    """Collapse each sequence of linked trips within a block into one chain segment.

    Each block is collected into an array in which every trip points to the index ``to``, ``steps`` links down its
    chain. Pointer jumping then advances every pointer to the last trip of its segment.
    """
    trips = F.col("trips")
    pointers = F.col("hops")
    tails = F.col("ends")

    def make_pointer(target: Column, steps: Column) -> Column:
        return F.struct(target.alias("to"), steps.alias("steps"))

    def init_pointer(trip: Column, index: Column) -> Column:
        target = (index + trip["next_no"] - trip["trip_no"]).try_cast("int")
        return F.when(
            F.get(trips, target)["trip_no"] == trip["next_no"],
            make_pointer(target, F.lit(1)),
        ).otherwise(make_pointer(index, F.lit(0)))

    def jump_pointers(acc: Column, _: Column) -> Column:
        jumped = F.transform(
            acc,
            lambda ptr: make_pointer(
                acc[ptr["to"]]["to"], ptr["steps"] + acc[ptr["to"]]["steps"]
            ),
        )
        return F.when(
            F.exists(acc, lambda ptr: acc[ptr["to"]]["steps"] > 0), jumped
        ).otherwise(acc)

    def build_segment(index: Column) -> Column:
        first = trips[index]
        last = trips[tails[index]["to"]]
        return F.struct(
            *(first[name].alias(name) for name in ("trip_no", "is_first", "pickup_at")),
            *(last[name].alias(name) for name in ("next_no", "dropoff_at")),
            (tails[index]["steps"] + 1).cast("long").alias("chain_length"),
        )

    sorted_trips = F.sort_array(
        F.collect_list(
            F.struct("trip_no", "next_no", "is_first", "pickup_at", "dropoff_at")
        )
    )
    blocks = (
        linked_trips.groupBy(_block_id("trip_no"))
        .agg(sorted_trips.alias("trips"))
        .withColumn("hops", F.transform(trips, init_pointer))
        .withColumn(
            "ends",
            F.aggregate(
                F.sequence(F.lit(1), F.lit(BLOCK_TRIPS.bit_length())),
                pointers,
                jump_pointers,
            ),
        )
    )
    successor_indices = F.filter(pointers, lambda ptr: ptr["steps"] > 0)["to"]
    head_indices = F.array_except(
        F.sequence(F.lit(0), F.size(trips) - 1), successor_indices
    )
    return blocks.select(F.inline(F.transform(head_indices, build_segment)))


def _merge_neighbours(segments: DataFrame, seed: int) -> DataFrame:
    """Merge adjacent segments that pick the same link by hash. A link is keyed by the later segment's ``trip_no``."""
    prefers_next = F.xxhash64("next_no", F.lit(seed)) < F.xxhash64(
        "trip_no", F.lit(seed)
    )
    picks_next = F.isnotnull("next_no") & (F.col("is_first") | prefers_next)
    return (
        segments.groupBy(
            F.when(picks_next, F.col("next_no"))
            .otherwise(F.col("trip_no"))
            .alias("link")
        )
        .agg(
            F.min("trip_no").alias("trip_no"),
            F.max_by("next_no", "trip_no").alias("next_no"),
            F.max("is_first").alias("is_first"),
            F.min("pickup_at").alias("pickup_at"),
            F.max("dropoff_at").alias("dropoff_at"),
            F.sum("chain_length").alias("chain_length"),
        )
        .drop("link")
    )

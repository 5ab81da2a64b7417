"""Fault injection for yellow taxi records, used to verify that invalid rows are quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each column to the SQL expression that corrupts it. Faults are assigned to rows round-robin in this order.
FAULTS = {
    "trip_distance": "-1D",
    "tpep_dropoff_datetime": "tpep_pickup_datetime",
    "pulocationid": "NULL",
    "fare_amount": "-10D",
}


def inject_faults(trips: DataFrame, index_column: str, num_faults: int) -> DataFrame:
    """Inject one fault into each of the first ``num_faults`` rows by zero-based index. Total amounts are unchanged."""
    row_count = trips.count()
    if not 0 <= num_faults <= row_count:
        raise ValueError(f"Cannot corrupt {num_faults} of {row_count} rows")
    fault_index = F.when(
        F.col(index_column) < num_faults, F.col(index_column) % len(FAULTS)
    )
    return trips.withColumns(
        {
            column: F.when(fault_index == index, F.expr(expression)).otherwise(
                F.col(column)
            )
            for index, (column, expression) in enumerate(FAULTS.items())
        }
    )

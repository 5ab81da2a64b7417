"""Helpers for running Python on small slices of rows in Spark tasks and broadcasting models with a size limit."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm.frames import with_fields

MAX_MODEL_BYTES = 512 * 1024 * 1024
MAX_SLICE_ROWS = 128
MAX_SLICE_BYTES = 4 * 1024 * 1024
OUTPUT_BATCH_ROWS = 4096
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _Pickled:
    """Unpickles as the wrapped value. Uses cloudpickle because a broadcast's plain pickle omits class definitions."""

    def __init__(self, value: object):
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model so each Python worker loads it once. Raises ``ValueError`` above ``MAX_MODEL_BYTES``."""
    pickled = _Pickled(model)
    if len(pickled.payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled.payload)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(pickled)


def iter_slices(
    batch: pa.Array | pa.RecordBatch, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices capped at ``max_rows`` and ``MAX_SLICE_BYTES``. An oversized row gets its own slice."""
    start = 0
    while start < len(batch):
        chunk = batch.slice(start, max_rows)
        while len(chunk) > 1 and chunk.nbytes > MAX_SLICE_BYTES:
            chunk = chunk.slice(0, len(chunk) * 3 // 4)
        yield chunk
        start += len(chunk)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    schema: str,
    max_rows: int = 2**20,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are sent to Python, and no shuffle is required.

    ``func`` is called on each slice of rows with one Arrow array per input and returns one array per new column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @F.arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_rows):
                columns = zip(func(*chunk.flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in columns],
                    fields=fields,
                )

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF as nondeterministic so a downstream filter on a new column does not evaluate it again.
    return with_fields(
        df, compute_udf.asNondeterministic()(input_struct), return_type.names
    )


def with_python_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[Sequence]],
    schema: str,
) -> DataFrame:
    """Like :func:`with_arrow_columns`, but ``func`` receives Python lists of at most ``MAX_SLICE_ROWS`` rows."""

    def arrow_adapter(*arrays: pa.Array) -> Sequence[Sequence]:
        return func(*(values.to_pylist() for values in arrays))

    return with_arrow_columns(df, inputs, arrow_adapter, schema, MAX_SLICE_ROWS)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must ensure group sizes are bounded.

    Unlike ``applyInArrow``, this sends many groups per batch, which reduces overhead when most have two or three rows.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for chunk in iter_slices(batch)
            for record in chunk.to_pylist()
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in func(list(group))
        )
        while output_rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in one slice, unless the session already sets a limit.

    With the 64 MB default, each running task holds several off-heap copies of a batch in both the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES * 7 // 8)

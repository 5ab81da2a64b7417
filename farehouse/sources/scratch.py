"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.storage import Storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run. Outputs are retained for inspection."""
    return f"{shared_folder(spark)}/farehouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and read it back.

    The result has no lineage, survives executor loss, and has accurate size statistics for join planning. Its files
    are deleted when the application exits.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows, Storage(spark).session_folder(f"{shared_folder(spark)}/farehouse")
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits. Suitable for long-running jobs."""
    spark = rows.sparkSession
    with Storage(spark).temporary_path(f"{shared_folder(spark)}/farehouse") as temp_dir:
        yield _write_and_read_back(rows, temp_dir)


def _write_and_read_back(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(f"{directory}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{directory}/rows")

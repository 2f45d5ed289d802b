"""Staging of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The tables are mostly text, which zstd compresses much better than Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwright-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_dir(spark)}/reelwright-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def save_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new directory and read it back."""
    frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once for reuse by several steps and truncate its lineage.

    Uses Parquet rather than an RDD checkpoint so that each reader can prune columns, and the
    planner sees the actual size instead of multiplying the estimates of upstream joins.
    """
    return save_and_reload(frame, new_scratch_dir(frame.sparkSession, purpose))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start a Spark action in a background thread and return its future."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as run metrics, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

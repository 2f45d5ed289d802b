"""Spark helpers shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.arrays import SLICE_BYTES, iter_text_slices
from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize

# Broadcast up to this many row keys (about 40 bytes each) to avoid shuffling the documents.
BROADCAST_KEYS = 1_000_000
PARCELS = "group long, parcel binary"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def text_bytes(name: str = "text") -> Column:
    """Return a text column cast to binary, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate IDs. Rows with the same ID and text share a key."""
    return F.concat_ws(":", doc_id(), F.xxhash64(text_bytes())).alias("row_key")


def _join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys_df = materialize(keys_df.select("row_key").distinct(), "row-keys")
    keys_df = F.broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df
    return lookup(
        docs.select(row_key(), F.struct("*").alias("row")), keys_df, ["row_key"], how
    )


def drop_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all their columns, whose ``row_key`` is not in ``keys_df``."""
    return _join_on_row_key(docs, keys_df, "left_anti").select("row.*")


def filter_kept_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked as ``kept``.

    ``flags_df`` has one row per document. Only keys with rows to drop take part in the join, which usually avoids
    shuffling the documents, and only documents with the same ID and text are grouped.
    """
    key_stats_df = flags_df.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys_df = materialize(
        key_stats_df.filter("rows > 1 OR NOT kept"), "losing-keys"
    )
    unique_df = drop_rows_by_key(docs, affected_keys_df)
    dup_keys_df = affected_keys_df.filter("kept")
    if dup_keys_df.isEmpty():
        return unique_df
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    return unique_df.union(
        _join_on_row_key(docs, dup_keys_df, "left_semi")
        .groupBy("row_key")
        .agg(first_row)
        .select("row.*")
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts in slices of about ``size`` bytes."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, size)]
        )

    return F.arrow_udf(apply_to_slices, return_type)


class _PickleByValueWrapper:
    """Serializes a broadcast value with cloudpickle, for workers that cannot import this package's classes."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def choose_group_count(spark: SparkSession, total_bytes: int, group_bytes: int) -> int:
    """Choose enough groups to keep each within ``group_bytes`` and, given enough data, use all shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_bytes / group_bytes),
        min(num_partitions, total_bytes // SLICE_BYTES),
        1,
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files right after each action in this context instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")

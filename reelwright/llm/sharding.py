"""Range-partition documents into shards of roughly equal size, using sampled split points.

A document's key is a hash of its text followed by a hash of its id. Keys are sampled in proportion to size, and
their quantiles split the key space into many small ranges. Exact range sizes are then computed, oversized ranges and
those on shard boundaries are resampled and split again, and consecutive ranges are grouped into shards. Only the
samples and one row per range are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.arrays import iter_group_indices
from reelwright.llm.corpus import doc_id, text_bytes
from reelwright.runtime.staging import materialize

_ID_BITS = 23
_SAMPLES_PER_RANGE = 16


def _document_size() -> Column:
    return (F.length(text_bytes()).cast("long") + 1).alias("size")


def _key() -> Column:
    text_hash = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_bytes()), _ID_BITS + 2), _ID_BITS
    )
    return (text_hash + F.pmod(F.xxhash64(doc_id()), F.lit(1 << _ID_BITS))).alias("key")


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive key ranges, with the start key, row count and byte size of each."""

    starts: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


def _lookup_by_range(starts: np.ndarray, **values: np.ndarray) -> Column:
    """Return a struct of the given per-range ``values`` for the range that contains each row's ``key``."""

    def look_up(keys: pa.Array) -> pa.Array:
        idx = np.searchsorted(starts, keys.to_numpy(), side="right") - 1
        return pa.StructArray.from_arrays(
            [column[idx].astype(np.int64) for column in values.values()], list(values)
        )

    return F.arrow_udf(look_up, ", ".join(f"{name} long" for name in values))("key")


def _compute_range_sizes(keys: DataFrame, starts: np.ndarray) -> KeyRanges:
    range_idx = _lookup_by_range(starts, number=np.arange(len(starts)))["number"].alias(
        "number"
    )
    range_stats = (
        keys.select(range_idx, "size")
        .groupBy("number")
        .agg(F.count("*"), F.sum("size"))
        .toArrow()
    )
    totals = np.zeros((2, len(starts)), np.int64)
    totals[:, range_stats[0].to_numpy()] = (
        range_stats[1].to_numpy(),
        range_stats[2].to_numpy(),
    )
    return KeyRanges(starts, *totals)


def _split_ranges(
    keys: DataFrame,
    ranges: KeyRanges,
    split_mask: np.ndarray,
    target_size: float,
    whole_texts: bool,
) -> KeyRanges:
    """Split the ranges in ``split_mask`` into about ``target_size`` bytes each, at size-weighted sample quantiles."""
    bytes_per_sample = target_size / _SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64("row", F.lit(len(ranges.starts))), F.lit(1 << 52)) / (
        1 << 52
    )
    sampled_df = keys.filter(uniform * bytes_per_sample < F.col("size")).filter(
        _lookup_by_range(ranges.starts, chosen=split_mask)["chosen"] == 1
    )
    sample = (
        sampled_df.groupBy("key")
        .agg(F.sum(F.greatest("size", F.lit(bytes_per_sample))))
        .toArrow()
        .sort_by("key")
    )
    sampled_keys = sample[0].to_numpy()
    weights = sample[1].to_numpy()
    split_points = [ranges.starts]
    for range_idx, indices in iter_group_indices(
        np.searchsorted(ranges.starts, sampled_keys, side="right") - 1
    ):
        cum_weights = np.cumsum(weights[indices])
        n_parts = int(np.ceil(ranges.sizes[range_idx] / target_size))
        quantiles = np.unique(
            sampled_keys[indices][
                np.searchsorted(
                    cum_weights, cum_weights[-1] * np.arange(1, n_parts) / n_parts
                )
            ]
        )
        # Isolate each key with enough weight to be a quantile in its own range.
        split_points += [
            (
                (quantiles >> _ID_BITS) + offset << _ID_BITS
                if whole_texts
                else quantiles + offset
            )
            for offset in (0, 1)
        ]
    return _compute_range_sizes(keys, np.unique(np.concatenate(split_points)))


def compute_key_ranges(
    docs: DataFrame, shards: int, ranges_per_shard: int, max_passes: int = 5
) -> KeyRanges:
    """Split the document keys into small ranges, then subdivide the ranges that contain a shard boundary.

    Identical texts stay in the same range, except that a range over twice the target size is subdivided until it is
    within that limit or contains a single key.
    """
    keys = materialize(
        docs.select(
            _key(), _document_size(), F.monotonically_increasing_id().alias("row")
        ),
        "shard-keys",
    )
    ranges = _compute_range_sizes(keys, np.zeros(1, np.int64))
    shard_size = ranges.sizes[0] / shards
    target_size = shard_size / ranges_per_shard
    for pass_idx in range(max_passes):
        splittable = np.diff(ranges.starts, append=np.iinfo(np.int64).max) > 1
        oversized = (ranges.sizes > 2 * target_size) & (ranges.rows > 1) & splittable
        if not oversized.any():
            break
        ranges = _split_ranges(
            keys, ranges, oversized, target_size, whole_texts=pass_idx == 0
        )
    on_boundary = np.zeros(len(ranges.starts), bool)
    on_boundary[
        np.searchsorted(np.cumsum(ranges.sizes), shard_size * np.arange(1, shards))
    ] = True
    on_boundary &= (ranges.rows > 1) & (ranges.sizes <= 2 * target_size)
    return (
        _split_ranges(keys, ranges, on_boundary, target_size / ranges_per_shard, True)
        if on_boundary.any()
        else ranges
    )


def assign_shards(
    docs: DataFrame, shards: int = 16, ranges_per_shard: int = 256, **extra_cols: Column
) -> DataFrame:
    """Assign documents to ``shards`` shards of roughly equal size; a document's size is its UTF-8 length plus one.

    Returns each row's ``doc_id``, ``size``, ``shard``, ``slot`` within the shard (contiguous from 0) and the
    ``extra_cols`` expressions evaluated on ``docs``; other columns are ignored. A shard deviates from its target size
    by little more than the document, or small group of duplicates, at either boundary. Identical texts get adjacent
    slots, and only span shards if they overflow a range. Null text has size 1, a null id is treated like any other,
    and rows with the same id and text stay together, each in its own slot. Empty input returns no rows.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    ranges = compute_key_ranges(docs, shards, ranges_per_shard)
    midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard = np.minimum(midpoints * shards // max(ranges.sizes.sum(), 1), shards - 1)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slot = row_offsets - row_offsets[np.searchsorted(shard, shard)]

    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    range_info = _lookup_by_range(
        ranges.starts, number=np.arange(len(shard)), shard=shard, first_slot=first_slot
    )
    assignments = docs.select(
        _key(), F.struct(doc_id(), _document_size(), *aliased_cols).alias("row")
    ).withColumn("place", range_info)
    rank_in_range = F.row_number().over(
        Window.partitionBy("place.number").orderBy("key", "row.doc_id", "row.size")
    )
    return assignments.select(
        "row.doc_id",
        "row.size",
        F.col("place.shard").cast("int").alias("shard"),
        (F.col("place.first_slot") + rank_in_range - 1).alias("slot"),
        *(F.col("row")[name].alias(name) for name in extra_cols),
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int = 16) -> None:
    """Write Parquet to new ``<output_dir>/shard=<n>`` partitions, with each full input row in a ``document`` struct."""
    assign_shards(docs, shards, document=F.struct("*")).write.partitionBy(
        "shard"
    ).parquet(output_dir)

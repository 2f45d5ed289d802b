"""Near-duplicate detection with SimHash fingerprints, bucketed by Golay-code LSH keys.

Fingerprints are deduplicated before the join, so exact copies add no join cost. Fingerprints that share a key are
compared within their bucket, and each task emits only the edges needed to preserve its connected components.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    mix64,
    pack_arrays,
    to_packed_batch,
    iter_group_indices,
    run_starts,
    unpack_arrays,
)
from reelwright.llm.corpus import (
    PARCELS,
    doc_id,
    choose_group_count,
    filter_kept_rows,
    row_key,
    text_bytes,
    text_udf,
)
from reelwright.llm.golay import generate_lsh_keys
from reelwright.operators.graph import connected_components, with_component
from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize

MAX_DISTANCE = 3
BUCKET_LIMIT = 64

# Long texts are processed in chunks that end on word boundaries.
_STRETCH = re.compile(rb".{1,65536}\S*", re.DOTALL)
_LINKS = "a long, b long"
# Number of random fingerprints at which the coarsest buckets have an expected size of one.
_ONE_BY_CHANCE = 1 << 28
_CROWDED_PER_TASK = 2048
_FINGERPRINTS_PER_TASK = 1 << 16
# Bit masks for every combination of three of a fingerprint's sixteen hex digits.
_DIGIT_TRIPLES = np.array(
    [sum(15 << 4 * digit for digit in triple) for triple in combinations(range(16), 3)],
    np.uint64,
)


def _count_bit_votes(words: list[bytes], width: int) -> np.ndarray:
    """For each bit, return the number of shingle hashes with it set minus the number with it clear."""
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
        axis=0, dtype=np.int32
    ) - len(hashes)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    votes, words = [], []
    for chunk in _STRETCH.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            votes.append(_count_bit_votes(words, shingle_words))
            words = words[len(words) - shingle_words + 1 :]
    return int.from_bytes(
        np.packbits(sum(votes or [_count_bit_votes(words, len(words))]) > 0),
        "little",
        signed=True,
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null bytes. A bit is set if over half of the XXH64 shingle hashes have it set.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in texts.to_pylist()],
            pa.int64(),
        )

    return text_udf(compute_fingerprints, "long")(text)


def _iter_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) index arrays of same-bucket pairs within Hamming ``distance``. Buckets begin at ``starts``."""
    sizes = np.diff(starts, append=len(fingerprints))
    ends = np.repeat(starts + sizes, sizes)
    left, gap = np.arange(len(fingerprints)), 1
    while len(left := left[left + gap < ends[left]]):
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
            )
            <= distance
        ]
        yield np.stack([matches, matches + gap])
        gap += 1


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array into edges that connect each node to the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _build_spanning_edges(edge_batches: Iterable[np.ndarray]) -> pa.RecordBatch:
    buffer, count = [np.zeros((2, 0), np.int64)], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += edges.shape[1]
        if count > 1 << 20:
            buffer = [_to_star_edges(np.hstack(buffer))]
            count = 0
    return pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["a", "b"])


def _find_bucket_edges(candidates_df: DataFrame, distance: int) -> DataFrame:
    """Find edges by comparing all fingerprint pairs within buckets of bounded size."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = batch[0].flatten().to_numpy(), batch[0].offsets.to_numpy()
            yield _build_spanning_edges(
                values[pairs]
                for pairs in _iter_close_pairs(
                    values, offsets[:-1] - offsets[0], distance
                )
            )

    return (
        candidates_df.groupBy("key")
        .agg(F.collect_list("fingerprint"))
        .drop("key")
        .mapInArrow(verify_candidates, _LINKS)
    )


def _is_first_triple(diff_bits: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Check if each mask is the lowest digit triple covering the differing bits, so only one bucket emits the pair."""
    folded = diff_bits | diff_bits >> 2
    diff_digits = ((folded | folded >> 1) & np.uint64(0x1111111111111111)) * np.uint64(
        15
    )
    lowest_unset_bit = ~masks & (masks + np.uint64(1))
    return masks & ~diff_digits < lowest_unset_bit


def _find_skewed_bucket_edges(skewed_df: DataFrame, distance: int) -> DataFrame:
    """Connect all close fingerprints from oversized buckets, regardless of their number or similarity.

    Three differing bits affect at most three hex digits. Masking each combination of three digits assigns every
    fingerprint to 560 sub-buckets, each of which holds at most 4,096 distinct fingerprints.
    """
    count = skewed_df.count()
    num_groups = choose_group_count(
        skewed_df.sparkSession, 8 * len(_DIGIT_TRIPLES) * count, 1 << 23
    )

    def partition_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.repeat(
                np.sort(batch[0].to_numpy().view(np.uint64)), len(_DIGIT_TRIPLES)
            )
            mask_ids = np.tile(
                np.arange(len(_DIGIT_TRIPLES), dtype=np.uint16), len(batch)
            )
            group_ids = mix64(
                mix64(fingerprints | _DIGIT_TRIPLES[mask_ids]) + mask_ids
            ) % np.uint64(num_groups)
            yield to_packed_batch(
                {
                    group_id: pack_arrays(fingerprints[rows], mask_ids[rows])
                    for group_id, rows in iter_group_indices(group_ids)
                }
            )

    def verify_candidates(packed: pa.Table) -> pa.Table:
        fingerprints, mask_ids = unpack_arrays(
            packed["parcel"].to_pylist(), np.uint64, np.uint16
        )
        order = np.lexsort((fingerprints | _DIGIT_TRIPLES[mask_ids], mask_ids))
        fingerprints, masks = fingerprints[order], _DIGIT_TRIPLES[mask_ids[order]]
        edge_batches = (
            fingerprints[
                pairs[
                    :,
                    _is_first_triple(
                        fingerprints[pairs[0]] ^ fingerprints[pairs[1]], masks[pairs[0]]
                    ),
                ]
            ]
            for pairs in _iter_close_pairs(
                fingerprints, run_starts(masks, fingerprints | masks), distance
            )
        )
        return pa.Table.from_batches(
            [_build_spanning_edges(edges.view(np.int64) for edges in edge_batches)]
        )

    if not count:
        return skewed_df.selectExpr("fingerprint AS a", "fingerprint AS b")
    packed_df = skewed_df.repartition(math.ceil(count / _CROWDED_PER_TASK)).mapInArrow(
        partition_fingerprints, PARCELS
    )
    return (
        packed_df.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(verify_candidates, _LINKS)
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, distance: int = 3, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connectivity as all ``fingerprint`` pairs within Hamming ``distance``.

    Buckets are counted before they are collected. Those that exceed the allowance for random collisions by more than
    ``bucket_limit`` are subdivided without losing any matches.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The fuzzy keys cover distances of 0 to {MAX_DISTANCE} bits")

    def add_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(generate_lsh_keys(batch[0].to_numpy())), ["key", "fingerprint"]
            )

    # Partition explicitly: AQE would size these tasks by their small input, not by the keys they generate.
    count = fingerprints_df.count()
    num_partitions = max(
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
        count // _FINGERPRINTS_PER_TASK,
    )
    distinct_df = (
        fingerprints_df.select("fingerprint").distinct().repartition(num_partitions)
    )
    keys_df = distinct_df.mapInArrow(add_lsh_keys, "key long, fingerprint long")
    shared_keys_df = keys_df.groupBy("key").count().filter("count > 1")
    # Force a sort-merge join: Spark assumes one key per fingerprint and would collect them on the driver to broadcast.
    candidates_df = materialize(
        lookup(keys_df, shared_keys_df.hint("merge"), ["key"], "inner"), "fuzzy-buckets"
    )
    is_skewed = F.col("count") > bucket_limit + 4 * count // _ONE_BY_CHANCE
    skewed_df = materialize(
        candidates_df.filter(is_skewed).select("fingerprint").distinct(), "crowded"
    )
    return _find_bucket_edges(candidates_df.filter(~is_skewed), distance).union(
        _find_skewed_bucket_edges(skewed_df, distance)
    )


def near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Cluster documents by transitively matching :func:`simhash` fingerprints within Hamming ``distance``.

    For each input row, returns ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's smallest id, or null if all
    its ids are null), ``row_key`` and ``keep_key`` (the row key of the document with that smallest id). Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Texts are never truncated, duplicate rows share a
    cluster, and rows that share only an id are separate documents. Other columns are ignored. Empty input gives no rows.
    """
    fingerprint = simhash(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(doc_id(), row_key(), fingerprint), "fingerprints"
    )
    components = connected_components(find_fingerprint_edges(fingerprints_df, distance))
    clustered_df = with_component(
        fingerprints_df.withColumn("group", F.col("fingerprint")), "group", components
    )
    clustered_df = materialize(clustered_df, "near-duplicates")
    canonical_df = clustered_df.groupBy("group").agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first")
    )
    # Force a sort-merge join: nearly all documents are canonical, but their compressed size would trigger a broadcast.
    return lookup(clustered_df, canonical_df.hint("merge"), ["group"]).selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "row_key",
        "first.row_key AS keep_key",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicates` cluster, preserving all columns."""
    clustered_df = near_duplicates(docs_df, shingle_words, distance)
    return filter_kept_rows(
        docs_df, clustered_df.selectExpr("row_key", "row_key = keep_key AS kept")
    )

"""Align two tokenizations of the same texts for cross-tokenizer model distillation.

Token boundaries shared by both tokenizers split a text into *groups*. They are found by divide and conquer: binary
search locates a shared byte offset near the middle of a span, both halves are split recursively, and a span with no
shared boundary is a group. Within a group, every token of one tokenizer is *linked* to every token of the other.

Texts and tokens are never shuffled. Only the counts per id pair and the pairs too rare to broadcast are.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    SLICE_BYTES,
    cut_lists,
    to_byte_buffer,
    sizes_to_offsets,
    pack_lists,
    ragged_indices,
    run_starts,
    iter_slice_bounds,
    iter_text_slices,
    unpack_lists,
)
from reelwright.llm.corpus import doc_id, broadcast_model, text_udf, sanitized_text
from reelwright.llm.tokenizer_files import Tokenizer, WordEncoder, split_into_words
from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize

# Maximum number of frequent id pairs to broadcast to the workers, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

_BLOCK_BYTES = 1 << 24
# Bits per field when two token ids and a row index are packed into one integer.
_TOKEN_ID_BITS = 21
_PAIR_KEY_SQL = f"shiftleft(bigint(a_id), {_TOKEN_ID_BITS}) + b_id AS pair"


def _find_middle_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each span of A's tokens, return the A and B indices of the shared interior boundary nearest its midpoint.

    A's boundaries are probed outwards from the midpoint in batches that double in size, and looked up in B's by
    binary search. A span with no shared boundary gets zeros.
    """
    boundaries = np.zeros((2, len(starts)), np.int64)
    pending = np.arange(len(starts))
    num_probed = 0
    while len(pending):
        probes = np.arange(num_probed, 2 * num_probed + 1)
        low = starts[pending, None]
        high = ends[pending, None]
        a_idx = np.clip(
            (low + high >> 1) + np.where(probes & 1, probes + 1, -probes) // 2,
            low + 1,
            high - 1,
        )
        target_offsets = a_offsets[a_idx]
        b_idx = np.searchsorted(b_offsets, target_offsets)
        span, probe = np.nonzero(b_offsets[b_idx] == target_offsets)
        nearest = run_starts(span)
        span, probe = span[nearest], probe[nearest]
        boundaries[0, pending[span]], boundaries[1, pending[span]] = (
            a_idx[span, probe],
            b_idx[span, probe],
        )
        num_probed += len(probes)
        pending = pending[
            (boundaries[0, pending] == 0) & (num_probed < (high - low - 1)[:, 0])
        ]
    return boundaries


def find_shared_boundaries(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_bounds: np.ndarray,
    b_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices of the group boundaries in A and in B.

    The offsets are the byte offsets of all token boundaries in the concatenated texts, and the bounds are the token
    indices that delimit the texts. The recursion runs breadth-first, vectorized over all spans of all texts.
    """
    a_mask = np.zeros(len(a_offsets), bool)
    b_mask = np.zeros(len(b_offsets), bool)
    a_mask[a_bounds] = b_mask[b_bounds] = True
    starts, ends = a_bounds[:-1], a_bounds[1:]
    while len(splittable := np.flatnonzero(ends - starts > 1)):
        starts = starts[splittable]
        ends = ends[splittable]
        a_splits, b_splits = _find_middle_boundaries(a_offsets, b_offsets, starts, ends)
        a_mask[a_splits] = b_mask[b_splits] = True
        halves = np.column_stack([starts, a_splits, ends])[a_splits > 0]
        starts = halves[:, :2].ravel()
        ends = halves[:, 1:].ravel()
    return np.flatnonzero(a_mask), np.flatnonzero(b_mask)


def _align_block(
    batch: pa.RecordBatch, encoder: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Encode the distinct words of a block of rows, then align its texts slice by slice."""
    words = split_into_words(batch["text"])
    encodings, is_lossless = encoder.encode(words.distinct)
    token_lengths = [
        pc.binary_length(tokenizer.spellings).to_numpy()
        for tokenizer in encoder.tokenizers
    ]
    text_offsets = to_byte_buffer(batch["text"])[1]
    is_valid = np.logical_and.reduceat(is_lossless[words.numbers], words.bounds[:-1])
    is_valid &= np.diff(text_offsets) > 0
    for start, end in iter_slice_bounds(text_offsets, SLICE_BYTES):
        word_counts = np.diff(words.bounds[start : end + 1])
        word_idx = words.numbers[words.bounds[start] : words.bounds[end]][
            np.repeat(is_valid[start:end], word_counts)
        ]
        ids_by_word = [encoded.take(word_idx) for encoded in encodings]
        ids = [side.flatten().to_numpy() for side in ids_by_word]
        bounds = [
            side.offsets.to_numpy()[sizes_to_offsets(word_counts * is_valid[start:end])]
            for side in ids_by_word
        ]
        splits = find_shared_boundaries(
            *(
                sizes_to_offsets(lengths[side])
                for lengths, side in zip(token_lengths, ids, strict=True)
            ),
            *bounds,
        )
        group_bounds = np.searchsorted(splits[0], bounds[0])
        groups = pack_lists(
            *map(cut_lists, ids, bounds),
            *(cut_lists(np.diff(side), group_bounds) for side in splits),
        )
        columns = [
            batch["doc_id"][start:end],
            *np.diff([*bounds, group_bounds]),
            groups,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups"])


def align_tokenizers(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and split it into aligned groups.

    Returns one row per input row: ``doc_id``, the token and group counts ``n_a``, ``n_b`` and ``n_groups``, and
    ``groups``, packed to about the size of the text; use :func:`token_groups` to unpack it. A text that is null, empty
    or does not round-trip through both tokenizers has no tokens. Long texts are aligned in full, and the result does
    not depend on how ties between equally central boundaries are broken. Rows are aligned independently, so ids may
    be null or duplicated. Other columns are ignored regardless of name, and empty input produces no rows.
    """
    if (
        max(len(tokenizer_a.spellings), len(tokenizer_b.spellings))
        > 1 << _TOKEN_ID_BITS
    ):
        raise ValueError(f"A vocabulary may have at most {1 << _TOKEN_ID_BITS} ids")
    broadcast_encoder = broadcast_model(
        docs.sparkSession, WordEncoder(tokenizer_a, tokenizer_b)
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_byte_buffer(batch["text"])[1], _BLOCK_BYTES
            ):
                yield from _align_block(batch[start:end], broadcast_encoder.value)

    output_schema = "doc_id long, n_a long, n_b long, n_groups long, groups binary"
    return docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        align_partition, output_schema
    )


class _Links(NamedTuple):
    """Link counts (``times``) per token id ``pair`` and ``row``, sorted by pair."""

    pair: np.ndarray
    row: np.ndarray
    times: np.ndarray


def _count_distinct_per_group(
    ids: pa.Array, sizes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids in each group, their occurrence counts, and the group offsets into both arrays."""
    sizes = sizes.flatten().to_numpy()
    keys, counts = np.unique(
        np.repeat(np.arange(len(sizes)) << _TOKEN_ID_BITS, sizes) | ids.flatten(),
        return_counts=True,
    )
    return (
        keys & (1 << _TOKEN_ID_BITS) - 1,
        counts,
        np.append(run_starts(keys >> _TOKEN_ID_BITS), len(keys)),
    )


def _extract_links(groups: pa.Array) -> _Links:
    """Count the links per id pair and row.

    Duplicate tokens in a group are counted before pairing, so a long run of one character avoids a quadratic cost.
    """
    a_ids, b_ids, a_sizes, b_sizes = unpack_lists(groups, 4)
    a_distinct, a_counts, a_bounds = _count_distinct_per_group(a_ids, a_sizes)
    b_distinct, b_counts, b_bounds = _count_distinct_per_group(b_ids, b_sizes)
    fanout = np.repeat(np.diff(b_bounds), np.diff(a_bounds))
    a_idx, b_local_idx = ragged_indices(fanout)
    b_idx = np.repeat(b_bounds[:-1], np.diff(a_bounds))[a_idx] + b_local_idx
    row_idx = np.repeat(
        np.arange(len(a_ids)),
        np.diff(a_bounds[sizes_to_offsets(a_sizes.value_lengths().to_numpy())]),
    )
    keys = (a_distinct << 2 * _TOKEN_ID_BITS | row_idx)[a_idx] | (
        b_distinct << _TOKEN_ID_BITS
    )[b_idx]
    distinct_keys, counts = np.unique(keys, return_counts=True)
    weights = a_counts[a_idx] * b_counts[b_idx]
    repeated = np.flatnonzero(weights > 1)
    np.add.at(
        counts, np.searchsorted(distinct_keys, keys[repeated]), weights[repeated] - 1
    )
    return _Links(
        distinct_keys >> _TOKEN_ID_BITS,
        distinct_keys & (1 << _TOKEN_ID_BITS) - 1,
        counts,
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each ``a_id`` and ``b_id``, treating each row as one document.

    ``best`` flags the pairs with the highest count for their ``a_id``, including ties. These pairs map one vocabulary
    to the other.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_slices(batch["groups"], _BLOCK_BYTES):
                pairs = np.concatenate(
                    [_extract_links(chunk).pair for chunk in iter_text_slices(block)]
                )
                yield pa.record_batch(
                    list(np.unique(pairs, return_counts=True)), ["pair", "documents"]
                )

    partial_counts = alignments.select("groups").mapInArrow(
        count_partition, "pair long, documents long"
    )
    id_exprs = (
        f"int(shiftright(pair, {_TOKEN_ID_BITS})) AS a_id",
        f"int(pair % {1 << _TOKEN_ID_BITS}) AS b_id",
    )
    counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(*id_exprs, "documents")
    )
    counts = materialize(counts, "link-counts")
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    # Small enough to broadcast: at most one row per vocabulary id.
    return counts.join(F.broadcast(max_counts), "a_id").selectExpr(
        *counts.columns, "documents = highest AS best"
    )


class _CommonPairs(NamedTuple):
    """Counts of the most frequent pairs, sorted by pair. Each array ends with a sentinel that matches no pair."""

    pair: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    @staticmethod
    def fetch(counts: DataFrame, max_pairs: int) -> "_CommonPairs":
        """Collect the pairs that meet the lowest power-of-two count threshold selecting at most ``max_pairs``."""
        histogram = (
            counts.groupBy(F.expr("length(bin(documents)) - 1")).count().collect()
        )
        valid_powers = (
            power
            for power, _ in histogram
            if sum(size for bucket, size in histogram if bucket >= power) <= max_pairs
        )
        min_count = min((1 << power for power in valid_powers), default=None)
        table = (
            counts.filter(F.col("documents") >= F.lit(min_count))
            .selectExpr(_PAIR_KEY_SQL, "documents", "best")
            .toArrow()
        )
        columns = zip(
            table.sort_by("pair").columns,
            (1 << 2 * _TOKEN_ID_BITS, 0, False),
            strict=True,
        )
        return _CommonPairs(
            *(np.append(column.to_numpy(), sentinel) for column, sentinel in columns)
        )

    def scores(self, groups: pa.Array) -> pa.Array:
        """Return each row's link count, its scores summed over the common pairs, and a list of its rare pairs."""
        links = _extract_links(groups)
        num_rows = len(groups)
        pair_idx = np.searchsorted(self.pair, links.pair)
        is_common = self.pair[pair_idx] == links.pair
        pair_idx[~is_common] = -1
        sums = np.zeros((3, num_rows), np.int64)
        for total, value in zip(
            sums, (1, self.best[pair_idx], self.documents[pair_idx]), strict=True
        ):
            np.add.at(total, links.row, links.times * value)
        rare_idx = np.flatnonzero(~is_common)
        rare_idx = rare_idx[np.argsort(links.row[rare_idx], kind="stable")]
        rare_pairs = pa.StructArray.from_arrays(
            [links.pair[rare_idx], links.times[rare_idx]], ["pair", "times"]
        )
        rare_by_row = cut_lists(
            rare_pairs, np.searchsorted(links.row[rare_idx], np.arange(num_rows + 1))
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_by_row], ["n_links", "n_best", "count_sum", "rare"]
        )


def score_links(
    alignments: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    **carried: Column,
) -> DataFrame:
    """Score each alignment by the frequency of its links, using the ``counts`` from :func:`count_links`.

    Returns one row per alignment: ``doc_id``, the pass-through expressions in ``carried``, ``n_links``, ``n_best``
    (links whose pair is flagged ``best``) and ``count_sum`` (pair counts summed over all links). Pairs missing from
    ``counts`` count as 0, and rows without tokens get zeros. Up to ``max_broadcast_pairs`` of the most frequent pairs
    are broadcast for a map-side lookup. The rest are joined; because they are rare, the join has no hot keys.
    """
    common_pairs = broadcast_model(
        alignments.sparkSession, _CommonPairs.fetch(counts, max_broadcast_pairs)
    )
    output_schema = "n_links long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    score_udf = text_udf(
        lambda groups: common_pairs.value.scores(groups), output_schema
    )
    passthrough = F.struct(
        "doc_id", *(column.alias(name) for name, column in carried.items())
    ).alias("kept")
    scored = alignments.select(passthrough, score_udf("groups").alias("score"))
    # Materialize with the generated row ids so that both sides of the join below see the same ids.
    scored = materialize(
        scored.select("kept", "score.*", F.monotonically_increasing_id().alias("row")),
        "link-scores",
    )
    rare_links = lookup(
        scored.select("row", F.inline("rare")),
        counts.selectExpr(_PAIR_KEY_SQL, "documents", "best"),
        ["pair"],
    )
    rare_scores = rare_links.groupBy("row").agg(
        F.expr("sum(if(best, times, 0)) AS more_best"),
        F.expr("sum(times * documents) AS more_count"),
    )
    return scored.join(rare_scores, "row", "left").selectExpr(
        "kept.*",
        "n_links",
        "n_best + coalesce(more_best, 0) AS n_best",
        "count_sum + coalesce(more_count, 0) AS count_sum",
    )


def _unpack_group_ids(groups: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """Return the A and B token ids of every group in a batch, and the offsets that delimit each row's groups."""
    a_ids, b_ids, a_sizes, b_sizes = unpack_lists(groups, 4)
    sides = ((a_ids, a_sizes), (b_ids, b_sizes))
    return [
        cut_lists(ids.flatten(), sizes_to_offsets(sizes.flatten()))
        for ids, sizes in sides
    ], a_sizes.offsets.to_numpy()


def token_groups() -> Column:
    """Unpack the ``groups`` column into an array of structs holding the token ids ``a`` and ``b``."""

    def unpack_groups(groups: pa.Array) -> pa.Array:
        sides, bounds = _unpack_group_ids(groups)
        return cut_lists(pa.StructArray.from_arrays(sides, ["a", "b"]), bounds)

    return text_udf(unpack_groups, "array<struct<a: array<int>, b: array<int>>>")(
        "groups"
    )


def groups_digest() -> Column:
    """Return the SHA-256 hex digest of ``groups`` serialized like ``7,8|3;9|4,5``, or '' for a row without tokens."""

    def hash_groups(groups: pa.Array) -> pa.Array:
        sides, bounds = _unpack_group_ids(groups)
        joined_ids = (
            pc.binary_join(side.cast(pa.list_(pa.string())), ",") for side in sides
        )
        serialized = pc.binary_join(
            cut_lists(pc.binary_join_element_wise(*joined_ids, "|"), bounds), ";"
        )
        texts = serialized.cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in texts],
            pa.string(),
        )

    return text_udf(hash_groups, "string")("groups")

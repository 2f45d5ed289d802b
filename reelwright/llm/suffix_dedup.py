"""Exact substring deduplication across documents using a partitioned suffix array.

A window is a substring of ``length`` bytes, and its anchor (minimizer) is the smallest hash of its short substrings.
Equal windows have equal anchors, so suffixes can be partitioned by anchor and each group sorted independently.
Adjacent windows usually share an anchor and are shuffled as one piece of text, which costs about 3.5 bytes per input
byte before compression instead of ``length``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    from_byte_buffer,
    sliding_uint64_view,
    to_byte_buffer,
    mix64,
    pack_arrays,
    to_packed_batch,
    ragged_indices,
    iter_group_indices,
    iter_slice_bounds,
    iter_text_slices,
    unpack_arrays,
)
from reelwright.llm.corpus import (
    PARCELS,
    doc_id,
    choose_group_count,
    broadcast_model,
    short_lived_shuffles,
    text_bytes,
)
from reelwright.llm.suffix_sort import sort_suffixes
from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize

_SHORTEST_ANCHOR, _LONGEST_ANCHOR = 12, 24
_ANCHOR_CELLS = 1 << 22
_GROUP_BYTES = 1 << 21
_GROUPS_PER_TASK = 8
_SCAN_BYTES = 1 << 20
_PARCELLED_PIECES = 1 << 19
# Above this many groups, each of a task's payloads would hold too few pieces, so the shuffle runs in two stages.
FAN_OUT = 1 << 15
_SAMPLE_STEP = 32
# Location of a piece: document id, variant (distinguishes texts that share an id), byte offset and size in bytes.
_PLACE = np.dtype(
    [
        ("doc_id", np.int64),
        ("variant", np.int64),
        ("start", np.int32),
        ("size", np.uint8),
    ]
)


@dataclass(frozen=True)
class _Pieces:
    """Short substrings and their locations. Each matrix row holds a piece's bytes, zero padding, then its size."""

    places: np.ndarray
    matrix: np.ndarray

    @staticmethod
    def read(
        data: np.ndarray, starts: np.ndarray, places: np.ndarray, length: int
    ) -> "_Pieces":
        width = (2 * length - _SHORTEST_ANCHOR) // 8 * 8 + 8
        matrix = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[starts]
        matrix *= np.arange(width, dtype=np.uint8) < places["size"][:, None]
        matrix[:, -1] = places["size"]
        return _Pieces(places, matrix)

    def take(self, rows: np.ndarray | slice) -> "_Pieces":
        return _Pieces(self.places[rows], self.matrix[rows])

    def sketches(self) -> np.ndarray:
        """Return a content hash for each piece."""
        words = self.matrix.view(np.uint64)
        return (words ^ words >> 29) @ (
            mix64(np.arange(1, words.shape[1] + 1)) | np.uint64(1)
        )

    def texts(self) -> pa.Array:
        """Return each piece's bytes without padding."""
        sizes = self.places["size"]
        width = self.matrix.shape[1]
        bounds = np.append(
            np.column_stack([np.zeros_like(sizes), sizes])
            + width * np.arange(len(sizes))[:, None],
            0,
        )
        bounds[-1] = self.matrix.size
        return from_byte_buffer(self.matrix.ravel(), bounds).take(
            np.arange(0, 2 * len(sizes), 2)
        )


def _anchor_bytes(total_bytes: int, length: int) -> int:
    """Choose an anchor length that makes chance matches rare in the corpus, assuming 2.5 bits of entropy per byte."""
    return max(
        min(math.ceil(total_bytes.bit_length() / 2.5), length // 2, _LONGEST_ANCHOR),
        _SHORTEST_ANCHOR,
    )


def _compute_anchors(data: np.ndarray, length: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor of the window at each position."""
    chunks = []
    ngrams_per_window = length - anchor_bytes + 1
    last_offset = anchor_bytes - 8
    for chunk_start in range(0, len(data) - length + 1, 1 << 15):
        words = (
            sliding_uint64_view(
                data[chunk_start : chunk_start + (1 << 15) + length - 1]
            )
            * GOLDEN_RATIO_64
        )
        hashes, covered = words[:-last_offset], 1
        for offset in (*range(8, last_offset, 8), last_offset):
            hashes = (
                hashes >> 23 ^ words[offset : offset + len(hashes)]
            ) * GOLDEN_RATIO_64
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        chunks.append(hashes)
    return np.concatenate(chunks)


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> Iterator[tuple[_Pieces, np.ndarray]]:
    """Group all windows in a batch into pieces of consecutive windows that share an anchor. Yield pieces and anchors."""
    data, offsets = to_byte_buffer(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    variants = batch["variant"].to_numpy()
    max_windows = length - _SHORTEST_ANCHOR + 1
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[chunk_start : chunk_start + _SCAN_BYTES + length - 1]
        anchors = _compute_anchors(chunk, length, anchor_bytes)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            offsets[(offsets >= chunk_start) & (offsets < chunk_start + len(anchors))]
            - chunk_start
        ] = True
        run_offsets = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, chunk_start + run_offsets, side="right") - 1
        window_counts = np.minimum(
            np.diff(run_offsets, append=len(anchors)),
            offsets[rows + 1] - chunk_start - run_offsets - length + 1,
        )
        run_idx, piece_idx = ragged_indices(
            np.maximum(window_counts + max_windows - 1, 0) // max_windows
        )
        starts = run_offsets[run_idx] + max_windows * piece_idx
        rows = rows[run_idx]
        locations = np.empty(len(run_idx), _PLACE)
        locations["doc_id"], locations["variant"], locations["start"] = (
            doc_ids[rows],
            variants[rows],
            chunk_start + starts - offsets[rows],
        )
        locations["size"] = (
            np.minimum(window_counts[run_idx] - max_windows * piece_idx, max_windows)
            + length
            - 1
        )
        yield _Pieces.read(chunk, starts, locations, length), anchors[starts]


def _find_repeat_candidates(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than once, ignoring their low-order bits."""
    index_bits = len(hashes).bit_length()
    tagged = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint32
    )
    tagged.sort()
    matches_previous = np.zeros(len(tagged) + 1, bool)
    matches_previous[1:-1] = tagged[1:] ^ tagged[:-1] < 1 << index_bits
    return (
        tagged[matches_previous[1:] | matches_previous[:-1]] & (1 << index_bits) - 1
    ).view(np.int64)


def _find_duplicate_suffixes(
    pieces: _Pieces, rows: np.ndarray, columns: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes and return the indices of those whose ``depth``-byte prefix matches one from a smaller ``doc_id``."""
    order, lcp = sort_suffixes(pieces.matrix, rows, columns, depth)
    if not len(order):
        return order
    doc_ids = pieces.places["doc_id"][rows[order]]
    run_offsets = np.flatnonzero(np.append(True, lcp < depth))
    return order[
        doc_ids
        > np.repeat(
            np.minimum.reduceat(doc_ids, run_offsets),
            np.diff(run_offsets, append=len(doc_ids)),
        )
    ]


def _flag_duplicate_pieces(pieces: _Pieces) -> np.ndarray:
    """Flag pieces that duplicate one from an earlier document, resolving all of their windows with a single suffix."""
    rows = _find_repeat_candidates(pieces.sketches())
    is_duplicate = np.zeros(len(pieces.places), bool)
    is_duplicate[
        rows[
            _find_duplicate_suffixes(
                pieces, rows, np.zeros_like(rows), pieces.matrix.shape[1]
            )
        ]
    ] = True
    return is_duplicate


def _window_counts(pieces: _Pieces, length: int) -> np.ndarray:
    return pieces.places["size"].astype(np.int64) - length + 1


def _hash_windows(pieces: _Pieces, length: int) -> np.ndarray:
    """Return a hash for each window. Equal windows have equal hashes."""
    rows, columns = ragged_indices(_window_counts(pieces, length))
    words = sliding_uint64_view(pieces.matrix.ravel()).copy()
    starts = rows * pieces.matrix.shape[1] + columns
    hashes = np.zeros(len(rows), np.uint64)
    for sample_idx in range(4):
        hashes ^= hashes >> 29
        hashes += words[(length - 8) * sample_idx // 3 :].take(starts, mode="wrap")
        hashes *= GOLDEN_RATIO_64
    return hashes


def _window_locations(
    pieces: _Pieces, rows: np.ndarray, columns: np.ndarray, length: int
) -> np.ndarray:
    locations = pieces.places[rows]
    locations["start"], locations["size"] = locations["start"] + columns, length
    return locations


def _find_duplicate_windows(pieces: _Pieces, length: int) -> np.ndarray:
    """Return the locations of windows that also occur in an earlier document."""
    counts = _window_counts(pieces, length)
    if not len(counts):
        return pieces.places
    chunks = (
        pieces.take(slice(start, start + 1024)) for start in range(0, len(counts), 1024)
    )
    candidates = np.sort(
        _find_repeat_candidates(
            np.concatenate([_hash_windows(chunk, length) for chunk in chunks])
        )
    )
    offsets = np.cumsum(counts) - counts
    rows = np.searchsorted(offsets, candidates, side="right") - 1
    columns = candidates - offsets[rows]
    duplicates = _find_duplicate_suffixes(pieces, rows, columns, length)
    return _window_locations(pieces, rows[duplicates], columns[duplicates], length)


def _detect_hot_anchors(
    texts: DataFrame, length: int, anchor_bytes: int, skew_threshold: int
) -> np.ndarray:
    """Return a fixed-size hash table flagging anchors estimated from a sample to have over ``skew_threshold`` pieces.

    The flags only affect routing, so results do not depend on the sample.
    """

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces, anchors in _split_into_pieces(batch, length, anchor_bytes):
                distinct_idx = np.unique(pieces.sketches(), return_index=True)[1]
                yield pa.record_batch(
                    {
                        "cell": (
                            mix64(anchors[distinct_idx[::_SAMPLE_STEP]]) % _ANCHOR_CELLS
                        ).view(np.int64)
                    }
                )

    sample_df = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_STEP)) == 0)
    counts_df = (
        sample_df.mapInArrow(sample_anchors, "cell long").groupBy("cell").count()
    )
    hot_flags = np.zeros(_ANCHOR_CELLS, bool)
    hot_flags[
        counts_df.filter(F.col("count") * _SAMPLE_STEP**2 > skew_threshold)
        .select("cell")
        .toArrow()[0]
        .to_numpy()
    ] = True
    return hot_flags


def _route_known_duplicates(places: np.ndarray) -> tuple:
    """Assign shuffle keys to known duplicate locations, omitting their text from the shuffle."""
    return (
        mix64(places["doc_id"] + (places["start"] >> 16)),
        places,
        pa.repeat(pa.scalar(b""), len(places)),
    )


def _route_pieces(
    pieces: _Pieces, anchors: np.ndarray, hot_flags: np.ndarray, length: int
) -> Iterator[tuple]:
    """Yield shuffle keys, locations and texts, resolving local duplicates on the map side.

    To avoid skew, pieces with a hot anchor are split into windows, each keyed by its own content hash.
    """
    keys = mix64(anchors)
    is_duplicate = _flag_duplicate_pieces(pieces)
    is_hot = hot_flags[(keys % _ANCHOR_CELLS).view(np.int64)] & ~is_duplicate
    regular_pieces = pieces.take(~is_hot & ~is_duplicate)
    hot_pieces = pieces.take(is_hot)
    yield keys[~is_hot & ~is_duplicate], regular_pieces.places, regular_pieces.texts()

    rows, columns = ragged_indices(_window_counts(hot_pieces, length))
    locations = _window_locations(hot_pieces, rows, columns, length)
    windows = _Pieces.read(
        hot_pieces.matrix.ravel(),
        rows * hot_pieces.matrix.shape[1] + columns,
        locations,
        length,
    )
    is_duplicate_window = _flag_duplicate_pieces(windows)
    windows = windows.take(~is_duplicate_window)
    yield mix64(windows.sketches()), windows.places, windows.texts()

    yield _route_known_duplicates(
        np.concatenate([pieces.places[is_duplicate], locations[is_duplicate_window]])
    )


def _pack_buffered_pieces(
    buffer: list[tuple], num_groups: int, groups_per_payload: int
) -> Iterator[tuple[int, bytes]]:
    keys, locations, texts = zip(*buffer, strict=True)
    buffer.clear()
    keys = (np.concatenate(keys) % np.uint64(num_groups)).astype(
        np.min_scalar_type(num_groups)
    )
    locations = np.concatenate(locations)
    texts = pa.concat_arrays(texts)
    for group_id, rows in iter_group_indices(keys // groups_per_payload):
        (data, offsets), group_locations = (
            to_byte_buffer(texts.take(rows)),
            locations[rows],
        )
        fields = (group_locations[name] for name in _PLACE.names)
        yield group_id, pack_arrays(
            keys[rows].astype(np.uint32), *fields, np.diff(offsets) > 0, data
        )


def _iter_small_batches(
    payloads: Iterator[tuple[int, bytes]],
) -> Iterator[pa.RecordBatch]:
    yield from (to_packed_batch(dict(chunk)) for chunk in batched(payloads, 32))
    pa.default_memory_pool().release_unused()


def _pack_routed_pieces(
    routed: Iterable[tuple], num_groups: int, groups_per_payload: int
) -> Iterator[pa.RecordBatch]:
    """Serialize routed pieces through a bounded buffer, flushing one payload per ``groups_per_payload`` groups."""
    buffer, count = [], 0
    for chunk in routed:
        buffer.append(chunk)
        count += len(chunk[0])
        if count > _PARCELLED_PIECES:
            count = 0
            yield from _iter_small_batches(
                _pack_buffered_pieces(buffer, num_groups, groups_per_payload)
            )
    if buffer:
        yield from _iter_small_batches(
            _pack_buffered_pieces(buffer, num_groups, groups_per_payload)
        )


def _unpack_pieces(
    payloads: pa.Array, length: int
) -> tuple[np.ndarray, _Pieces, np.ndarray]:
    """Deserialize payloads into the group ids of unresolved pieces, those pieces, and known duplicate locations."""
    dtypes = [_PLACE[name] for name in _PLACE.names]
    keys, *fields, has_text, data = unpack_arrays(
        payloads.to_pylist(), np.uint32, *dtypes, np.bool_, np.uint8
    )
    locations = np.asarray(np.rec.fromarrays(fields, dtype=_PLACE))
    sizes = locations["size"][has_text].astype(np.int64)
    pieces = _Pieces.read(data, np.cumsum(sizes) - sizes, locations[has_text], length)
    is_duplicate = _flag_duplicate_pieces(pieces)
    known_duplicates = np.concatenate(
        [locations[~has_text], pieces.places[is_duplicate]]
    )
    return (
        keys[has_text][~is_duplicate].astype(np.uint64),
        pieces.take(~is_duplicate),
        known_duplicates,
    )


def _reroute_pieces(payloads: pa.Array, length: int) -> Iterator[tuple]:
    """Route pieces for the second shuffle, resolving duplicates from different map tasks to reduce its size."""
    for chunk in iter_text_slices(payloads, _GROUP_BYTES):
        keys, pieces, known_duplicates = _unpack_pieces(chunk, length)
        yield keys, pieces.places, pieces.texts()
        yield _route_known_duplicates(known_duplicates)


def _find_duplicates_in_group(packed: pa.Table, length: int) -> pa.Table:
    _, pieces, known_duplicates = _unpack_pieces(packed["parcel"], length)
    duplicates = np.concatenate(
        [known_duplicates, _find_duplicate_windows(pieces, length)]
    )
    encoded_spans = duplicates["start"].astype(np.int64) << 8 | duplicates["size"]
    return pa.table(
        {
            "doc_id": duplicates["doc_id"].copy(),
            "variant": duplicates["variant"].copy(),
            "place": encoded_spans,
        }
    )


def _find_duplicate_locations(
    texts: DataFrame, total_bytes: int, length: int, skew_threshold: int
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``place`` (``start * 256 + size``) for each duplicate piece or window."""
    num_groups = choose_group_count(texts.sparkSession, total_bytes, _GROUP_BYTES)
    anchor_bytes = _anchor_bytes(total_bytes, length)
    hot_flags = broadcast_model(
        texts.sparkSession,
        _detect_hot_anchors(texts, length, anchor_bytes, skew_threshold),
    )
    groups_per_payload = math.isqrt(num_groups) + 1 if num_groups > FAN_OUT else 1

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_into_pieces(batch, length, anchor_bytes)
        )
        return _pack_routed_pieces(
            (
                routed
                for chunk in chunks
                for routed in _route_pieces(*chunk, hot_flags.value, length)
            ),
            num_groups,
            groups_per_payload,
        )

    def repartition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _pack_routed_pieces(
            (
                routed
                for batch in batches
                for routed in _reroute_pieces(batch["parcel"], length)
            ),
            num_groups,
            1,
        )

    def find_duplicates(packed: pa.Table) -> pa.Table:
        return _find_duplicates_in_group(packed, length)

    packed_df = texts.mapInArrow(partition_pieces, PARCELS)
    if groups_per_payload > 1:
        packed_df = (
            packed_df.hint("rebalance", "group")
            .sortWithinPartitions("group")
            .mapInArrow(repartition_pieces, PARCELS)
        )
    # Groups are equally sized, so round-robin assignment balances partitions better than hashing the group ids.
    num_partitions = choose_group_count(
        texts.sparkSession, total_bytes, _GROUPS_PER_TASK * _GROUP_BYTES
    )
    partitioned_df = packed_df.withColumn(
        "group", F.col("group").cast("int")
    ).repartitionById(num_partitions, "group")
    return partitioned_df.groupBy("group").applyInArrow(
        find_duplicates, "doc_id long, variant long, place long"
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's duplicate locations (``places``) into maximal spans and remove them from the text."""
    data, offsets = to_byte_buffer(batch["text"])
    encoded_spans = batch["places"].flatten().to_numpy()
    # Leave a one-byte gap between texts so that spans never merge across documents.
    padded_offsets = offsets + np.arange(len(offsets))
    encoded_spans = np.sort(
        (
            np.repeat(padded_offsets[:-1], batch["places"].value_lengths().fill_null(0))
            << 8
        )
        + encoded_spans
    )
    starts = encoded_spans >> 8
    max_ends = np.maximum.accumulate((encoded_spans >> 8) + (encoded_spans & 255))
    has_gap = starts[1:] > max_ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(max_ends[:-1][has_gap], max_ends[-1:])
    rows = np.searchsorted(padded_offsets, starts, side="right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)

    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(data),
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    columns = {"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets)}
    columns["spans"] = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return pa.record_batch(
        columns | {"kept": from_byte_buffer(retained_bytes, offsets - removed_before)}
    )


def remove_repeated_passages(
    docs_df: DataFrame, length: int = 50, skew_threshold: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs in a document with a smaller ``doc_id``.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` as UTF-8
    byte offsets into ``text``) and the ``kept`` bytes, which may contain partial characters. Matches are computed on the
    original input and never cross document boundaries. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other columns are ignored.
    Empty input gives no rows. Anchors with more than about ``skew_threshold`` pieces are spread across all groups,
    which does not affect the result.
    """
    if not 16 <= length <= 128:
        raise ValueError("length must be between 16 and 128")
    spark = docs_df.sparkSession
    texts_df = docs_df.select(doc_id(), text_bytes().alias("text"))
    total_bytes, has_duplicate_ids = texts_df.selectExpr(
        "sum(length(text))", "count(doc_id) > count(DISTINCT doc_id)"
    ).first()
    # The text hash costs eight extra bytes per piece, so use it only when ids are not unique.
    texts_df = texts_df.withColumn(
        "variant", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    )
    non_null_id_df = texts_df.filter("doc_id IS NOT NULL")

    duplicates_df = _find_duplicate_locations(
        non_null_id_df, total_bytes or 0, length, skew_threshold
    )
    locations_df = duplicates_df.groupBy("doc_id", "variant").agg(
        F.collect_set("place").alias("places")
    )
    with short_lived_shuffles(spark):
        locations_df = materialize(locations_df, "passages")

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_byte_buffer(batch["text"])[1], 8 * SLICE_BYTES
            ):
                yield _remove_spans(batch[start:end])

    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return lookup(texts_df, locations_df, ["doc_id", "variant"]).mapInArrow(
        remove_duplicate_spans, output_schema
    )

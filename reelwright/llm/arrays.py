"""NumPy and Arrow helpers for use inside Spark tasks."""

import struct
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LIST_HEADER_FORMAT = "<BI"


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View non-null string or binary values as one flat byte array and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte array as an Arrow binary array, split at the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_slice_bounds(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) item indices of slices of about ``target_size``, never splitting an item."""
    return pairwise(
        [*run_starts(offsets[:-1] // target_size).tolist(), len(offsets) - 1]
    )


def iter_text_slices(
    texts: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``texts`` of about ``target_size`` bytes each."""
    return (
        texts[start:end]
        for start, end in iter_slice_bounds(to_byte_buffer(texts)[1], target_size)
    )


def sliding_uint64_view(data: np.ndarray | bytes, dtype: str = "<u8") -> np.ndarray:
    """View each sliding window of eight bytes as one integer."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    return mixed ^ (mixed >> 29)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive runs of the given sizes, return each element's run index and its position within the run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(sizes) - sizes)[run_ids]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def cut_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View flat values as an Arrow list array, split at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group id with the indices of its rows, in their original order."""
    order = np.argsort(group_ids, kind="stable")
    for start, end in pairwise([*run_starts(group_ids[order]).tolist(), len(order)]):
        yield int(group_ids[order[start]]), order[start:end]


def classify_characters(
    data: np.ndarray, classify: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return the character class of every byte of valid UTF-8. ``classify`` receives each distinct character once."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    class_table = classify(
        pa.array(map(chr, [*range(128), *distinct.tolist()]), pa.string())
    ).astype(np.uint8)
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:128].tobytes() + bytes(128)), np.uint8
    )
    classes[non_ascii] = np.repeat(
        class_table[128:][inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Compress arrays into one blob, which is several times cheaper to shuffle than one row per element.

    Bytes are grouped into planes by significance, so small and sorted numbers compress well.
    """
    planes = [
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        for column in columns
    ]
    lengths = np.array([len(column) for column in columns], "<u4")
    raw = b"".join(plane.tobytes() for plane in planes)
    return lengths.tobytes() + pa.Codec("zstd", compression_level=5).compress(
        raw, asbytes=True
    )


def unpack_arrays(blobs: list[bytes], *dtypes: type) -> list[np.ndarray]:
    """Decompress one or more blobs from :func:`pack_arrays` and concatenate the corresponding arrays."""
    widths = [np.dtype(dtype).itemsize for dtype in dtypes]
    planes = [[] for _ in dtypes]
    for blob in blobs:
        sizes = (np.frombuffer(blob, "<u4", len(dtypes)) * widths).tolist()
        raw = np.frombuffer(
            pa.decompress(blob[4 * len(dtypes) :], sum(sizes), "zstd", asbytes=True),
            np.uint8,
        )
        for column, width, size in zip(planes, widths, sizes, strict=True):
            column.append(raw[:size].reshape(width, -1))
            raw = raw[size:]
    return [
        np.hstack(column).T.ravel().view(dtype)
        for column, dtype in zip(planes, dtypes, strict=True)
    ]


def pack_lists(*columns: pa.Array) -> pa.Array:
    """Compress each row's lists of non-negative integers into one blob, which Spark transfers far faster than lists.

    Each blob starts with a header giving the element width and total size of each list, in bytes.
    """
    codec = pa.Codec("zstd", compression_level=1)
    packed = []
    column_lists = []
    for column in columns:
        values = column.values.to_numpy()
        downcast = values.astype(
            np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
        )
        column_lists.append(
            [downcast[start:end] for start, end in pairwise(column.offsets.to_pylist())]
        )
    for row_lists in zip(*column_lists, strict=True):
        header = b"".join(
            struct.pack(_LIST_HEADER_FORMAT, values.itemsize, values.nbytes)
            for values in row_lists
        )
        packed.append(header + codec.compress(b"".join(row_lists), asbytes=True))
    return pa.array(packed, pa.binary())


def unpack_lists(packed: pa.Array, num_columns: int) -> list[pa.Array]:
    """Decompress the output of :func:`pack_lists` into ``num_columns`` list arrays of 32-bit integers."""
    codec = pa.Codec("zstd")
    columns = [[] for _ in range(num_columns)]
    header_size = num_columns * struct.calcsize(_LIST_HEADER_FORMAT)
    for blob in packed.to_pylist():
        widths, sizes = zip(
            *struct.iter_unpack(_LIST_HEADER_FORMAT, blob[:header_size]), strict=True
        )
        raw = codec.decompress(blob[header_size:], sum(sizes), asbytes=True)
        for lists, width, size, end in zip(
            columns, widths, sizes, accumulate(sizes), strict=True
        ):
            lists.append(np.frombuffer(raw[end - size : end], f"<u{width}"))
    return [
        cut_lists(
            np.concatenate(lists).astype(np.int32),
            sizes_to_offsets(list(map(len, lists))),
        )
        for lists in columns
    ]


def to_packed_batch(blobs_by_group: dict[int, bytes]) -> pa.RecordBatch:
    """Convert packed blobs to a record batch with ``group`` and ``parcel`` columns."""
    group_ids = pa.array(list(blobs_by_group), pa.int64())
    blobs = pa.array(list(blobs_by_group.values()), pa.binary())
    return pa.record_batch({"group": group_ids, "parcel": blobs})

"""Exact deduplication using content-defined chunking.

Each text is stripped of whitespace and split at content-defined boundaries; its recipe is the sequence of its chunk
IDs. Distinct chunks are shuffled once to verify that there are no ID collisions. After that, equal recipes imply
equal texts, so aggregations and joins shuffle only about 16 bytes per kilobyte of text.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import GOLDEN_RATIO_64, sliding_uint64_view, iter_text_slices
from reelwright.llm.corpus import (
    doc_id,
    filter_kept_rows,
    row_key,
    short_lived_shuffles,
    text_bytes,
    text_udf,
)
from reelwright.operators.keyed import aggregate_by, lookup
from reelwright.runtime.staging import materialize

_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_SIZE = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and IDs. On average, one position in ``2 ** cut_bits`` is a candidate boundary."""

    min_bytes: int = 256
    max_bytes: int = 8192
    cut_bits: int = 10
    id_bytes: int = 16
    seed: int = 0

    def chunks(self, text: bytes) -> list[bytes]:
        """Split after each window whose hash has ``cut_bits`` leading zero bits, subject to the chunk size limits."""
        if len(text) <= max(self.min_bytes, _WINDOW_SIZE):
            return [text] if text else []
        half_window_hashes = sliding_uint64_view(text) * GOLDEN_RATIO_64
        hashes = (
            (half_window_hashes[:-8] >> 7) ^ half_window_hashes[8:]
        ) * GOLDEN_RATIO_64
        bounds = [
            *(
                np.flatnonzero(hashes < 1 << (64 - self.cut_bits)) + _WINDOW_SIZE
            ).tolist(),
            len(text),
        ]
        chunks, start = [], 0
        while start < len(text):
            end = min(
                bounds[bisect_left(bounds, start + self.min_bytes, hi=len(bounds) - 1)],
                start + self.max_bytes,
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def identifier(self, chunk: bytes) -> bytes:
        """Return the chunk's content hash, truncated to ``id_bytes``."""
        return xxhash.xxh3_128_digest(chunk, self.seed)[: self.id_bytes]


def build_chunk_store(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the distinct chunks of all texts, with columns ``chunk_id`` and ``chunk``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], 1 << 21):
                stripped = (
                    text.translate(None, _WHITESPACE) for text in texts.to_pylist()
                )
                chunks = [chunk for text in stripped for chunk in config.chunks(text)]
                chunk_ids = pa.array(
                    [config.identifier(chunk) for chunk in chunks], pa.binary()
                )
                yield pa.record_batch(
                    {"chunk_id": chunk_ids, "chunk": pa.array(chunks, pa.binary())}
                )

    return (
        docs.select(text_bytes().alias("text"))
        .mapInArrow(chunk_batches, "chunk_id binary, chunk binary")
        .distinct()
    )


def resolve_chunk_collisions(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> ChunkingConfig:
    """Return a config that produces no chunk ID collisions for these documents.

    Chunks are compared byte by byte. On a collision, retry with a new seed and double the ID length, up to 16 bytes.
    """
    with short_lived_shuffles(docs.sparkSession):
        while (
            build_chunk_store(docs, config)
            .groupBy("chunk_id")
            .count()
            .filter("count > 1")
            .count()
        ):
            config = replace(
                config, id_bytes=min(2 * config.id_bytes, 16), seed=config.seed + 1
            )
    return config


def recipes(docs: DataFrame, config: ChunkingConfig = ChunkingConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``code_points``, ``recipe`` and whitespace-free ``text_sha256``."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        stripped = [text.translate(None, _WHITESPACE) for text in texts.to_pylist()]
        chunk_ids = pa.array(
            [
                b"".join(map(config.identifier, config.chunks(text)))
                for text in stripped
            ],
            pa.binary(),
        )
        digests = pa.array([hashlib.sha256(text).hexdigest() for text in stripped])
        return pa.StructArray.from_arrays(
            [chunk_ids, digests], ["recipe", "text_sha256"]
        )

    fingerprint = text_udf(fingerprint_texts, "recipe binary, text_sha256 string")(
        text_bytes()
    ).alias("described")
    code_points = F.length(text_bytes().cast("string")).alias("code_points")
    recipes_df = docs.select(doc_id(), row_key(), code_points, fingerprint)
    return recipes_df.select("doc_id", "row_key", "code_points", "described.*")


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents whose ``text`` is identical after removing ASCII whitespace.

    Returns each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without
    whitespace) and ``row_key``. Exactly one row per group is kept, even among identical rows: the one with the most
    code points, then the smallest ID, nulls last. Null, empty and blank texts form one group. Texts are compared in
    full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    numbered_df = recipes(docs, resolve_chunk_collisions(docs, config)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    recipes_df = materialize(numbered_df, "recipes")
    sort_key = F.expr(
        "struct(-code_points AS brevity, doc_id IS NULL AS unnamed, doc_id, row_key, row)"
    )
    groups_df = aggregate_by(
        recipes_df,
        ["recipe"],
        F.min(sort_key).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return lookup(recipes_df, groups_df, ["recipe"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, config))

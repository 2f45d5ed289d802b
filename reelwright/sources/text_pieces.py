"""Read text files of any size as numbered segments, in parallel across file blocks."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize, create_small_df

_BLOCKS_SCHEMA = "path string, block long, to_in_file long, to_in_all long"


class TextSegments(NamedTuple):
    """A DataFrame with one row per segment, and the total segment ``count``."""

    rows: DataFrame
    count: int


def read_text_segments(
    spark: SparkSession,
    path: str,
    separator: str,
    read_options: Mapping[str, str] | None = None,
    **derived: str,
) -> TextSegments:
    """Split a file, or a directory of files, into segments on ``separator``.

    Each row has the file's ``path``, ``file_name`` and ``modified_at``, the segment ``text``, and two 1-based indexes:
    ``in_file`` within the file and ``in_all`` across all files, oldest first. ``derived`` maps column names to SQL
    expressions over the text, evaluated once. ``read_options`` holds Spark's file selection options. One row per
    block is collected to the driver, comparable to Spark's own list of splits.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    segments = (
        spark.read.options(**read_options or {})
        .text(path, lineSep=separator)
        .selectExpr(
            "_metadata.file_path AS path",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            f"timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), {epoch}) AS modified_at",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS text",
        )
    )
    # Materialize immediately so the generated IDs are stable across task retries.
    segments = materialize(
        segments.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in derived.items())
        ),
        "pieces",
    )
    blocks = segments.groupBy("modified_at", "path", "block").agg(
        F.min("place"), F.count("*")
    )
    offsets, file_rows, total_rows = [], 0, 0
    for _, file_path, block_start, first_id, block_rows in sorted(blocks.collect()):
        file_rows = file_rows if block_start else 0
        offsets.append(
            (
                file_path,
                block_start,
                file_rows + 1 - first_id,
                total_rows + 1 - first_id,
            )
        )
        file_rows = file_rows + block_rows
        total_rows = total_rows + block_rows
    joined = lookup(
        segments, create_small_df(spark, offsets, _BLOCKS_SCHEMA), ["path", "block"]
    )
    indexes = "place + to_in_file AS in_file", "place + to_in_all AS in_all"
    return TextSegments(
        joined.selectExpr(
            "path", "file_name", "modified_at", *indexes, "text", *derived
        ),
        total_rows,
    )

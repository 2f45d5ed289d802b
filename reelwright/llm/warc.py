"""Read and write WARC 1.1 files using Spark's built-in file sources, so any file system Spark supports will work."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.llm.corpus import text_udf
from reelwright.operators.keyed import lookup, union_all
from reelwright.runtime.staging import materialize
from reelwright.runtime.storage import Storage

# Maps column names to WARC header field names.
HEADER_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CORRUPT_STREAM_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_BATCH_BYTES = 1 << 22
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=_GZIP_WBITS)
_MAX_CONCURRENT_RENAMES = 16


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by upper-case base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. A non-HTTP block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEADER_END.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def open_archive(content: bytes | None) -> BinaryIO:
    """Open file content as a stream, decompressing it if it is gzipped as a whole or per record."""
    stream = io.BytesIO(content)
    return (
        gzip.GzipFile(fileobj=stream)
        if content and content.startswith(b"\x1f\x8b")
        else stream
    )


def make_batch_parser(
    parse: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema_ddl: str
) -> Callable:
    """Wrap a record parser as a ``mapInArrow`` function that yields batches of bounded byte size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in parse(file_batches):
            buffer.append(record)
            buffered_bytes += 1024 + len(record.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return parse_partition


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file in a directory. Spark limits each file to 2 GB."""
    return spark.read.format("binaryFile").load(input_dir).select("path", "content")


def _to_gzip_lines(records: pa.Array) -> pa.Array:
    """Gzip each record separately and drop the final zero byte, which the writer restores as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended.
    """
    members = (
        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS)
        for record in records.to_pylist()
    )
    return pa.array(
        [
            (member + _EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _rename_part_files(storage: Storage, output_dir: str) -> None:
    """Change the extension of the text writer's part files from ``.txt`` to ``.warc.gz``."""
    part_files = [entry.path for entry in storage.list(output_dir) if entry.size]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                storage.rename,
                part_files,
                [f"{path.removesuffix('.txt')}.warc.gz" for path in part_files],
            )
        )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 2000
) -> None:
    """Write rows with a ``block`` and any :data:`HEADER_FIELDS` columns as ``*.warc.gz`` files to a new directory.

    Each record is a separate gzip member, so that indexing and replay tools can seek to it. Output goes through
    Spark's text writer, whose commit protocol ensures that failed or retried tasks leave no orphaned files.
    """
    header_lines = [
        F.concat(F.lit(f"{field}: "), F.col(name))
        for name, field in HEADER_FIELDS.items()
        if name in records.columns
    ]
    profile = F.when(
        F.col("warc_type") == "revisit", f"WARC-Profile: {_REVISIT_PROFILE}"
    )
    block = F.coalesce("block", F.lit(b""))
    content_length = F.concat(
        F.lit("Content-Length: "), F.length(block), F.lit("\r\n\r\n")
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, profile, content_length
    )
    gzipped = text_udf(_to_gzip_lines, "binary")(
        F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))
    )
    writer = records.select(gzipped.cast("string").alias("member")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, lineSep="\0")
    _rename_part_files(Storage(records.sparkSession), output_dir)


def _iter_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    field_to_column = {field.lower(): name for name, field in HEADER_FIELDS.items()} | {
        "content-length": "length"
    }
    while line := stream.readline():
        if not line.strip():
            continue
        record = {"path": path}
        while header_line := stream.readline().strip():
            name, _, value = header_line.decode(errors="replace").partition(":")
            record[field_to_column.get(name.lower())] = value.strip()
        if not line.startswith(b"WARC/") or "length" not in record:
            raise ValueError(f"{path} has no WARC record before byte {stream.tell()}")
        block = stream.read(int(record["length"]))
        http_head, payload = split_http(block)
        expected_digest = record.get("block_digest", "")
        digest_ok = not expected_digest.startswith(
            "sha1:"
        ) or expected_digest == sha1_digest(block)
        yield record | {
            "http_head": http_head,
            "payload": payload,
            "intact": digest_ok and len(block) == int(record["length"]),
        }


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files, given as ``path`` and ``content``, into one row per record.

    Each row has the :data:`HEADER_FIELDS` columns, ``http_head``, ``payload`` and ``intact``, which is true if the
    block matches its declared length and SHA-1. Null or empty files yield no records; non-WARC files raise an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from _iter_records(path, open_archive(content.as_py()))

    string_fields = ", ".join(f"{name} string" for name in ("path", *HEADER_FIELDS))
    output_schema = f"{string_fields}, http_head binary, payload binary, intact boolean"
    return archives.select("path", "content").mapInArrow(
        make_batch_parser(parse_files, output_schema), output_schema
    )


def list_captures(archives: DataFrame, name_expr: Column) -> DataFrame:
    """List the response and revisit records in WARC files, resolving each revisit to its original response.

    Returns ``name`` (``name_expr`` evaluated on the output of :func:`parse_warc`), the full payload's
    ``payload_bytes`` and ``payload_digest`` (without the algorithm prefix), ``record_type`` and, for revisits, the
    original's name as ``refers_to``. If the original is not in these files, ``payload_bytes`` and ``refers_to`` are
    null. A record that fails its integrity check raises an error.
    """
    stored_bytes_expr = "if(intact, bigint(length(payload)), raise_error(record_id || ' is damaged')) AS stored_bytes"
    records = (
        parse_warc(archives)
        .where("warc_type IN ('response', 'revisit')")
        .withColumn("name", name_expr)
    )
    records = records.selectExpr(
        "name",
        stored_bytes_expr,
        "payload_digest",
        "warc_type",
        "record_id",
        "refers_to",
    )
    records = materialize(records, "warc-records")
    responses = records.where("warc_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "struct(name, stored_bytes) AS original"
    )
    return union_all(
        [
            lookup(records.where("warc_type = 'revisit'"), originals, ["refers_to"]),
            responses,
        ]
    ).selectExpr(
        "name",
        "if(warc_type = 'revisit', original.stored_bytes, stored_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "warc_type AS record_type",
        "original.name AS refers_to",
    )

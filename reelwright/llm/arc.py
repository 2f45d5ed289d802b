"""Conversion of legacy ARC web archives, versions 1 and 2, to WARC records.

An ARC record consists of a header line, a block of the length declared in that header, and a line feed. The first
record gives the file's version, which determines the fields of all header lines. ARC has no record ids, types or
digests, so the converter derives them. Files are parsed in parallel, one task per file.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.warc import (
    CORRUPT_STREAM_ERRORS,
    open_archive,
    make_batch_parser,
    sha1_digest,
    split_http,
    write_warc,
)
from reelwright.operators.keyed import aggregate_by, lookup
from reelwright.runtime.staging import materialize

_CAPTURE_SCHEMA = (
    "archive string, offset long, problem string, record_id string, warc_type string, target_uri string, date string, "
    "ip_address string, content_type string, block_digest string, head_digest string, payload_digest string, "
    "payload_hash long, payload_bytes long, http_head binary, payload binary"
)
# Old crawlers left spaces in URLs and content types, so only the other fields are assumed to have none.
# If the first date fails to match, so would any later one, so the atomic group avoids backtracking on long lines.
_COMMON_FIELDS = rb"(?>(?P<url>.+?) (?P<ip>\S++) (?P<date>\d{8,17}) )(?P<type>.*?)"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,10})\s*"),
    # Version 2 adds result code, checksum, location, offset and file name.
    2: re.compile(
        _COMMON_FIELDS + rb" (?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,10})\s*"
    ),
}
# SHA-1 collisions have been published, so deduplicating on the WARC digest alone could lose a payload.
_PAYLOAD_KEYS = ["payload_digest", "payload_hash"]


def _to_iso_date(digits: bytes) -> str | None:
    """Convert a UTC timestamp of 8 to 17 digits to ISO 8601 with second precision, or return None if invalid."""
    padded = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{padded[:8]}T{padded[8:14]}").isoformat() + "Z"
    except ValueError:
        return None


def _build_capture(archive: str, offset: int, header: re.Match, block: bytes) -> dict:
    """Map an ARC record to WARC fields."""
    url, ip, content_type = (
        header[name].decode(errors="replace") for name in ("url", "ip", "type")
    )
    http_head, payload = split_http(block)
    warc_type = (
        "warcinfo"
        if url.startswith("filedesc:")
        else "response" if http_head else "resource"
    )
    date = _to_iso_date(header["date"])
    return {
        "archive": archive,
        "offset": offset,
        "problem": (
            "truncated"
            if len(block) < int(header["length"])
            else None if date else "impossible date"
        ),
        # Ids are deterministic, so they are stable across task retries.
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>",
        "warc_type": warc_type,
        "target_uri": (
            None
            if warc_type == "warcinfo"
            else url.replace(" ", "%20").replace("\r", "%0D")
        ),
        "date": date or "1970-01-01T00:00:00Z",
        "ip_address": None if ip in ("-", "0.0.0.0") else ip,
        "content_type": (
            "application/http; msgtype=response"
            if http_head
            else content_type or "application/octet-stream"
        ),
        "block_digest": sha1_digest(block),
        "head_digest": sha1_digest(http_head),
        "payload_digest": sha1_digest(payload),
        "payload_hash": xxhash.xxh3_64_intdigest(payload) >> 1,
        "payload_bytes": len(payload),
        "http_head": http_head,
        "payload": payload,
    }


def _iter_captures(archive: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield a file's records. Each corrupt region is reported once, and parsing resumes after it."""
    version, offset, in_corrupt_region = 1, 0, False
    try:
        while line := stream.readline():
            is_version_block = line.startswith(b"filedesc:")
            # The version 1 pattern matches every header line, which is enough to read a version block's length.
            if header := _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(
                line
            ):
                block, in_corrupt_region = stream.read(int(header["length"])), False
                if is_version_block:
                    version = 2 if block.startswith(b"2 ") else 1
                    header = _HEADER_PATTERNS[version].fullmatch(line) or header
                yield _build_capture(archive, offset, header, block)
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield {
                    "archive": archive,
                    "offset": offset,
                    "problem": "no header line",
                }
            offset = stream.tell()
    except CORRUPT_STREAM_ERRORS:
        yield {"archive": archive, "offset": offset, "problem": "broken compression"}


def parse_arc(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse ARC files, given as a unique ``path`` and its plain or gzipped ``content``, into one row per record.

    Each row has the record's ``archive``, ``offset`` and WARC fields. Errors are reported in ``problem``: records
    that are truncated or have an invalid date are still converted, and unparseable bytes produce a row with a null
    ``record_id``. A null or empty file has no records, and a null path is treated as empty.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for capture in _iter_captures(
                    path or "", open_archive(content.as_py())
                ):
                    yield capture if with_payloads else capture | {"payload": None}

    return archives.select("path", "content").mapInArrow(
        make_batch_parser(parse_batches, _CAPTURE_SCHEMA), _CAPTURE_SCHEMA
    )


def find_revisits(captures: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Return the ``record_id`` of each duplicate response and its ``original``, the first by ``precedence`` with that payload."""
    responses = captures.filter(
        f"warc_type = 'response' AND problem IS NULL AND payload_bytes >= {min_revisit_bytes}"
    )
    sort_key = F.expr(
        "struct(precedence IS NULL AS unranked, precedence, record_id, target_uri, date)"
    )
    originals = aggregate_by(
        responses,
        _PAYLOAD_KEYS,
        F.min(sort_key).alias("original"),
        F.count("*").alias("copies"),
    )
    matched = lookup(responses, originals.filter("copies > 1"), _PAYLOAD_KEYS, "inner")
    return (
        matched.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def convert_arc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Convert ARC files (see :func:`parse_arc`) to WARC files in a new ``output_dir`` and return any parse errors.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence``
    (an expression over parsed records; nulls last, ties broken by id) keeps its payload, and the others become revisit
    records. Empty and very long payloads get no special handling, and a duplicate record gets its own id. Other
    columns are ignored, and empty input produces a directory with no records. To avoid materializing all payloads, the
    files are parsed twice, first for digests only. If ``strict``, any parse error raises before anything is written.
    """
    digests = parse_arc(archives, with_payloads=False)
    digests = digests.withColumn(
        "precedence", F.col(precedence) if isinstance(precedence, str) else precedence
    )
    digests = materialize(
        digests.drop("http_head", "payload", "block_digest", "head_digest"),
        "arc-records",
    )
    errors = digests.filter("problem IS NOT NULL").select(
        "archive", "offset", "problem", "record_id"
    )
    if strict and (first_error := errors.first()):
        raise ValueError(
            f"{first_error.archive} is damaged at byte {first_error.offset}: {first_error.problem}"
        )
    revisits = materialize(find_revisits(digests, min_revisit_bytes), "revisits")
    records = lookup(
        parse_arc(archives).filter("record_id IS NOT NULL"), revisits, ["record_id"]
    ).selectExpr(
        "if(original IS NULL, warc_type, 'revisit') AS warc_type",
        "record_id",
        "date",
        "target_uri",
        "ip_address",
        "original.record_id AS refers_to",
        "original.target_uri AS refers_to_uri",
        "original.date AS refers_to_date",
        "if(problem = 'truncated', 'unspecified', NULL) AS truncated",
        "if(original IS NULL, block_digest, head_digest) AS block_digest",
        "if(warc_type = 'warcinfo', NULL, payload_digest) AS payload_digest",
        "content_type",
        "if(original IS NULL, concat(http_head, payload), http_head) AS block",
    )
    write_warc(records, output_dir)
    return errors

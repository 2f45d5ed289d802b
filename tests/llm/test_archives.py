import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.llm.arc import convert_arc, find_revisits, parse_arc
from reelwright.llm.warc import list_captures, parse_warc, read_archives
from tests.llm.support import count_rows, documents, stored

FILES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Synthetic payloads: one binary, and one that looks like the start of another record.
BINARY_PAYLOAD = bytes(range(256)) * 3
FAKE_HEADER_PAYLOAD = (
    b"\nhttp://fake.example/ 1.2.3.4 19960101000000 text/html 5\r\n\r\nWARC/1.1\r\n"
)


def record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Example\nURL IP-address ...\n".encode(),
        kind="text/plain",
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def convert_and_parse(
    spark, output_dir, files: list[tuple], **options
) -> tuple[list, list]:
    errors = convert_arc(
        documents(spark, files, FILES_SCHEMA), f"{output_dir}/warc", **options
    ).collect()
    return parse_warc(read_archives(spark, f"{output_dir}/warc")).collect(), errors


def test_arc_v1_and_v2_conversion_preserves_payload_bytes(spark, tmp_path):
    large_payload = b"long " * 2_000_000
    v1_records = [
        make_version_block(1),
        record(
            1,
            "http://a.example/with space",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
            kind="text/html; charset=x",
        ),
        record(1, "http://a.example/empty", HTTP_HEADER, date="199611041421"),
        record(1, "dns:a.example", b"a.example. 60 IN A 192.0.2.7", kind="text/dns"),
    ]
    v2_records = [
        make_version_block(2),
        record(2, "http://b.example/", HTTP_HEADER + BINARY_PAYLOAD),
        record(2, "http://b.example/l", HTTP_HEADER + large_payload),
    ]
    files = [
        ("1.arc", b"".join(v1_records)),
        ("2.arc.gz", b"".join(map(gzip.compress, v2_records))),
        ("3.arc", b""),
        (None, None),
    ]
    records, errors = convert_and_parse(spark, tmp_path, files)
    assert (
        errors == []
        and all(row.intact for row in records)
        and len({row.record_id for row in records}) == 7
    )
    assert [row.content_type for row in records if row.warc_type == "warcinfo"] == [
        "text/plain"
    ] * 2
    records_by_uri = {
        row.target_uri: row for row in records if row.warc_type != "warcinfo"
    }
    assert {
        url: (row.warc_type, bytes(row.payload)) for url, row in records_by_uri.items()
    } == {
        "http://a.example/with%20space": ("response", FAKE_HEADER_PAYLOAD),
        "http://a.example/empty": ("response", b""),
        "dns:a.example": ("resource", b"a.example. 60 IN A 192.0.2.7"),
        "http://b.example/": ("response", BINARY_PAYLOAD),
        "http://b.example/l": ("response", large_payload),
    }
    assert all(
        row.payload_digest == digest(row.payload) and row.ip_address == "192.0.2.7"
        for row in records_by_uri.values()
    )
    assert {row.date for row in records_by_uri.values()} == {
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:21:00Z",
    }
    for path in tmp_path.glob("warc/part-*"):
        content = gzip.decompress(path.read_bytes())
        assert (
            not content
            or content.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and content.endswith(b"\r\n\r\n")
        )


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    payloads = [BINARY_PAYLOAD, b"", b"x" * (1 << 24), FAKE_HEADER_PAYLOAD]
    archive = b"".join(
        record(1, f"http://f.example/{n}", HTTP_HEADER + payload)
        for n, payload in enumerate(payloads)
    )
    records, _ = convert_and_parse(spark, tmp_path, [("1.arc", archive)])
    assert sorted(bytes(row.payload) for row in records) == sorted(payloads)
    part_files = [path for path in tmp_path.glob("warc/part-*") if path.stat().st_size]
    assert part_files and all(path.name.endswith(".warc.gz") for path in part_files)
    members = [
        member
        for path in part_files
        for member in split_gzip_members(path.read_bytes())
        if member
    ]
    assert all(member.startswith(b"WARC/1.1\r\n") for member in members)
    blocks = [member.partition(b"\r\n\r\n")[2] for member in members]
    assert sorted(blocks) == sorted(
        HTTP_HEADER + payload + b"\r\n\r\n" for payload in payloads
    )


def test_digest_collision_does_not_deduplicate_distinct_payloads(spark):
    archive = b"".join(
        record(1, f"http://g.example/{n}", HTTP_HEADER + payload)
        for n, payload in enumerate([b"a", b"b", b"b"])
    )
    captures_df = parse_arc(documents(spark, [("1.arc", archive)], FILES_SCHEMA))
    # Simulate a digest collision.
    colliding_df = captures_df.withColumns(
        {"payload_digest": F.lit(digest(b"a")), "precedence": F.col("offset")}
    )
    assert [
        row.original.target_uri for row in find_revisits(colliding_df).collect()
    ] == ["http://g.example/1"]


def test_duplicates_become_revisits_of_earliest_capture_unless_below_min_size(
    spark, tmp_path
):
    def make_duplicates(payload: bytes, *years: int) -> bytes:
        return b"".join(
            record(
                1,
                f"http://c.example/{year}",
                HTTP_HEADER + payload,
                f"{year}0101000000",
            )
            for year in years
        )

    files = [
        (
            "1.arc",
            make_version_block(1)
            + make_duplicates(BINARY_PAYLOAD, 2003, 2003)
            + make_duplicates(b"tiny", 2001, 2002),
        )
    ]
    files.append(
        ("2.arc", make_version_block(1) + make_duplicates(BINARY_PAYLOAD, 2004, 1999))
    )
    records, _ = convert_and_parse(spark, tmp_path, files, min_revisit_bytes=5)
    (original,) = (row for row in records if row.payload == BINARY_PAYLOAD)
    revisits = [row for row in records if row.warc_type == "revisit"]
    assert len(revisits) == 3 and sum(row.payload == b"tiny" for row in records) == 2
    assert {
        (
            row.refers_to,
            row.refers_to_uri,
            row.payload_digest,
            row.http_head,
            row.intact,
        )
        for row in revisits
    } == {
        (
            original.record_id,
            "http://c.example/1999",
            digest(BINARY_PAYLOAD),
            HTTP_HEADER,
            True,
        )
    }


def test_reports_corrupt_records_and_continues_conversion(spark, tmp_path):
    valid_record = record(2, "http://d.example/good", HTTP_HEADER + b"good")
    # Deliberately corrupt synthetic files.
    corrupt_archive = (
        make_version_block(2)
        + b"junk\nmore junk\n"
        + valid_record
        + record(2, "http://d.example/when", HTTP_HEADER, "19961399000000")
    )
    files = [
        (
            "1.arc",
            corrupt_archive
            + record(2, "http://d.example/cut", HTTP_HEADER + b"0123456789")[:-6],
        )
    ]
    files.append(
        (
            "2.arc.gz",
            gzip.compress(make_version_block(2)) + gzip.compress(valid_record)[:20],
        )
    )
    records, errors = convert_and_parse(spark, tmp_path, files)
    assert sorted(row.problem for row in errors) == [
        "broken compression",
        "impossible date",
        "no header line",
        "truncated",
    ]
    assert [row.offset for row in errors if row.problem == "no header line"] == [
        len(make_version_block(2))
    ]
    assert {
        (bytes(row.payload), row.truncated)
        for row in records
        if row.warc_type == "response"
    } == {
        (b"good", None),
        (b"", None),
        (b"01234", "unspecified"),
    }


def test_identifiers_do_not_depend_on_partitioning(spark):
    files_df = documents(
        spark,
        [
            (
                f"{n}.arc",
                make_version_block(1) + record(1, "http://e.example/", HTTP_HEADER),
            )
            for n in range(5)
        ],
        FILES_SCHEMA,
    )
    assert sorted(parse_arc(files_df).collect()) == sorted(
        parse_arc(files_df.coalesce(1)).collect()
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert convert_and_parse(spark, tmp_path, []) == ([], [])


def test_parse_warc_raises_on_non_warc_file(spark):
    with pytest.raises(Exception, match="no WARC record"):
        parse_warc(documents(spark, [("x", b"hello\n")], FILES_SCHEMA)).collect()


@pytest.mark.parametrize("version", [1, 2])
def test_handles_very_long_headers_and_malformed_lines(spark, version):
    urls = [f"http://a.example/{'x' * size}" for size in (1_000_000, 1_100_000)]
    malformed_line = b"x 192.0.2.7 19961104142103 " * 100_000 + b"\n"
    content = (
        make_version_block(version)
        + malformed_line
        + b"".join(record(version, url, HTTP_HEADER) for url in urls)
    )
    parsed_df = parse_arc(
        documents(spark, [("long.arc", content)], FILES_SCHEMA)
    ).filter("offset > 0")
    assert count_rows(parsed_df, "target_uri", "problem") == Counter(
        [(None, "no header line"), *((url, None) for url in urls)]
    )


def test_list_captures_matches_python_reference_on_sample_pages(
    spark, sample_dir, tmp_path
):
    rows = stored(sample_dir, "pages", "page_id", "html")
    pages = sorted(
        (f"http://a.example/{page_id}", html.encode()) for page_id, html in rows
    )
    pages += [(f"http://copy.example/{n}", pages[n % 3][1]) for n in range(9)]
    first_url_by_payload, expected = {}, Counter()
    for url, payload in pages:
        warc_type = "revisit" if payload in first_url_by_payload else "response"
        expected[
            url,
            len(payload),
            digest(payload)[5:],
            warc_type,
            first_url_by_payload.get(payload),
        ] += 1
        first_url_by_payload.setdefault(payload, url)
    files = [
        (
            f"{n}.arc",
            make_version_block(n)
            + b"".join(
                record(n, url, HTTP_HEADER + html) for url, html in pages[n - 1 :: 2]
            ),
        )
        for n in (1, 2)
    ]
    convert_arc(
        documents(spark, files, FILES_SCHEMA),
        f"{tmp_path}/warc",
        "target_uri",
        strict=True,
    )
    assert (
        count_rows(
            list_captures(
                read_archives(spark, f"{tmp_path}/warc"), F.col("target_uri")
            ),
            "*",
        )
        == expected
    )


def test_strict_mode_raises_on_corrupt_file_without_writing_output(spark, tmp_path):
    with pytest.raises(ValueError, match="no header line"):
        convert_arc(
            documents(spark, [("a.arc", b"no record\n")], FILES_SCHEMA),
            f"{tmp_path}/warc",
            strict=True,
        )
    assert not (tmp_path / "warc").exists()

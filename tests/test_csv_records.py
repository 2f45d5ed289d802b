"""External CSV files parse to the same rows at every block size. All malformed data is synthetic."""

import csv
import random
import re

import pytest
from reelwright.plans.intake import run_export_load
from reelwright.schemas import LISTING_FIELDS, struct, texts
from tests.support import get_latest_run_dir, values
from tests.test_sources import write_landing_file

SMALL_BLOCKS_CONF = {"spark.sql.files.maxPartitionBytes": "6000"}
HEADER = ",".join(LISTING_FIELDS)
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'


def parse_sequentially(content: str, num_fields: int) -> list[tuple[int, bool, str]]:
    """Parse CSV records sequentially, marking a line as malformed if no valid record starts there."""
    lines, start, records = content.split("\n")[:-1], 1, []
    record_pattern = re.compile(",".join([FIELD_PATTERN] * num_fields) + "\r?")
    while start < len(lines):
        candidate_ends = range(start + 1, len(lines) + 1)
        end = next(
            (
                end
                for end in candidate_ends
                if record_pattern.fullmatch("\n".join(lines[start:end]))
            ),
            None,
        )
        records.append(
            (
                start + 1,
                end is not None,
                "\n".join(lines[start : end or start + 1]).removesuffix("\r"),
            )
        )
        start = end or start + 1
    return records


def listing(number: int, title: str = "Title", episode: str = "1") -> str:
    return f"u{number:04d},{title},,movie,no,,{episode},,,,,,,plot"


def test_export_load_accounts_for_every_line(spark, tmp_path):
    write_landing_file(
        tmp_path / "in" / "a.csv",
        f"record_no,{HEADER}\n7,{listing(1)}\n,{listing(2)}\n",
        modified=1,
    )
    write_landing_file(
        tmp_path / "in" / "b.CSV",
        f"{HEADER},record_no\n{listing(3, episode='-1')},8\n\n{listing(4)},9\n",
        modified=2,
    )
    write_landing_file(tmp_path / "in" / "c.csv.tmp", "unfinished", modified=3)
    lines_df = run_export_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert values(lines_df, "file_name", "line_no", "record_no", "uid") == [
        ("a.csv", 2, 7, "u0001"),
        ("a.csv", 3, None, None),
        ("b.CSV", 2, None, None),
        ("b.CSV", 3, None, None),
        ("b.CSV", 4, 9, "u0004"),
    ]
    counts_df = spark.read.json(f"{get_latest_run_dir(tmp_path / 'out')}/counts")
    assert values(counts_df, "file_name", "good", "bad") == [
        ("a.csv", 1, 1),
        ("b.CSV", 1, 2),
    ]

"""Bundles are read in parallel regardless of layout and never silently truncated. All corrupt data is synthetic."""

import json
import random
from itertools import accumulate
from pathlib import Path

import pytest

from reelwright.cli import main
from reelwright.operators import scans
from reelwright.operators.scans import least, prefix_scan, total
from reelwright.runtime.staging import create_small_df
from reelwright.schemas import INT, TEXT, struct
from tests.support import read_json, records, values

ELEMENT_SCHEMA = struct(n=INT, part=struct(text=TEXT, more=TEXT))
EDGE_CASE_FRAGMENTS = [
    '"',
    "\\",
    "\\\\",
    '\\"',
    "{",
    "}",
    "[",
    "]",
    ",",
    "},{",
    '"data":[{',
    "\n",
    "\r\n",
    " ",
    "شب",
    "🎬",
    "\x00",
]
SMALL_BLOCKS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def elements(count: int) -> list[dict]:
    rng = random.Random(count)
    texts = (
        "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 5, 9, 200 * (n == 7)]))
        )
        for n in range(count)
    )
    return [
        {"n": n // 2, "part": {"text": text, "more": None} if n % 5 else None}
        for n, text in enumerate(texts)
    ]


def listed(bundle) -> list[dict]:
    rows = records(bundle.rows.orderBy("position"))
    assert [row.pop("position") for row in rows] == list(range(1, bundle.count + 1))
    return rows


def test_three_level_prefix_scan_matches_sequential_scan(spark, monkeypatch):
    monkeypatch.setattr(scans, "SECTION_ROWS", 8)
    rng = random.Random(1)
    rows = [
        (position, rng.randint(-5, 5))
        for position in sorted(rng.sample(range(500), 120))
    ]
    prefix_sums = list(accumulate((value for _, value in rows), initial=0))
    expected = list(
        zip(
            (position for position, _ in rows),
            prefix_sums,
            [None, *accumulate(prefix_sums, min)],
            strict=False,
        )
    )
    result_df = prefix_scan(
        create_small_df(spark, rows, "at int, x int"),
        "at",
        500,
        sum=total("x"),
        low=least("sum"),
    )
    assert values(result_df, "at", "sum", "low") == expected


CONCAT_FS_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

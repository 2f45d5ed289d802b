import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelwright.plans.intake import (
    run_dataset_reply_intake,
    run_snapshot_scan,
    run_title_reply_intake,
)
from reelwright.runtime.staging import create_small_df
from reelwright.sources.replies import is_json_object
from tests.support import get_latest_run_dir, read_json, table, values

BASE_DATE = datetime(2025, 5, 1)


def write_landing_file(path, text: str, modified: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))


def test_snapshot_scan_parses_strictly_and_quarantines_malformed_records(
    spark, tmp_path
):
    valid = [
        '007," a, ""b""\n\\",NAN,"",,,3.0,"12",,,,,,',
        '"uid",\\,"NAN", ,,,NAN,,,,,,,""""',
    ]
    # Synthetic records, intentionally malformed.
    malformed = [
        "a,,,,,,,,,,,,",
        "a,,,,,,,,,,,,,,",
        'a,b"c,,,,,,,,,,,,',
        'a,"b"c,,,,,,,,,,,,',
        'a,,,,,,,,,,,,,"open',
        "a,,,,,,,,,,,,,\n",
        *[
            f"a,,,,,,{number},,,,,,,"
            for number in ("3.5", "-1", " 3", "۳", "1234567890", "nan")
        ],
    ]
    rows = [
        {"file_name": "b.CSV", "modified_at": BASE_DATE, "csv_text": text}
        for text in ["uid,title", *valid, *malformed]
    ]
    rows += [{"file_name": "a.csv", "modified_at": BASE_DATE, "csv_text": valid[0]}]
    rows += [
        {
            "file_name": "c.csv.tmp",
            "modified_at": datetime(2025, 6, 1),
            "csv_text": valid[0],
        }
    ]

    listings_df = run_snapshot_scan(table(spark, "catalog_drops", rows), str(tmp_path))
    assert values(
        listings_df,
        "uid",
        "title",
        "title_en",
        "type",
        "serial_episode",
        "serial_season",
        "plot",
    ) == [
        ("007", ' a, "b"\n\\', None, None, 3, 12, None),
        ("uid", "\\", None, " ", None, None, '"'),
    ]
    assert values(
        spark.read.parquet(f"{get_latest_run_dir(tmp_path)}/quarantine"), "csv_text"
    ) == sorted(malformed)
    scan_metrics = read_json(get_latest_run_dir(tmp_path) / "metrics.json")[
        "operations"
    ][0]
    assert (scan_metrics["details"]["file_name"], scan_metrics["output_count"]) == (
        "b.CSV",
        2,
    )


def test_snapshot_scan_raises_without_csv_files(spark, tmp_path):
    drops_df = table(
        spark,
        "catalog_drops",
        [{"file_name": "a.tmp", "modified_at": BASE_DATE, "csv_text": ""}],
    )
    with pytest.raises(FileNotFoundError):
        run_snapshot_scan(drops_df, str(tmp_path))


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {"a": {"b": [1, "}"]}}\n', '{"a": 1, "a": 2}']
    # Synthetic response bodies, intentionally malformed.
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        '{"a": {}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid += ["[{}]", "null", "", None]
    bodies_df = create_small_df(
        spark, [(body,) for body in valid + invalid], "body string"
    )
    assert values(bodies_df.filter(is_json_object(F.col("body"))), "body") == sorted(
        valid
    )


def test_invalid_responses_are_quarantined_and_reported(spark, tmp_path):
    responses = [
        ("title", 200, '{"id": "tt1", "primaryTitle": "A", "startYear": "soon"}'),
        ("title", 200, '{"id": "tt2"}'),
        ("title", 503, '{"id": "tt3", "primaryTitle": "C"}'),
        (
            "dataset",
            200,
            '{"data": {"rows": [["A", 5]], "cols": [{"name": "title"}, {}]}}',
        ),
        ("dataset", 200, '{"error": "failed"}'),
        ("dataset", 200, "<html>"),
    ]
    rows = [
        {
            "service": s,
            "request": "r",
            "received_at": BASE_DATE,
            "http_status": n,
            "body": b,
        }
        for s, n, b in responses
    ]
    responses_df = table(spark, "service_responses", rows)

    run_title_reply_intake(responses_df, f"{tmp_path}/titles")
    run_dir = get_latest_run_dir(tmp_path / "titles")
    assert values(spark.read.parquet(f"{run_dir}/documents"), "id", "start_year") == [
        ("tt1", None)
    ]
    quarantined_df = spark.read.parquet(f"{run_dir}/quarantine")
    assert values(quarantined_df, "outcome", "body") == [
        ("http_error", responses[2][2]),
        ("invalid", responses[1][2]),
    ]

    records_df = run_dataset_reply_intake(responses_df, f"{tmp_path}/datasets")
    assert values(records_df, "column_names", "title") == [("title,col_1", "A")]
    metrics = read_json(get_latest_run_dir(tmp_path / "datasets") / "metrics.json")
    assert (metrics["status"], metrics["error_count"]) == ("completed", 2)

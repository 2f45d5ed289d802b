from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from reelwright.runtime.run_log import RunLog, get_latest_output_path, logged_run
from reelwright.runtime.staging import materialize, get_shared_dir, create_small_df
from reelwright.sinks.files import (
    export_formats,
    read_files,
    write_enriched_csv,
    write_files,
)
from reelwright.sinks.versioned import VersionedTable
from tests.support import read_csv_parts, measure_rows_scanned, values

EDGE_CASE_TEXTS = [
    " a ",
    'b,"c"',
    "back\\slash\\",
    "one\ntwo\r\nthree\r",
    "#1",
    "007",
    "شب",
    " ",
    "x" * 100_000,
]


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def test_exported_values_round_trip(spark, tmp_path):
    df = create_small_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "", "NAN", None]), "number int, text string"
    )
    log = RunLog(str(tmp_path))
    paths = export_formats(df, "out", ["csv", "yaml", "json", "parquet"], log)

    rows_by_format = {
        fmt: values(read_files(spark, path, fmt, df.schema), "number", "text")
        for fmt, path in paths.items()
    }
    assert (
        rows_by_format["json"]
        == rows_by_format["parquet"]
        == list(enumerate([*EDGE_CASE_TEXTS, "", "NAN", None]))
    )
    assert rows_by_format["csv"] == list(
        enumerate([*EDGE_CASE_TEXTS, None, None, None])
    )
    assert "yaml" not in paths and "yaml" in log.warnings[0]
    assert [
        (step.output_count, step.details["bytes"] > 0) for step in log.operations
    ] == [(12, True)] * 3


def test_rerun_replaces_outputs_only_on_success(spark, tmp_path):
    def run_job(value: int, should_fail: bool = False) -> None:
        with logged_run(spark, str(tmp_path)) as log:
            write_files(pairs(spark, ("a", value)), log.path("pairs"), "csv")
            if should_fail:
                raise OSError("disk full")

    with pytest.raises(FileNotFoundError):
        get_latest_output_path(spark, str(tmp_path), "pairs")
    run_job(1)
    run_job(2)
    with pytest.raises(OSError):
        run_job(3, should_fail=True)
    assert read_csv_parts(get_latest_output_path(spark, str(tmp_path), "pairs")) == [
        {"key": "a", "value": "2"}
    ]


def test_only_confidence_columns_are_rounded_half_even_to_three_decimals(
    spark, tmp_path
):
    df = create_small_df(
        spark,
        [(0.8125, 0.8375, 0.8125)],
        "a_confidence double, confidence_b double, score double",
    )
    write_enriched_csv(df, str(tmp_path / "out"))
    assert read_csv_parts(tmp_path / "out") == [
        {"a_confidence": "0.812", "confidence_b": "0.838", "score": "0.8125"}
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "'b' AS key", "if(id = 99, raise_error('lost'), 2) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert values(table.read(), "key", "value") == [("a", 1)]
    assert values(
        table.replace(table.read().selectExpr("key", "value + 1 AS value")), "value"
    ) == [2]


def test_upserts_ignore_replays_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2)
    assert table.add(pairs(spark, ("a", 0), ("b", 0), (None, 0)), 0)
    assert table.add(pairs(spark, ("a", 1), (None, 1)), 1)
    assert not table.add(pairs(spark, ("a", 9)), 1)
    assert table.add(pairs(spark, ("c", 5)), 5)
    assert table.add(pairs(spark, ("b", None)), 6)

    assert values(table.read(), "key", "value") == [
        (None, 1),
        ("a", 1),
        ("b", None),
        ("c", 5),
    ]
    assert values(table.read(before=5), "key", "value") == [
        (None, 1),
        ("a", 1),
        ("b", 0),
    ]
    assert values(table.added_in(5), "key") == ["c"]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_tiered_compaction_of_append_only_table_preserves_all_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_after=2)
    dir_counts = []
    for version in range(10):
        table.add(pairs(spark, ("a", version)), version)
        dir_counts.append(
            len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert values(table.read(), "value") == list(range(10)) and values(
        table.added_in(8), "value"
    ) == [8]


def test_single_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], found_by=["key"])
    table.add(
        spark.range(200_000, numPartitions=2).selectExpr(
            "string(id) AS key", "1 AS value"
        ),
        0,
    )
    table.add(pairs(spark, ("77", 2)), 1)
    result_df = table.read(matching=pairs(spark, ("77", 0)).select("key"))
    assert (
        values(result_df, "key", "value") == [("77", 2)]
        and measure_rows_scanned(spark, result_df) < 10_000
    )
    assert table.read(matching=pairs(spark).select("key")).isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_shared_dir(spark) == checkpoint_dir.rstrip("/")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

"""The grid join matches a standard inner join and distributes keys that are skewed on both sides across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwright.operators import grid
from reelwright.operators.database import join_records_by_imdb_id
from reelwright.operators.grid import grid_join
from reelwright.runtime.staging import create_small_df
from reelwright.schemas import TABLE_SCHEMAS
from tests.support import session_settings, values
from tests.test_hot_keys import LARGE_TABLES_CONF, get_executed_plan


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLES_CONF], ids=["broadcasts allowed", "no broadcasts"]
)
def test_key_skewed_on_both_sides_is_balanced_across_partitions(spark, settings):
    skewed_id_template = "if(id < {}, '7', string(id + 10))"
    catalog_df = spark.range(2500, numPartitions=1).selectExpr(
        "id AS row_no", f"'/title/tt' || {skewed_id_template.format(2000)} AS imdb_url"
    )
    content_df = spark.range(2500, numPartitions=1).selectExpr(
        "id AS content_id",
        f"{skewed_id_template.format(1000)} AS imdb_id",
        "1 AS movie_status_id",
    )
    with session_settings(spark, settings):
        joined_df = join_records_by_imdb_id(
            catalog_df.to(TABLE_SCHEMAS["provider_catalog"]),
            content_df.to(TABLE_SCHEMAS["content_db"]),
        )
        row_counts = count_rows_per_partition(joined_df)
        assert (
            len(row_counts) == 8
            and sum(row_counts) == 2000 * 1000 + 500
            and max(row_counts) < 1.3 * sum(row_counts) / 8
        )
        hot_key_checksum = (
            joined_df.filter("imdb_id = '7'")
            .selectExpr("bit_xor(xxhash64(row_no * 1000 + content_id))")
            .first()[0]
        )
        assert (
            hot_key_checksum
            == spark.range(2_000_000).selectExpr("bit_xor(xxhash64(id))").first()[0]
        )
        assert get_executed_plan(joined_df).count("ShuffleQueryStage") == 2


def test_matches_standard_inner_join(spark, monkeypatch):
    monkeypatch.setattr(grid, "SMALLEST_CELL", 20)
    rng = random.Random(1)
    keys = [
        ("both", 1),
        ("both", 2),
        ("left", 1),
        ("right", 1),
        (None, 1),
        ("both", None),
        ("lonely", 1),
    ]
    left_rows = [
        (*key, rng.randrange(30))
        for key in rng.choices(keys, [9, 1, 9, 0.1, 3, 3, 9], k=400)
    ]
    right_rows = [
        (*key, rng.randrange(30))
        for key in rng.choices(keys, [9, 1, 0.1, 9, 3, 3, 0], k=300)
    ]
    expected = Counter(
        (*a, b[2])
        for a in left_rows
        for b in right_rows
        if a[:2] == b[:2] and None not in a
    )
    left_df = create_small_df(spark, left_rows, "k string, n int, a int")
    right_df = create_small_df(spark, right_rows, "k string, n int, b int")
    assert (
        Counter(map(tuple, grid_join(left_df, right_df, ["k", "n"]).collect()))
        == expected
    )
    assert grid_join(left_df, right_df.filter("false"), ["k", "n"]).count() == 0


def test_partition_count_scales_with_join_output_size(spark, monkeypatch):
    monkeypatch.setattr(grid, "PAIRS_PER_TASK", 50_000)
    left_df, right_df = (
        spark.range(1000).selectExpr("id div 1000 AS k", f"id AS {name}")
        for name in "ab"
    )
    assert len(count_rows_per_partition(grid_join(left_df, right_df, ["k"]))) == 20


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        grid_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])

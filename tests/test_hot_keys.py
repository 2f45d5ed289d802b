"""A hot key with a third of all rows is distributed across tasks when broadcasts are disabled, as for large tables."""

import pytest
from pyspark.sql import functions as F

from reelwright.operators.conform import conform_episodes
from reelwright.operators.containment import containment_join
from reelwright.operators.database import lookup_database
from reelwright.operators.import_lag import import_lag
from reelwright.operators.keyed import lookup, top_per_key, with_position
from reelwright.queries import importing, quality
from reelwright.schemas import TABLE_SCHEMAS
from tests.support import session_settings, table, values

NUM_ROWS = 60_000
LARGE_TABLES_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def rows(spark):
    with session_settings(spark, LARGE_TABLES_CONF):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id AS row_no",
            "if(id % 3 = 0, 'hot', 'k' || id % 5000) AS key",
            "md5(string(id)) AS text",
        )


def get_executed_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def test_lookup_splits_skewed_partition_unlike_standard_join(rows):
    lookup_df = rows.groupBy("key").agg(F.min("text").alias("first_text"))
    assert "skew=true" not in get_executed_plan(rows.join(lookup_df, "key", "left"))
    joined_df = lookup(rows, lookup_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max_by("first_text", "text"))
    )


def test_conform_episodes_uses_skew_join_for_large_series(spark, rows):
    episodes_df = rows.selectExpr(
        "row_no",
        "text AS uid",
        "key AS serial_parent_id",
        "text AS title",
        "text AS plot",
    )
    corrections_df = table(spark, "id_corrections", [{"uid": "hot"}])
    conformed_df = conform_episodes(
        episodes_df.to(TABLE_SCHEMAS["provider_catalog"]), corrections_df
    )
    assert "skew=true" in get_executed_plan(conformed_df)


def test_top_per_key_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(top_per_key(rows, ["key"], ["text"], 5))
    assert "Partial" in plan.split("Exchange")[-1]


def test_positions_are_consecutive_across_range_partitions(rows):
    assert (
        with_position(rows, [F.desc("row_no")])
        .filter(f"position = {NUM_ROWS} - row_no")
        .count()
        == NUM_ROWS
    )
    hot_key_df = with_position(rows, ["row_no"], within=["key"]).filter("key = 'hot'")
    assert hot_key_df.filter("position = row_no / 3 + 1").count() == NUM_ROWS / 3


def test_matches_frequent_title_without_join_explosion(rows):
    """A naive join on the hot title would produce 400 million pairs."""
    titles_df = rows.selectExpr("row_no", "'<' || key || '>' AS stock", "text")
    subjects_df = titles_df.selectExpr("row_no", "stock AS title", "text AS titleEn")
    content_df = titles_df.selectExpr(
        "row_no AS content_id",
        "stock AS title_fa",
        "text AS title",
        "text AS title_en",
        "1 AS movie_status_id",
    )
    matched_df = lookup_database(subjects_df, content_df).filter("title = '<hot>'")
    summary_df = matched_df.groupBy(
        "candidates", "score", F.expr("content_id = row_no AS own")
    ).count()
    assert values(summary_df, "candidates", "score", "own", "count") == [
        (NUM_ROWS / 3, 300, True, NUM_ROWS / 3)
    ]


def test_finds_next_import_for_hot_uid_without_join_explosion(rows):
    timestamp_template = (
        "timestampadd(SECOND, row_no * 10 + {}, TIMESTAMP_NTZ '2025-01-01')"
    )
    listings_df = rows.selectExpr(
        "row_no", "key AS uid", f"{timestamp_template.format(0)} AS listed_at"
    )
    ledger_df = rows.selectExpr(
        "key AS uri", f"{timestamp_template.format(25)} AS imported_at"
    )
    assert values(
        import_lag(listings_df, ledger_df).groupBy("lag_seconds").count(),
        "lag_seconds",
        "count",
    ) == [(25, NUM_ROWS)]


def test_containment_join_does_not_broadcast_exploded_side(spark):
    needles_df = spark.range(50_000).selectExpr("md5(string(id)) AS needle")
    plan = get_executed_plan(
        containment_join(
            needles_df, spark.range(5).selectExpr("md5(string(id)) AS haystack")
        )
    )
    assert (
        "BuildLeft" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualNullSafe(type,movie)" in get_executed_plan(
            importing.conform_movies(spark, sample_dir)
        )
        assert "plot" not in get_executed_plan(
            quality.season_import_gaps(spark, sample_dir)
        )

"""Database records that no lookup selects are not shuffled."""

from reelwright.operators.database import lookup_database, with_clean_records
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
)

NUM_ROWS = 4000


def test_shuffles_only_matched_records(spark):
    content_df = generate_table(
        spark,
        "content_db",
        NUM_ROWS,
        content_id="id",
        title="'t' || id",
        plot=LARGE_TEXT_SQL,
    )
    lookups_df = spark.range(90).selectExpr(
        "id", "if(id < 80, id div 2, NULL) AS content_id"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = with_clean_records(lookups_df, content_df)
        titles = sorted(map(tuple, result_df.select("id", "db_title").collect()))
        assert titles == [(i, f"t{i // 2}" if i < 80 else None) for i in range(90)]
        assert (
            measure_shuffle_bytes(spark, result_df) < NUM_ROWS * LARGE_TEXT_BYTES / 10
        )


def test_shuffles_only_subjects_that_may_have_candidates(spark):
    title_exprs = {"title_fa": "'<' || id || '>'", "title": "'[' || (id + 20) || ']'"}
    content_df = generate_table(
        spark, "content_db", 20, content_id="id", movie_status_id="1", **title_exprs
    )
    lookup_exprs = (
        "'<' || id || '>' AS title",
        "if(id % 100 > 0, '[' || id || ']', NULL) AS titleEn",
    )
    subjects_df = spark.range(NUM_ROWS).selectExpr(
        "id", *lookup_exprs, f"{LARGE_TEXT_SQL} AS url"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = lookup_database(subjects_df, content_df)
        actual = sorted(
            map(tuple, result_df.select("id", "candidates", "content_id").collect())
        )
        assert actual == [
            (i, 1, i % 20) if i < 40 else (i, 0, None) for i in range(NUM_ROWS)
        ]
        assert measure_shuffle_bytes(spark, result_df) < NUM_ROWS * LARGE_TEXT_BYTES / 5

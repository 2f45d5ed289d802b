"""Test that title signatures are shuffled without the title text."""

from pyspark.sql import functions as F

from reelwright.learning.title_candidates import generate_candidate_pairs
from reelwright.operators.edit_distance import find_titles_within_distance
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    session_settings,
    values,
)
from tests.test_title_joins import make_entries_df, make_queries_df

NUM_ROWS = 300


def test_title_text_is_not_shuffled_per_signature(spark):
    titles = spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 'movie', 'other') AS content_type", f"{LARGE_TEXT_SQL} AS text"
    )
    entries = titles.selectExpr(
        "content_type", "text AS entry_key", "struct(md5(text) AS id) AS entry"
    )
    queries = titles.selectExpr(
        "explode(array('movie', 'series')) AS content_type", "'x' || text AS query_key"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        matches_df = find_titles_within_distance(queries, entries)
        expected = [("movie", 1, True)] * (NUM_ROWS // 2)
        assert (
            values(
                matches_df, "content_type", "distance", "query_key = 'x' || entry_key"
            )
            == expected
        )
        assert (
            measure_shuffle_bytes(spark, matches_df) < 7 * NUM_ROWS * LARGE_TEXT_BYTES
        )


def test_hash_collisions_do_not_cause_false_matches(spark):
    grouped_by_hash = (
        spark.range(300_000)
        .selectExpr("md5(string(id)) AS text")
        .groupBy(F.hash("text"))
    )
    title, colliding_title = (
        grouped_by_hash.agg(F.collect_list("text").alias("texts"))
        .filter("size(texts) = 2")
        .first()
        .texts
    )
    queries = make_queries_df(spark, [title])
    entries = make_entries_df(spark, {"tt1": title, "tt2": colliding_title})
    assert values(
        find_titles_within_distance(queries, entries), "entry.id", "distance"
    ) == [("tt1", 0)]
    assert values(generate_candidate_pairs(queries, entries), "id", "candidates") == [
        ("tt1", 1)
    ]

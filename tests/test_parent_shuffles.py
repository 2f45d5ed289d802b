"""Test that the parent lookup adds no extra shuffle of episode rows."""

from reelwright.operators.conform import conform_episodes
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
)

NUM_ROWS = 4000


def test_episode_titles_are_shuffled_once(spark):
    id_exprs = {
        "row_no": "id",
        "uid": "'u' || id",
        "serial_parent_id": "'u' || id % 40",
    }
    series_df = generate_table(
        spark,
        "provider_catalog",
        NUM_ROWS,
        title=LARGE_TEXT_SQL,
        title_en="'u' || id",
        **id_exprs
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        conformed_df = conform_episodes(
            series_df, generate_table(spark, "id_corrections", 0, row_no="id")
        )
        assert conformed_df.filter("titleEn = id").count() == NUM_ROWS
        assert (
            measure_shuffle_bytes(spark, conformed_df)
            < 1.5 * NUM_ROWS * LARGE_TEXT_BYTES
        )

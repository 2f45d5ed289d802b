"""Movies without an ID correction are conformed without being shuffled."""

from reelwright.operators.conform import conform_movies
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
)

NUM_ROWS = 4000


def test_shuffles_only_movies_that_may_have_corrections(spark):
    original_url, corrected_url = (
        "'https://www.titles.example/title/tt" + imdb_id + "/'"
        for imdb_id in ("1", "2")
    )
    id_exprs = {"row_no": "id", "uid": "if(id < 3500, 'u' || id, NULL)"}
    movies_df = generate_table(
        spark,
        "provider_catalog",
        NUM_ROWS,
        imdb_url=original_url,
        plot=LARGE_TEXT_SQL,
        **id_exprs
    )
    corrections_df = generate_table(
        spark,
        "id_corrections",
        80,
        row_no="id",
        uid="'U' || id % 40",
        correct_imdb=corrected_url,
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        conformed_df = conform_movies(movies_df, corrections_df)
        actual = sorted(map(tuple, conformed_df.select("row_no", "ImdbId").collect()))
        assert actual == [
            (row_no, "2" if row_no < 40 else "1") for row_no in range(NUM_ROWS)
        ]
        assert (
            measure_shuffle_bytes(spark, conformed_df)
            < NUM_ROWS * LARGE_TEXT_BYTES / 10
        )

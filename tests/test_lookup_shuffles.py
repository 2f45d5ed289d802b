"""Test that a metadata lookup shuffles subjects and documents only in the joins that need them."""

from reelwright.operators import metadata
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
    capture_staged_dfs,
    table,
    values,
)

NUM_ROWS = 2000


def test_lookup_by_id_shuffles_subjects_once_and_no_document_titles(spark, monkeypatch):
    staged_dfs = capture_staged_dfs(monkeypatch, metadata)
    documents = spark.range(NUM_ROWS).selectExpr(
        "'tt' || id AS id", "id AS fetch_no", f"{LARGE_TEXT_SQL} AS primary_title"
    )
    sources = metadata.MetadataSources(
        index=table(
            spark,
            "title_index",
            [{"id": "tt9999", "type": "movie", "primary_title": "Night"}],
        ),
        details=documents.to(table(spark, "title_details", []).schema),
        translations=generate_table(
            spark,
            "title_translations",
            1,
            reply_no="id",
            title="'t'",
            raw_translation="'T'",
        ),
    )
    title_exprs = (
        "'movie' AS content_type",
        "'t' || id AS title",
        "if(id > 0, 'Night', NULL) AS titleEn",
    )
    subjects = spark.range(NUM_ROWS + 1).selectExpr(
        "id", "string(id) AS ImdbId", *title_exprs, f"{LARGE_TEXT_SQL} AS url"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = metadata.lookup_metadata(subjects, sources)
        assert values(result_df, "id", "imdb_id") == [
            *((n, f"tt{n}") for n in range(NUM_ROWS)),
            (NUM_ROWS, "tt9999"),
        ]
        assert (
            sum(
                measure_shuffle_bytes(spark, df)
                for df in [result_df, *staged_dfs.values()]
            )
            < 1.5 * NUM_ROWS * LARGE_TEXT_BYTES
        )

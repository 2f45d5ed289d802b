"""Test that metadata records are shuffled only if a lookup references them."""

from reelwright.operators.metadata import MetadataSources, with_records
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
)

NUM_ROWS = 4000


def test_only_matched_records_are_shuffled(spark):
    record_exprs = {
        "id": "'tt' || id",
        "primary_title": LARGE_TEXT_SQL,
        "start_year": "int(id)",
    }
    sources = MetadataSources(
        index=generate_table(spark, "title_index", NUM_ROWS, **record_exprs),
        details=generate_table(
            spark, "title_details", NUM_ROWS, fetch_no="id", **record_exprs
        ),
        translations=generate_table(spark, "title_translations", 0, reply_no="id"),
    )
    source_expr = "array('details', 'index', NULL)[int(id % 3)] AS record_source"
    lookups = spark.range(90).selectExpr(
        "id AS fetch_no", "'tt' || id AS imdb_id", source_expr
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = with_records(lookups, sources)
        years = sorted(
            map(tuple, result_df.select("fetch_no", "imdb_start_year").collect())
        )
        assert years == [(n, None if n % 3 == 2 else n) for n in range(90)]
        assert (
            measure_shuffle_bytes(spark, result_df) < NUM_ROWS * LARGE_TEXT_BYTES / 10
        )

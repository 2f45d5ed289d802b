"""Test that the payload columns of previously imported listings are not shuffled."""

import pytest

from reelwright.operators import conform, keyed
from reelwright.operators.filters import ImportSources
from tests.support import (
    LARGE_TEXT_BYTES,
    LARGE_TEXT_SQL,
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    generate_table,
    session_settings,
    capture_staged_dfs,
    values,
)

ROWS, NEW = 4000, 100


def make_mostly_imported_sources(spark) -> ImportSources:
    """Build sources where row 0 is an already imported series and the next ``NEW`` rows are its new episodes."""
    id_exprs = {
        "row_no": "id",
        "uid": "'u' || id",
        "serial_is_parent": "if(id = 0, 'yes', 'no')",
    }
    text_exprs = {
        "serial_parent_id": "if(id > 0, 'u0', NULL)",
        "title": "'t' || id",
        "plot": LARGE_TEXT_SQL,
    }
    return ImportSources(
        provider_catalog=generate_table(
            spark, "provider_catalog", ROWS, **id_exprs, **text_exprs
        ),
        import_ledger=generate_table(
            spark,
            "import_ledger",
            ROWS,
            uri=f"if(id BETWEEN 1 AND {NEW}, NULL, 'u' || id)",
        ),
        id_corrections=generate_table(spark, "id_corrections", 0, row_no="id"),
        excluded_uids=generate_table(spark, "excluded_uids", 0, uid="''"),
        excluded_parents=generate_table(spark, "excluded_parents", 0, parent_id="''"),
    )


@pytest.mark.parametrize(
    "filter_rows", [8, 1 << 16], ids=["crowded filter", "roomy filter"]
)
def test_flag_certain_matches_has_no_false_positives(spark, monkeypatch, filter_rows):
    monkeypatch.setattr(keyed, "_SIEVE_ROWS", filter_rows)
    df = spark.range(3000).selectExpr("nullif(id, 0) AS key")
    flagged_df = keyed.flag_certain_matches(
        df, df.filter("zeroifnull(key) < 1000"), "key", "certain"
    )
    certain_keys = values(flagged_df.filter("certain"), "key")
    assert len(certain_keys) > 900 and set(certain_keys) <= set(range(1, 1000))
    assert flagged_df.filter("NOT certain").count() == 3000 - len(certain_keys)


def test_import_rows_filters_imported_listings_before_shuffle(spark, monkeypatch):
    staged_dfs = capture_staged_dfs(monkeypatch, conform)
    with session_settings(spark, NO_BROADCAST_CONF):
        result_df = conform.import_rows(make_mostly_imported_sources(spark))
        assert values(result_df, "row_no", "title", "length(plot)") == [
            (n + 1, "t0", LARGE_TEXT_BYTES) for n in range(NEW)
        ]
        assert (
            measure_shuffle_bytes(spark, staged_dfs["kept-listings"])
            < ROWS * LARGE_TEXT_BYTES / 3
        )
